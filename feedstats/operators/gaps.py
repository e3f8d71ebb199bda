"""Detect time gaps between consecutive rows per key, without sorting the input rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag

from feedstats.functions.clock import floor_time, seconds_between


def compute_period_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, period_seconds: int
) -> DataFrame:
    """Return the row ``count`` and the gap before the first row for each key and non-empty period.

    The gap runs from ``silent_from`` to ``silent_until`` and lasts ``silent_seconds``; a key's first period
    has none. A gap longer than ``period_seconds`` must cross a period boundary, so all such gaps are found.
    Rows are aggregated to one per key and period before the window moves each key to a single task.
    """
    previous_time = lag("latest").over(Window.partitionBy(*keys).orderBy("period"))
    return (
        df.groupBy(*keys, floor_time(time_col, period_seconds).alias("period"))
        .agg(
            count("*").alias("count"),
            F.min(time_col).alias("silent_until"),
            F.max(time_col).alias("latest"),
        )
        .select(*keys, "count", previous_time.alias("silent_from"), "silent_until")
        .withColumn("silent_seconds", seconds_between("silent_from", "silent_until"))
    )


def find_long_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, threshold: int
) -> DataFrame:
    """Return gaps longer than ``threshold`` seconds between consecutive rows with the same key."""
    return (
        compute_period_gaps(df, keys, time_col, threshold)
        .filter(col("silent_seconds") > threshold)
        .drop("count")
    )
