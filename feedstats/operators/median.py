"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from feedstats.operators.groups import null_safe_join
from feedstats.operators.ordered import SLICE, Slicer


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median of the non-null values per group, averaging the middle two for an even count.

    Spark's ``median`` holds all of a group's values in one task. This range-partitions the values into slices,
    uses per-slice counts to find the slices containing the median, and sorts only those. The input is read
    several times, so pass a DataFrame that is cheap to scan.
    """
    values = df.select(*keys, value_col).filter(col(value_col).isNotNull())
    sliced = Slicer.fit(values, struct(value_col)).apply(values)

    window = Window.partitionBy(*keys)
    median_slices = (
        sliced.groupBy(*keys, SLICE)
        .agg(count("*").alias("size"))
        .withColumns(
            {
                "through": F.sum("size").over(window.orderBy(SLICE)),
                "total": F.sum("size").over(window),
            }
        )
        .selectExpr(
            "*",
            "through - size AS below",
            "(total + 1) DIV 2 AS low",
            "total DIV 2 + 1 AS high",
        )
        .filter("below < high AND through >= low")
    )
    value_counts = sliced.groupBy(*keys, SLICE, value_col).agg(
        count("*").alias("copies")
    )
    rank = col("below") + F.sum("copies").over(
        Window.partitionBy(*keys, SLICE).orderBy(value_col)
    )
    middle_values = (
        null_safe_join(value_counts, median_slices, [*keys, SLICE])
        .withColumn("rank", rank)
        .filter("rank - copies < high AND rank >= low")
    )
    return middle_values.groupBy(*keys).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias(output_col)
    )
