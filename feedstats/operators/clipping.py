"""Sigma clipping: compute each day's inlier range by iteratively removing outliers until none remain."""

import math
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, stddev_pop

from feedstats.session import cached, literal_frame

_SCHEMA = "day date, total bigint, kept bigint, rounds int, lower double, upper double"


@dataclass
class _ClipState:
    """Clipping state for one day. Values outside [``floor``, ``ceiling``] are permanently excluded."""

    day: str
    total: int
    kept: int = 0
    rounds: int = 0
    lower: float = 0.0
    upper: float = 0.0
    floor: float = -math.inf
    ceiling: float = math.inf

    def discards(self, stats: Row, num_stddevs: float) -> bool:
        """Update the bounds from the remaining values' statistics and return whether any of them are outliers."""
        mean, stddev = (
            (stats.least, 0.0)
            if stats.least == stats.greatest
            else (stats.mean, stats.deviation)
        )
        self.kept, self.lower, self.upper = (
            stats.size,
            mean - num_stddevs * stddev,
            mean + num_stddevs * stddev,
        )
        if self.lower <= stats.least and stats.greatest <= self.upper:
            return False
        self.rounds += 1
        self.floor, self.ceiling = max(self.floor, self.lower), min(
            self.ceiling, self.upper
        )
        return True


def sigma_clip_daily(df: DataFrame, num_stddevs: float) -> DataFrame:
    """Sigma-clip ``value`` per ``day`` at ``num_stddevs`` population standard deviations from the mean.

    Returns one row per day with the ``total`` and ``kept`` counts, the number of iterations that removed outliers
    (``rounds``), and the final ``lower`` and ``upper`` bounds. The inliers always form an interval, so each iteration
    is a single aggregation over all unconverged days, and only one row per day is collected to the driver.
    """
    if num_stddevs < 1:
        raise ValueError(
            "clipping at less than one deviation could discard every value"
        )
    spark = df.sparkSession
    states_by_day: dict[str, _ClipState] = {}
    with cached(df.select("day", "value")) as values_df:
        inliers_df = values_df
        while True:
            unconverged = []
            for stats in _compute_daily_stats(inliers_df).collect():
                state = states_by_day.setdefault(
                    stats.day, _ClipState(stats.day, stats.size)
                )
                if state.discards(stats, num_stddevs):
                    unconverged.append(asdict(state))
            if not unconverged:
                break
            bounds_df = broadcast(
                literal_frame(
                    spark, unconverged, "day date, floor double, ceiling double"
                )
            )
            inliers_df = values_df.join(bounds_df, "day").filter(
                col("value").between(col("floor"), col("ceiling"))
            )
    return literal_frame(spark, map(asdict, states_by_day.values()), _SCHEMA)


def _compute_daily_stats(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("day")
        .agg(
            count("*").alias("size"),
            avg("value").alias("mean"),
            stddev_pop("value").alias("deviation"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
        .withColumn("day", col("day").cast("string"))
    )
