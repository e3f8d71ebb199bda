"""Currency conversion at the latest exchange rate, using a left as-of join on arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from feedstats.functions.arrival import (
    get_arrival_tie_columns,
    last_by_arrival,
    arrival_struct,
)
from feedstats.operators.ordered import Slicer, with_preceding_aggregates
from feedstats.schemas import RATE


def convert_to_euro(amount: str | Column, rate: str | Column = "rate") -> Column:
    """Multiply a coin amount by the rate. Adding zero normalises -0.0 (a negative amount at rate 0) to 0.0."""
    amount, rate = (
        col(value) if isinstance(value, str) else value for value in (amount, rate)
    )
    return amount * rate + 0.0


def with_latest_rate(df: DataFrame, rates: DataFrame, slicer: Slicer) -> DataFrame:
    """Join each row to the latest rate that arrived at or before it, with no staleness limit.

    ``df`` requires ``feed``, ``arrival_time`` and ``seq``; ``rates`` requires ``arrival_time``, ``seq`` and
    ``number``. Adds the matched ``rate``, ``rate_seq`` and ``rate_time``. For rows before the first rate,
    ``rate`` is 0 and the other two are null.
    """
    # Only the last rate at each instant can match. Both scans of the ticks reuse this aggregate's shuffle.
    ticks = (
        rates.groupBy(*get_arrival_tie_columns(rates))
        .agg(last_by_arrival("number").alias("_tick"))
        .select(lit(RATE).alias("feed"), "arrival_time", "_tick.seq", "_tick")
    )
    unioned = df.unionByName(ticks, allowMissingColumns=True)
    return (
        with_preceding_aggregates(
            unioned, slicer, maxima={"_latest": col("_tick")}, contributors=ticks
        )
        .filter(col("_tick").isNull())
        .selectExpr(
            *df.columns,
            "coalesce(_latest.number, 0D) AS rate",
            "_latest.seq AS rate_seq",
            "_latest.arrival_time AS rate_time",
        )
    )


def with_previous_rate(rates: DataFrame, slicer: Slicer) -> DataFrame:
    """Add ``previous_rate`` and ``previous_time`` to each rate. Both are null for the first rate."""
    return with_preceding_aggregates(
        rates, slicer, maxima={"_previous": arrival_struct("number")}
    ).selectExpr(
        *rates.columns,
        "_previous.number AS previous_rate",
        "_previous.arrival_time AS previous_time",
    )


def price_blocks(blocks: DataFrame, rates: DataFrame, slicer: Slicer) -> DataFrame:
    """Add ``block_reward`` and its value at the latest rate, ``block_reward_euro``, to block messages."""
    return with_latest_rate(blocks, rates, slicer).withColumns(
        {"block_reward": col("number"), "block_reward_euro": convert_to_euro("number")}
    )
