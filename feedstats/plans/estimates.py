"""Approximate aggregations using small, fixed-size sketches that can be merged across tasks and periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    to_date,
    xxhash64,
)

from feedstats.folders import new_work_dir
from feedstats.functions.clock import HOUR, floor_time, explode_periods
from feedstats.schemas import TRANSACTION
from feedstats.sinks.table import Table
from feedstats.sources.tables import InputTables

PERCENTILES = (25, 50, 75, 90, 99)

# 2^14 registers take at most 16 KB and give a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000


def approx_distinct_transactions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate the number of distinct transaction hashes per hour, day and month, to within a few percent.

    Stores one HyperLogLog sketch per hour and merges them into days and months without rereading the messages.
    """
    sketch_table = Table(
        spark,
        folder or new_work_dir(spark, "hash-sketches"),
        "hour_start timestamp_ntz, messages bigint, sketch binary",
    )
    hourly_sketches = (
        InputTables(spark, data_dir)
        .valid(TRANSACTION)
        .filter(col("hash_text").isNotNull())
        .groupBy(floor_time("arrival_time", HOUR).alias("hour_start"))
        # Hash the value first, because the sketch ignores empty strings.
        .agg(
            count("*").alias("messages"),
            hll_sketch_agg(xxhash64("hash_text"), _REGISTER_BITS).alias("sketch"),
        )
    )
    sketch_table.write(hourly_sketches, "feed")
    return (
        sketch_table.read()
        .select(
            "messages", "sketch", explode_periods("hour_start", "hour", "day", "month")
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("messages").alias("messages"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_hashes"),
        )
    )


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate daily amount percentiles. Each result is an amount observed that day, close to the exact rank."""
    quantiles = percentile_approx(
        "number", [percent / 100 for percent in percents], _RANK_ACCURACY
    )
    return (
        InputTables(spark, data_dir)
        .valid(TRANSACTION)
        .groupBy(to_date("arrival_time").alias("day"))
        .agg(
            count("*").alias("messages"),
            quantiles.alias("amount"),
            lit(list(percents)).alias("percent"),
        )
        .select("day", "messages", inline(arrays_zip("percent", "amount")))
        .select("day", "percent", "messages", "amount")
    )
