"""Deduplication of messages that were sent more than once.

These use aggregates rather than ranking windows, so duplicates of a hot key are combined before the shuffle.
Spark runs them as sort aggregates, which are fastest with a high-cardinality first key, so the hash always comes first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_seconds, when, window, xxhash64

from feedstats.functions.arrival import (
    first_by_arrival,
    last_by_arrival,
    arrival_struct,
)
from feedstats.functions.clock import duration, to_instant

# Default output schema of ``get_latest_per_hash``, excluding the period columns and ``seq``.
DEDUPLICATED_FIELDS = "feed string, hash_text string, messages bigint, arrival_time timestamp_ntz, number double, time_text string"


def get_latest_per_hash(
    messages: DataFrame,
    *period_cols: str | Column,
    keep: Sequence[str] = ("number", "time_text"),
) -> DataFrame:
    """Return the latest message per period, feed and hash, with the group's row count as ``messages``.

    Null hashes are grouped together. The result includes the ``keep`` columns, ``arrival_time`` and ``seq``.
    """
    return (
        messages.groupBy("hash_text", *period_cols, "feed")
        .agg(count("*").alias("messages"), last_by_arrival(*keep).alias("_last"))
        .select("*", "_last.*")
        .drop("_last")
    )


def merge_latest_per_hash(partial_results: DataFrame, *period_cols: str) -> DataFrame:
    """Merge ``get_latest_per_hash`` results from different batches."""
    return (
        partial_results.groupBy("hash_text", *period_cols, "feed")
        .agg(
            F.sum("messages").alias("messages"),
            last_by_arrival("number", "time_text").alias("_last"),
        )
        .select(*period_cols, "feed", "hash_text", "messages", "_last.*")
    )


def deduplicate_blocks(blocks: DataFrame) -> DataFrame:
    """Keep the first message for each block hash, and every block with a null hash."""
    null_hash_key = when(col("hash_text").isNull(), col("seq")).alias("_unhashed")
    # Block hashes all start with zeros, which defeats Spark's cheap sort prefix comparison, so xxhash64 goes first.
    return (
        blocks.groupBy(xxhash64("hash_text"), "hash_text", null_hash_key)
        .agg(first_by_arrival("feed", "number", "found_by").alias("_first"))
        .select("_first.*")
    )


def deduplicate_within_timeout(transactions: DataFrame, timeout: int) -> DataFrame:
    """Drop transactions arriving within ``timeout`` seconds after another with the same hash, even a dropped one.

    Time is bucketed into periods of ``timeout`` seconds. Only the first message per hash and period can be kept,
    and it only needs comparing with the last message of the previous period. In streaming, the state store holds
    just these two per hash, and the watermark evicts them when the period ends.
    """
    watermarked = transactions.withColumn(
        "time", to_instant("arrival_time")
    ).withWatermark("time", "0 seconds")
    is_in_second_half = unix_seconds("time") >= unix_seconds("window.start") + timeout
    return (
        watermarked.withColumn(
            "window", window("time", f"{2 * timeout} seconds", f"{timeout} seconds")
        )
        .select("*", is_in_second_half.alias("is_current"))
        .drop("time")
        .groupBy("hash_text", "window")
        .agg(
            F.min(when(col("is_current"), arrival_struct("number"))).alias("first"),
            F.max(when(~col("is_current"), col("arrival_time"))).alias("previous"),
        )
        .filter("first IS NOT NULL")
        .filter(
            col("previous").isNull()
            | (col("first.arrival_time") - col("previous") > duration(timeout))
        )
        .select("hash_text", "first.*")
    )
