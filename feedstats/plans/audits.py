"""Data quality audits of the feeds: completeness, schema drift, producer quality, late data and duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from feedstats.folders import materialize
from feedstats.functions.arrival import first_by_arrival
from feedstats.functions.clock import FIVE_MINUTES, floor_time, seconds_between
from feedstats.functions.json_text import json_type, with_json_object
from feedstats.operators.gaps import compute_period_gaps
from feedstats.operators.groups import null_safe_join
from feedstats.operators.median import exact_median
from feedstats.operators.messages import is_valid
from feedstats.operators.offsets import PARTITION_KEYS
from feedstats.operators.ordered import Slicer, with_preceding_aggregates
from feedstats.operators.summaries import summarise_windows
from feedstats.schemas import BLOCK, FEED_FIELDS, FEEDS, RATE, TRANSACTION
from feedstats.sources.tables import InputTables

CANDIDATE_DELAYS = (0, 60, 300, 600, 4_000, 86_400)
CANDIDATE_TIMEOUTS = (60, 300, 900, 4_000, 21_600, 86_400)


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile message counts per day and feed: received, rejected, superseded, and documents produced.

    A transaction is superseded by a later one with the same hash in the same five-minute window. Each rate and
    block produces a document, as does each window that contains a transaction or a rate.
    """
    is_transaction = is_valid() & (col("feed") == TRANSACTION)
    hash_counts = (
        InputTables(spark, data_dir)
        .parsed()
        .groupBy(
            floor_time("arrival_time", FIVE_MINUTES).alias("window_start"),
            "feed",
            is_valid().alias("valid"),
            when(is_transaction, col("hash_text")).alias("hash_text"),
        )
        .agg(count("*").alias("messages"))
    )
    count_exprs = {
        "superseded": f"sum(messages - 1) FILTER (WHERE valid AND feed = '{TRANSACTION}')"
    }
    for feed in FEEDS:
        count_exprs[f"received_{feed}"] = (
            f"sum(messages) FILTER (WHERE feed = '{feed}')"
        )
        count_exprs[f"accepted_{feed}"] = (
            f"sum(messages) FILTER (WHERE valid AND feed = '{feed}')"
        )
    window_counts = hash_counts.groupBy("window_start").agg(
        *(expr(f"coalesce({sql}, 0)").alias(name) for name, sql in count_exprs.items())
    )
    daily_counts = window_counts.groupBy(to_date("window_start").alias("day")).agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        expr(f"count_if(accepted_{TRANSACTION} + accepted_{RATE} > 0)").alias(
            "windows"
        ),
    )
    stack_args = ", ".join(
        f"'{feed}', received_{feed}, accepted_{feed}, received_{feed} - accepted_{feed}, "
        + ("superseded, windows" if feed == TRANSACTION else f"0L, accepted_{feed}")
        for feed in FEEDS
    )
    return daily_counts.selectExpr(
        "day",
        f"stack({len(FEEDS)}, {stack_args}) AS (feed, received, accepted, rejected, superseded, documents)",
    )


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's top-level keys and JSON types, with counts and arrival ranges, to detect schema drift."""
    payloads = (
        InputTables(spark, data_dir).raw().select("feed", "arrival_time", "msg_value")
    )
    is_expected_key = lit(False)
    for feed, fields in FEED_FIELDS.items():
        is_expected_key |= (col("feed") == feed) & col("json_key").isin(
            [field.key for field in fields]
        )
    return (
        with_json_object(payloads, "msg_value", "members")
        .select("feed", "arrival_time", explode("members").alias("json_key", "value"))
        .groupBy("feed", "json_key", json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("messages"),
            F.min("arrival_time").alias("first_arrival"),
            F.max("arrival_time").alias("last_arrival"),
        )
        .withColumn("expected", is_expected_key)
    )


def producer_quality(
    spark: SparkSession, data_dir: str, delayed_after: int = 300
) -> DataFrame:
    """Count invalid, undated and delayed messages and compute the exact median delay per feed and producer."""
    producer_keys = ["feed", "msg_key"]
    delay = seconds_between("event_time", "arrival_time").alias("delay")
    parsed_df = InputTables(spark, data_dir).parsed()
    messages = materialize(
        parsed_df.select(*producer_keys, is_valid().alias("valid"), delay), "delays"
    )
    counts = messages.groupBy(*producer_keys).agg(
        count("*").alias("received"),
        count_if(~col("valid")).alias("rejected"),
        count_if(col("valid") & col("delay").isNull()).alias("undated"),
        count_if(col("delay") > delayed_after).alias("delayed"),
    )
    return null_safe_join(
        counts,
        exact_median(messages, producer_keys, "delay", "median_delay"),
        producer_keys,
        "left",
    )


def watermark_loss_profile(
    spark: SparkSession, data_dir: str, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count the messages per feed that each candidate watermark delay would drop, to help tune the watermark.

    Lateness is how far a message's event time is behind the maximum event time that arrived before it.
    Future-dated messages are excluded, since a single one would make all others appear late.
    """
    messages = (
        InputTables(spark, data_dir)
        .valid()
        .filter(col("event_time") <= col("arrival_time"))
    )
    event_times = materialize(
        messages.select("feed", "seq", "arrival_time", "event_time"), "event-times"
    )
    running_max_df = with_preceding_aggregates(
        event_times,
        Slicer.by_arrival(event_times),
        by=["feed"],
        maxima={"newest": col("event_time")},
    )
    lateness = seconds_between("event_time", "newest")
    late_counts = (
        struct(
            lit(delay).alias("delay_seconds"), count_if(lateness > delay).alias("late")
        )
        for delay in delays
    )
    return (
        running_max_df.groupBy("feed")
        .agg(count("*").alias("messages"), array(*late_counts).alias("losses"))
        .select("feed", "messages", inline("losses"))
        .selectExpr(
            "feed", "delay_seconds", "messages", "late", "late / messages AS late_share"
        )
    )


def resend_delay_profile(
    spark: SparkSession, data_dir: str, timeouts: Sequence[int] = CANDIDATE_TIMEOUTS
) -> DataFrame:
    """Count the duplicate transactions and blocks that each candidate deduplication state timeout would miss.

    A duplicate is a message whose hash has already appeared in its feed. It is missed if the time since the
    previous occurrence exceeds the timeout. Null hashes are never treated as duplicates.
    """
    hashed_messages = (
        InputTables(spark, data_dir)
        .valid(TRANSACTION, BLOCK)
        .filter(col("hash_text").isNotNull())
    )
    gap_seconds = col("silent_seconds")
    missed_counts = (
        struct(
            lit(timeout).alias("timeout_seconds"),
            count_if(gap_seconds > timeout).alias("missed"),
        )
        for timeout in timeouts
    )
    return (
        compute_period_gaps(
            hashed_messages, ["hash_text", "feed"], "arrival_time", min(timeouts)
        )
        .groupBy("feed")
        .agg(
            (F.sum("count") - count_if(gap_seconds.isNull())).alias("repeats"),
            array(*missed_counts).alias("misses"),
        )
        .select("feed", "repeats", inline("misses"))
        .selectExpr(
            "feed",
            "timeout_seconds",
            "repeats",
            "missed",
            "try_divide(missed, repeats) AS missed_share",
        )
    )


def redelivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five-minute summaries affected by redelivery with their exactly-once equivalents.

    Redelivered transactions are double-counted, and a redelivered rate can price a later window. The ``once_``
    columns use only the first delivery of each offset. Only windows that contain a redelivery are returned.
    """
    columns = ("number", "time_text", "hash_text")
    valid_df = InputTables(spark, data_dir).valid(TRANSACTION, RATE)
    messages = materialize(
        valid_df.select(*PARTITION_KEYS, "msg_offset", "arrival_time", "seq", *columns),
        "deliveries",
    )
    first_deliveries = (
        messages.groupBy("msg_offset", *PARTITION_KEYS)
        .agg(first_by_arrival(*columns).alias("first"))
        .select("feed", "first.*")
    )

    def compute_window_metrics(df: DataFrame, prefix: str) -> DataFrame:
        return summarise_windows(df).selectExpr(
            "window_start",
            f"nb_transaction AS {prefix}nb_transaction",
            f"nb_rate AS {prefix}nb_rate",
            f"transaction_total_amount AS {prefix}total_amount",
            f"transaction_total_amount_euro AS {prefix}total_amount_euro",
        )

    comparison_df = (
        compute_window_metrics(messages, "")
        .join(compute_window_metrics(first_deliveries, "once_"), "window_start", "left")
        .fillna(0)
    )
    return comparison_df.filter(
        "nb_transaction > once_nb_transaction OR nb_rate > once_nb_rate"
    )
