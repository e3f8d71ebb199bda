"""Feed alerts for large transactions, rate jumps, outages, high rejection rates and heavy-hitter hashes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, when

from feedstats.functions.clock import HOUR, from_instant, to_instant
from feedstats.operators.gaps import find_long_gaps
from feedstats.operators.messages import is_valid, filter_by_feed
from feedstats.operators.ordered import Slicer
from feedstats.operators.pricing import (
    convert_to_euro,
    with_latest_rate,
    with_previous_rate,
)
from feedstats.operators.summaries import Windowing
from feedstats.schemas import CLOCK, FEEDS, RATE, TRANSACTION
from feedstats.settings import JobSettings
from feedstats.sinks.table import Table
from feedstats.streaming.intake import FeedStream
from feedstats.streaming.job import MicroBatch
from feedstats.streaming.pricing import carry_forward_rates
from feedstats.streaming.replay import FeedReplay

# Default alert thresholds: transaction value in euros, and feed inactivity in seconds.
LARGE_TRANSACTION_THRESHOLD = 1_000_000.0
OUTAGE_THRESHOLD_SECONDS = 900

_LARGE_FIELDS = "arrival_time timestamp_ntz, transaction_hash string, amount double, rate double, amount_euro double"
_JUMP_FIELDS = (
    "arrival_time timestamp_ntz, rate double, previous_rate double, ratio double"
)
_SILENCE_SCHEMA = "feed string, silent_from timestamp_ntz, silent_until timestamp_ntz, silent_seconds double"
_COUNTER_SCHEMA = (
    "transaction_hash string, estimated_messages bigint, total_messages bigint"
)


def watch_large_transactions(
    stream: FeedStream, threshold: float = LARGE_TRANSACTION_THRESHOLD
) -> Table:
    """Append an alert for each transaction worth at least ``threshold`` euros at the latest exchange rate."""
    alerts = stream.table("large_transactions", f"{stream.seq_field}, {_LARGE_FIELDS}")

    def process_batch(batch: MicroBatch) -> None:
        rates = carry_forward_rates(batch)
        # Filter before the shuffle: very few transactions reach the threshold even at the batch's maximum rate.
        max_rate = rates.agg(coalesce(F.max(F.abs("number")), lit(0.0))).scalar()
        candidates = filter_by_feed(batch.rows, TRANSACTION).filter(
            F.abs("number") * max_rate >= threshold
        )
        priced = with_latest_rate(
            candidates, rates, Slicer.by_arrival(batch.rows)
        ).withColumns(
            {
                "transaction_hash": col("hash_text"),
                "amount": col("number"),
                "amount_euro": convert_to_euro("number"),
            }
        )
        alerts.write(priced.filter(col("amount_euro") >= threshold), batch.label)

    messages = stream.valid(TRANSACTION, RATE).select(
        "feed", "seq", "arrival_time", "number", "hash_text"
    )
    stream.consume("large_transactions", messages, process_batch)
    return alerts


def stream_large_transactions(
    spark: SparkSession,
    data_dir: str,
    settings: JobSettings = JobSettings(),
    threshold: float = LARGE_TRANSACTION_THRESHOLD,
) -> DataFrame:
    """Return transactions worth at least ``threshold`` euros (one million by default) at arrival time."""
    stream = FeedReplay.of(spark, data_dir, (TRANSACTION, RATE), settings)
    return stream.result_of(watch_large_transactions, threshold=threshold)


def watch_rate_jumps(
    stream: FeedStream, lowest: float = 0.99, highest: float = 1.01
) -> Table:
    """Append an alert for each positive rate whose ratio to the previous one is outside ``[lowest, highest]``."""
    alerts = stream.table("rate_jumps", f"{stream.seq_field}, {_JUMP_FIELDS}")

    def process_batch(batch: MicroBatch) -> None:
        # The carried-forward rate sorts first and has no previous rate here, so it cannot trigger a duplicate alert.
        rate_changes = with_previous_rate(
            carry_forward_rates(batch), Slicer.by_arrival(batch.rows)
        ).withColumns(
            {"rate": col("number"), "ratio": col("number") / col("previous_rate")}
        )
        alerts.write(
            rate_changes.filter(~col("ratio").between(lowest, highest)), batch.label
        )

    rates = (
        stream.valid(RATE)
        .filter(col("number") > 0)
        .select("feed", "seq", "arrival_time", "number")
    )
    stream.consume("rate_jumps", rates, process_batch)
    return alerts


def stream_rate_jumps(
    spark: SparkSession, data_dir: str, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Return rates that differ from the previous rate by more than 1%."""
    return FeedReplay.of(spark, data_dir, (RATE,), settings).result_of(watch_rate_jumps)


def watch_silence(
    stream: FeedStream, longer_than: int = OUTAGE_THRESHOLD_SECONDS
) -> Table:
    """Append each gap of more than ``longer_than`` seconds between consecutive valid messages in a feed."""
    outages = stream.table("silences", _SILENCE_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        arrivals = batch.rows.unionByName(
            batch.carried("feed string, arrival_time timestamp_ntz")
        )
        outages.write(
            find_long_gaps(arrivals, ["feed"], "arrival_time", longer_than), batch.label
        )
        batch.carry(
            arrivals.groupBy("feed").agg(F.max("arrival_time").alias("arrival_time"))
        )

    stream.consume(
        "silences", stream.valid(*FEEDS).select("feed", "arrival_time"), process_batch
    )
    return outages


def stream_feed_silence(
    spark: SparkSession,
    data_dir: str,
    settings: JobSettings = JobSettings(),
    longer_than: int = OUTAGE_THRESHOLD_SECONDS,
) -> DataFrame:
    """Return feed outages: gaps between valid messages exceeding ``longer_than`` seconds (15 minutes by default)."""
    return FeedReplay.of(spark, data_dir, FEEDS, settings).result_of(
        watch_silence, longer_than=longer_than
    )


def watch_rejects(stream: FeedStream, one_in: int = 10) -> Table:
    """Upsert the hourly rejection rate for each feed, flagging rates above ``1 / one_in``."""
    hourly_stats = (
        stream.log()
        .withColumn("time", to_instant("arrival_time"))
        .withWatermark("time", "0 seconds")
        .groupBy(Windowing(HOUR).over("time"), "feed")
        .agg(count("*").alias("received"), count_if(~is_valid()).alias("rejected"))
        .filter(col("feed") != CLOCK)
        .select(
            "feed",
            from_instant("window.start").alias("hour_start"),
            "received",
            "rejected",
            (col("rejected") / col("received")).alias("reject_share"),
            (col("rejected") * one_in > col("received")).alias("alert"),
        )
    )
    return stream.append(
        "reject_shares", hourly_stats, mode="update", key=["feed", "hour_start"]
    )


def stream_reject_monitor(
    spark: SparkSession, data_dir: str, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Return the rejection rate per feed and hour, flagging rates above 10%."""
    return FeedReplay.of(spark, data_dir, FEEDS, settings).result_of(watch_rejects)


def count_frequent_hashes(stream: FeedStream, counters: int = 2_000) -> Table:
    """Maintain a Misra-Gries summary of transaction hashes, using a fixed number of counters regardless of volume.

    Each batch's exact counts are added to the counters, then the count at rank ``counters + 1`` is subtracted from
    all of them. Estimates never overcount, and undercount by at most ``total_messages / (counters + 1)``.
    """
    summary = stream.table("frequent_hashes", _COUNTER_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        previous_counts = summary.read(before=batch.label)
        total = batch.rows.count() + (
            previous_counts.agg(F.max("total_messages")).first()[0] or 0
        )
        top_hashes = (
            batch.rows.unionByName(previous_counts.drop("total_messages"))
            .groupBy("transaction_hash")
            .agg(F.sum("estimated_messages").alias("messages"))
            .orderBy(desc("messages"), "transaction_hash")
            .limit(counters + 1)
        )
        global_window = Window.partitionBy()
        decrement = when(
            count("*").over(global_window) > counters,
            F.min("messages").over(global_window),
        ).otherwise(0)
        count_columns = {
            "estimated_messages": col("messages") - decrement,
            "total_messages": lit(total).cast("bigint"),
        }
        summary.write(top_hashes.withColumns(count_columns), batch.label, replace=True)

    hashes = stream.valid(TRANSACTION).selectExpr(
        "hash_text AS transaction_hash", "1L AS estimated_messages"
    )
    stream.consume(
        "frequent_hashes",
        hashes.filter(col("transaction_hash").isNotNull()),
        process_batch,
    )
    return summary


def stream_frequent_hashes(
    spark: SparkSession, data_dir: str, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Return heavy-hitter hashes, including all with a frequency above 0.2% and none below 0.1%."""
    counters = FeedReplay.of(spark, data_dir, (TRANSACTION,), settings).result_of(
        count_frequent_hashes
    )
    return counters.filter(col("estimated_messages") * 1_000 >= col("total_messages"))
