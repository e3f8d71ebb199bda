"""Event-time streaming jobs that handle late data and incorrect timestamps."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log2, struct, when

from feedstats.functions.arrival import arrival_sort_key
from feedstats.functions.clock import (
    duration,
    epoch_micros,
    from_epoch_micros,
    to_instant,
)
from feedstats.operators.dedup import (
    DEDUPLICATED_FIELDS,
    get_latest_per_hash,
    merge_latest_per_hash,
)
from feedstats.operators.groups import lookup_join
from feedstats.operators.messages import filter_by_feed
from feedstats.operators.ordered import Slicer, with_preceding_aggregates
from feedstats.operators.pricing import convert_to_euro
from feedstats.operators.summaries import (
    SUMMARY_SCHEMA,
    deduplicate_until_window_close,
    summarise_deduplicated,
    format_summary_report,
)
from feedstats.schemas import BLOCK, CLOCK, FEEDS, RATE, TRANSACTION
from feedstats.session import cached
from feedstats.settings import JobSettings
from feedstats.sinks.table import Table
from feedstats.streaming.intake import FeedStream
from feedstats.streaming.job import MicroBatch
from feedstats.streaming.replay import FeedReplay

# Maximum difference between event time and arrival time, in either direction, for a message to be on time.
ALLOWED_TIME_SKEW_SECONDS = 600

_PENDING_FIELDS = "feed string, arrival_time timestamp_ntz, event_time timestamp_ntz, number double, found_by string"
_PRICED_FIELDS = "event_time timestamp_ntz, found_by string, block_reward double, rate double, block_reward_euro double"


def classify_timing_error(allowance: int) -> Column:
    """Classify a message as ``undated``, ``late`` or ``early``, or return null if it is on time."""
    delay = col("arrival_time") - col("event_time")
    return (
        when(delay.isNull(), "undated")
        .when(delay > duration(allowance), "late")
        .when(delay < duration(-allowance), "early")
    )


def set_aside_mistimed(
    stream: FeedStream, allowance: int = ALLOWED_TIME_SKEW_SECONDS
) -> Table:
    """Quarantine valid messages that have timing errors, recording the error type in ``fault``."""
    quarantined = (
        stream.valid(*FEEDS)
        .withColumn("fault", classify_timing_error(allowance))
        .filter(col("fault").isNotNull())
    )
    return stream.append("set_aside", quarantined.drop("msg_value", "reason", "status"))


def summarise_by_event_time(
    stream: FeedStream, allowance: int = ALLOWED_TIME_SKEW_SECONDS
) -> Table:
    """Write each event-time window's summary once, when the window can no longer receive on-time messages.

    An on-time message can be ``allowance`` seconds early and a subsequent one equally late, so the watermark delay
    is ``2 * allowance``. Rows with timing errors are treated as clock ticks at their arrival time, so they can
    neither stall the watermark nor advance it prematurely.
    """
    summaries = stream.table("on_time_summaries", SUMMARY_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        summaries.write(
            format_summary_report(summarise_deduplicated(batch.rows)), batch.label
        )

    is_on_time = classify_timing_error(allowance).isNull()
    watermarked = (
        stream.clocked(TRANSACTION, RATE)
        .withColumns(
            {
                "feed": when(is_on_time, col("feed")).otherwise(CLOCK),
                "hash_text": when(is_on_time, col("hash_text")),
                "time": when(is_on_time, to_instant("event_time")).otherwise(
                    to_instant("arrival_time")
                ),
            }
        )
        .withWatermark("time", f"{2 * allowance} seconds")
    )
    stream.consume(
        "on_time_summaries",
        deduplicate_until_window_close(watermarked, stream.settings.windowing, "time"),
        process_batch,
    )
    return summaries


def stream_event_time_stats(
    spark: SparkSession,
    data_dir: str,
    settings: JobSettings = JobSettings(),
    allowance: int = ALLOWED_TIME_SKEW_SECONDS,
) -> DataFrame:
    """Return event-time window summaries, quarantining late, early and undated messages in the ``set_aside`` table."""
    stream = FeedReplay.of(spark, data_dir, (TRANSACTION, RATE), settings)
    set_aside_mistimed(stream, allowance)
    return stream.result_of(summarise_by_event_time, allowance=allowance)


def price_blocks_by_event_time(
    stream: FeedStream, allowance: int = ALLOWED_TIME_SKEW_SECONDS
) -> Table:
    """Price each on-time block at the rate as of its event time, once no on-time rate can change the result.

    Rows are final when their event time is more than ``allowance`` seconds before the latest arrival. Pending
    blocks and rates are carried forward to the next batch, along with the latest finalised rate.
    """
    output_table = stream.table(
        "priced_blocks", f"{stream.seq_field}, {_PRICED_FIELDS}"
    )
    sort_key = arrival_sort_key("event_time")
    rate = when(
        col("feed") == RATE, struct("event_time", "arrival_time", "seq", "number")
    )

    def process_batch(batch: MicroBatch) -> None:
        watermark = batch.rows.agg(F.max("arrival_time") - duration(allowance)).scalar()
        pending = batch.carried(f"{stream.seq_field}, {_PENDING_FIELDS}")
        on_time = batch.rows.filter(
            classify_timing_error(allowance).isNull()
        ).unionByName(pending)
        with cached(
            on_time.withColumn(
                "settled", coalesce(col("event_time") < watermark, lit(False))
            )
        ) as df:
            finalised = df.filter("settled")
            blocks = filter_by_feed(
                with_preceding_aggregates(
                    finalised, Slicer.fit(finalised, sort_key), maxima={"held": rate}
                ),
                BLOCK,
            )
            blocks_with_rate = blocks.selectExpr(
                "*", "number AS block_reward", "coalesce(held.number, 0D) AS rate"
            )
            output_table.write(
                blocks_with_rate.withColumn(
                    "block_reward_euro", convert_to_euro("number")
                ),
                batch.label,
            )
            latest = finalised.agg(F.max(rate).alias("last")).filter("last IS NOT NULL")
            latest_rate = latest.select("last.*", lit(RATE).alias("feed"))
            batch.carry(
                df.filter("NOT settled")
                .drop("settled")
                .unionByName(latest_rate, allowMissingColumns=True)
            )

    columns = ("feed", "seq", "arrival_time", "event_time", "number", "found_by")
    stream.consume(
        "priced_blocks", stream.clocked(BLOCK, RATE).select(*columns), process_batch
    )
    return output_table


def stream_block_stats_event_time(
    spark: SparkSession,
    data_dir: str,
    settings: JobSettings = JobSettings(),
    allowance: int = ALLOWED_TIME_SKEW_SECONDS,
) -> DataFrame:
    """Return blocks priced as of their event time, quarantining messages with timing errors in the ``set_aside`` table."""
    stream = FeedReplay.of(spark, data_dir, (BLOCK, RATE), settings)
    set_aside_mistimed(stream, allowance)
    return stream.result_of(price_blocks_by_event_time, allowance=allowance)


def correct_windows(stream: FeedStream) -> Table:
    """Upsert event-time summaries, recomputing a window whenever it receives a message, however late.

    A resent hash can lower a window's maximum, so summaries cannot be updated from their previous values alone.
    Each batch's latest amounts per hash are appended to a table sorted by window. A batch scans only the relevant
    ranges of that table and aggregates only the affected windows, regardless of how much history has accumulated.
    """
    schema = f"window_start timestamp_ntz, {stream.seq_field}, {DEDUPLICATED_FIELDS}"
    amounts = stream.table("amounts", schema, order_by=["window_start"])
    summaries = stream.table(
        "corrected_summaries", SUMMARY_SCHEMA, key=["window_start"]
    )

    def process_batch(batch: MicroBatch) -> None:
        amounts.write(get_latest_per_hash(batch.rows, "window_start"), batch.label)
        with cached(batch.rows.select("window_start").distinct()) as affected_windows:
            (max_arrival_micros,) = batch.rows.agg(
                F.max(epoch_micros("arrival_time"))
            ).first()
            candidates = amounts.read(
                where=_build_window_range_filter(
                    affected_windows, max_arrival_micros or 0
                )
            )
            history = lookup_join(
                candidates, affected_windows, ["window_start"], "left_semi"
            )
            summaries.write(
                format_summary_report(
                    summarise_deduplicated(
                        merge_latest_per_hash(history, "window_start")
                    )
                ),
                batch.label,
            )

    columns = ("feed", "seq", "arrival_time", "number", "time_text", "hash_text")
    timestamped = stream.valid(TRANSACTION, RATE).filter(col("event_time").isNotNull())
    stream.consume(
        "corrected_summaries",
        timestamped.select(*columns, stream.settings.windowing.start("event_time")),
        process_batch,
    )
    return summaries


def stream_window_corrections(
    spark: SparkSession, data_dir: str, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Return event-time summaries that are published after every batch and updated when late messages arrive."""
    return FeedReplay.of(spark, data_dir, (TRANSACTION, RATE), settings).result_of(
        correct_windows
    )


def _build_window_range_filter(windows: DataFrame, now_micros: int) -> Column:
    """Build a ``window_start`` predicate that covers the given windows and allows data skipping via file statistics.

    Windows are bucketed by log2 distance from ``now_micros``, so arbitrary producer timestamps yield few ranges.
    """
    start = epoch_micros("window_start")
    ranges = windows.groupBy(
        start < now_micros, floor(log2(F.abs(start - now_micros)))
    ).agg(F.min(start), F.max(start))
    predicates = (
        col("window_start").between(*map(from_epoch_micros, row[-2:]))
        for row in ranges.collect()
    )
    return reduce(or_, predicates, lit(False))
