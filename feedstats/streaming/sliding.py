"""Sliding-window transaction summaries over the past hour, refreshed every few minutes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedstats.functions.clock import (
    FIVE_MINUTES,
    HOUR,
    MICROS_PER_SECOND,
    duration,
    floor_time,
    from_epoch_micros,
)
from feedstats.operators.dedup import (
    DEDUPLICATED_FIELDS,
    get_latest_per_hash,
    merge_latest_per_hash,
)
from feedstats.operators.summaries import (
    SUMMARY_SCHEMA,
    summarise_sliding,
    format_summary_report,
)
from feedstats.schemas import CLOCK, RATE, TRANSACTION
from feedstats.settings import JobSettings
from feedstats.sinks.table import Table
from feedstats.streaming.intake import FeedStream
from feedstats.streaming.job import MicroBatch
from feedstats.streaming.replay import FeedReplay


def summarise_past_hour(
    stream: FeedStream, length: int = HOUR, slide: int = FIVE_MINUTES
) -> Table:
    """Write each sliding window's summary once, in the batch whose latest arrival time reaches the window's end.

    A watermarked sliding aggregation would store every hash once per overlapping window. Instead, each batch appends
    its hashes once per slide-sized pane. Only batches that close windows read panes, and only those the windows cover.
    """
    summaries_table = stream.table("sliding_summaries", SUMMARY_SCHEMA)
    panes_table = stream.table(
        "panes",
        f"pane timestamp_ntz, {stream.seq_field}, {DEDUPLICATED_FIELDS}",
        order_by=["pane"],
    )
    slide_micros = slide * MICROS_PER_SECOND

    def process_batch(batch: MicroBatch) -> None:
        messages_df = batch.rows.filter(col("feed") != CLOCK)
        panes_table.write(
            get_latest_per_hash(
                messages_df, floor_time("arrival_time", slide).alias("pane")
            ),
            batch.label,
        )
        previous_micros, current_micros = batch.advance_clock()
        if current_micros is None or (
            previous_micros is not None
            and previous_micros // slide_micros == current_micros // slide_micros
        ):
            return

        def was_open(start_column: str) -> Column:
            return (
                lit(True)
                if previous_micros is None
                else col(start_column)
                > from_epoch_micros(previous_micros) - duration(length)
            )

        windows_df = summarise_sliding(
            merge_latest_per_hash(panes_table.read(where=was_open("pane")), "pane"),
            length,
            slide,
        )
        has_ended = col("window_start") + duration(length) <= from_epoch_micros(
            current_micros
        )
        summaries_table.write(
            format_summary_report(
                windows_df.filter(was_open("window_start") & has_ended)
            ),
            batch.label,
        )

    stream.consume(
        "sliding_summaries",
        stream.clocked(TRANSACTION, RATE).drop("found_by", "event_time"),
        process_batch,
    )
    return summaries_table


def stream_sliding_stats(
    spark: SparkSession, data_dir: str, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Replay transactions and rates, and return summaries of one-hour windows that slide every five minutes."""
    return FeedReplay.of(spark, data_dir, (TRANSACTION, RATE), settings).result_of(
        summarise_past_hour
    )
