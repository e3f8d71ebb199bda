"""The main job: streams window summaries, priced blocks and rates into the document store.

Each ``index_*`` function registers its queries on a live or replayed feed stream. The ``stream_*`` functions
replay retained feeds through those queries and return the stored documents.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedstats.functions.clock import HOUR, from_epoch_seconds, to_instant
from feedstats.operators.dedup import get_latest_per_hash, merge_latest_per_hash
from feedstats.operators.documents import (
    build_block_documents,
    build_document_report,
    rate_documents,
    build_summary_documents,
)
from feedstats.operators.groups import lookup_join
from feedstats.operators.messages import filter_by_feed
from feedstats.operators.ordered import Slicer
from feedstats.operators.pricing import price_blocks
from feedstats.operators.summaries import (
    Windowing,
    deduplicate_until_window_close,
    summarise_deduplicated,
)
from feedstats.schemas import (
    BLOCK,
    BLOCKS_INDEX,
    FEEDS,
    RATE,
    RATES_INDEX,
    TRANSACTION,
    TRANSACTIONS_INDEX,
)
from feedstats.session import cached
from feedstats.settings import JobSettings
from feedstats.sinks.store import DocumentSink
from feedstats.streaming.intake import FeedStream
from feedstats.streaming.job import MicroBatch
from feedstats.streaming.pricing import carry_forward_rates
from feedstats.streaming.replay import FeedReplay

Indexer = Callable[[FeedStream, DocumentSink, JobSettings], None]


def index_summaries(
    stream: FeedStream,
    sink: DocumentSink,
    settings: JobSettings,
    earlier: DataFrame | None = None,
) -> None:
    """Index each window's summary once, when the watermark passes the end of the window.

    All rows share one watermark. With a watermark per feed, an idle rate feed would keep every window open.
    Transactions and rates in ``earlier`` count only towards windows that receive new ones from the stream.
    """

    def write_summaries(deduplicated_df: DataFrame, label: str) -> None:
        sink.put(
            build_summary_documents(
                summarise_deduplicated(deduplicated_df),
                settings.windowing.seconds,
                settings.ids,
            ),
            label,
        )

    def process_batch(batch: MicroBatch) -> None:
        if earlier is None:
            write_summaries(batch.rows, batch.label)
            return
        with cached(batch.rows) as batch_df:
            windows_df = (
                batch_df.filter(col("feed").isin(TRANSACTION, RATE))
                .select("window_start")
                .distinct()
            )
            previous_df = get_latest_per_hash(
                earlier, settings.windowing.start("arrival_time")
            )
            combined_df = batch_df.unionByName(
                lookup_join(previous_df, windows_df, ["window_start"], "left_semi")
            )
            write_summaries(
                merge_latest_per_hash(combined_df, "window_start"), batch.label
            )

    messages_df = stream.clocked(TRANSACTION, RATE).withColumn(
        "time", to_instant("arrival_time")
    )
    closed_windows_df = deduplicate_until_window_close(
        messages_df.withWatermark("time", "0 seconds"), settings.windowing, "time"
    )
    stream.consume("summaries", closed_windows_df, process_batch)


def index_blocks(
    stream: FeedStream,
    sink: DocumentSink,
    settings: JobSettings,
    earlier: DataFrame | None = None,
) -> None:
    """Index each block priced at the latest rate, which persists across restarts and may come from ``earlier``."""

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            rates_df = carry_forward_rates(batch)
            if earlier is not None:
                rates_df = rates_df.union(
                    filter_by_feed(earlier, RATE).select(*rates_df.columns)
                )
            priced_df = price_blocks(
                filter_by_feed(batch_df, BLOCK), rates_df, Slicer.by_arrival(batch_df)
            )
            sink.put(build_block_documents(priced_df, settings.ids), batch.label)

    unused_columns = ("msg_key", "msg_value", "event_time", "reason", "status")
    stream.consume(
        "blocks", stream.valid(BLOCK, RATE).drop(*unused_columns), process_batch
    )


def index_rates(stream: FeedStream, sink: DocumentSink, settings: JobSettings) -> None:
    """Index each valid rate unchanged."""
    documents_df = rate_documents(stream.valid(RATE), settings.ids)
    stream.consume(
        "rates", documents_df, lambda batch: sink.put(batch.rows, batch.label)
    )


def index_feeds(
    stream: FeedStream,
    sink: DocumentSink,
    settings: JobSettings,
    earlier: DataFrame | None = None,
) -> None:
    """Populate all three indices. ``earlier`` holds valid transactions and rates indexed by a previous run."""
    index_summaries(stream, sink, settings, earlier)
    index_blocks(stream, sink, settings, earlier)
    index_rates(stream, sink, settings)


def stream_feeds_to_store(
    spark: SparkSession, data_dir: str, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Run the full job: validate the three feeds, summarise transactions, price blocks and index the results."""
    return _replay_into_store(
        FeedReplay.of(spark, data_dir, FEEDS, settings), index_feeds
    )


def stream_transaction_stats(
    spark: SparkSession, data_dir: str, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Aggregate streamed transactions and rates into window summaries in coins and euros, and index them."""
    stream = FeedReplay.of(spark, data_dir, (TRANSACTION, RATE), settings)
    return _replay_into_store(stream, index_summaries, TRANSACTIONS_INDEX).select(
        from_epoch_seconds("source_id").alias("window_start"),
        "max_amount",
        "max_amount_euro",
        col("amount").alias("transaction_total_amount"),
        col("amount_euro").alias("transaction_total_amount_euro"),
        "nb_transaction",
        col("time_text").alias("transaction_timestamp"),
    )


def stream_hourly_stats(
    spark: SparkSession, data_dir: str, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Run ``stream_transaction_stats`` with one-hour tumbling windows."""
    return stream_transaction_stats(
        spark, data_dir, replace(settings, windowing=Windowing(HOUR))
    )


def stream_block_stats(
    spark: SparkSession, data_dir: str, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Stream blocks, price each reward at the latest rate seen, and index them."""
    stream = FeedReplay.of(spark, data_dir, (BLOCK, RATE), settings)
    return _replay_into_store(stream, index_blocks, BLOCKS_INDEX).selectExpr(
        "source_id AS seq",
        "found_by",
        "amount AS block_reward",
        "amount_euro AS block_reward_euro",
        "time_text AS block_timestamp",
    )


def stream_rate_documents(
    spark: SparkSession, data_dir: str, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Validate streamed exchange rates and write them to the rates index."""
    stream = FeedReplay.of(spark, data_dir, (RATE,), settings)
    return _replay_into_store(stream, index_rates, RATES_INDEX).selectExpr(
        "source_id AS seq",
        "doc_index",
        "doc_type",
        "doc_id",
        "amount AS rate",
        "time_text AS rate_timestamp",
    )


def _replay_into_store(
    stream: FeedReplay, indexer: Indexer, *indices: str
) -> DataFrame:
    indexer(stream, stream.settings.sink(stream.spark), stream.settings)
    stream.run()
    return build_document_report(
        stream.settings.document_store(stream.spark).read(*indices)
    )
