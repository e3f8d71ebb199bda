"""Batch jobs that build documents from the retained feeds and load them into the document store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, lit

from feedstats.folders import materialize
from feedstats.functions.arrival import arrival_struct
from feedstats.functions.clock import FIVE_MINUTES, epoch_seconds, floor_time
from feedstats.operators.documents import (
    Ids,
    build_block_documents,
    document_id,
    build_document_report,
    rate_documents,
    build_summary_documents,
)
from feedstats.operators.groups import with_group_totals
from feedstats.operators.ordered import Slicer
from feedstats.operators.pricing import price_blocks
from feedstats.operators.requests import normalise_params
from feedstats.operators.summaries import summarise_windows
from feedstats.plans.blocks import priced_blocks
from feedstats.plans.ingest import ingest_inputs
from feedstats.schemas import (
    DOCUMENT_KEY_COLUMNS,
    BLOCK,
    BLOCKS_INDEX,
    RATE,
    RATES_INDEX,
    TRANSACTION,
    TRANSACTIONS_INDEX,
)
from feedstats.settings import JobSettings
from feedstats.sinks.accepted import IngestTables
from feedstats.sinks.bulk import BulkFileSink
from feedstats.sinks.table import job_label
from feedstats.sources.tables import InputTables

_BACKFILL_LABEL = "backfill"


def feed_documents(
    transactions: DataFrame,
    blocks: DataFrame,
    rates: DataFrame,
    slicer: Slicer,
    settings: JobSettings,
) -> DataFrame:
    """Build the documents for all three indices from valid messages. Reads ``rates`` three times."""
    summaries = summarise_windows(
        transactions.unionByName(rates, allowMissingColumns=True), settings.windowing
    )
    return (
        build_summary_documents(summaries, settings.windowing.seconds, settings.ids)
        .unionByName(
            build_block_documents(price_blocks(blocks, rates, slicer), settings.ids)
        )
        .unionByName(rate_documents(rates, settings.ids))
    )


def build_documents_from_inputs(
    inputs: InputTables, settings: JobSettings
) -> DataFrame:
    """Build the documents for all three indices, parsing each input table once."""
    rates = materialize(inputs.valid(RATE).drop("msg_key", "event_time"), "rates")
    return feed_documents(
        inputs.valid(TRANSACTION),
        inputs.valid(BLOCK),
        rates,
        inputs.slicer(BLOCK, RATE),
        settings,
    )


def documents_all(
    spark: SparkSession, data_dir: str, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Return window summaries, priced blocks and rates as JSON documents, each with its target index and type."""
    return _to_index_requests(
        build_documents_from_inputs(settings.inputs(spark, data_dir), settings)
    )


def documents_transactions(
    spark: SparkSession, data_dir: str, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Return the documents for the transactions index: one summary per window."""
    summaries = summarise_windows(
        settings.inputs(spark, data_dir).valid(TRANSACTION, RATE), settings.windowing
    )
    return _to_index_requests(
        build_summary_documents(summaries, settings.windowing.seconds, settings.ids)
    )


def documents_blocks(
    spark: SparkSession, data_dir: str, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Return the documents for the blocks index: each block with its reward in coins and in euro."""
    return _to_index_requests(
        build_block_documents(
            priced_blocks(settings.inputs(spark, data_dir)), settings.ids
        )
    )


def documents_rates(
    spark: SparkSession, data_dir: str, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Return the documents for the rates index: each valid rate as received."""
    return _to_index_requests(
        rate_documents(settings.inputs(spark, data_dir).valid(RATE), settings.ids)
    )


def _to_index_requests(documents: DataFrame) -> DataFrame:
    return documents.select(
        "doc_index",
        "source_id",
        "doc_type",
        "doc_id",
        "document",
        lit("{}").alias("params"),
    )


def export_bulk_files(
    spark: SparkSession, data_dir: str, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Write all documents as typed bulk requests for a search store, and return the contents of the files."""
    settings = settings.in_folder(spark, "bulk-export")
    sink = BulkFileSink(f"{settings.folder}/bulk", typed=True)
    sink.put(
        build_documents_from_inputs(settings.inputs(spark, data_dir), settings),
        "export",
    )
    return sink.read(spark).select(*DOCUMENT_KEY_COLUMNS, "document")


def backfill_feeds_to_store(
    spark: SparkSession, data_dir: str, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Rebuild all three indices from the retained feeds, producing the same result as streaming them.

    Each message is parsed once. Rerunning in the same folder is idempotent, even after a failure.
    A run in another folder upserts by id and leaves all other documents unchanged.
    Returns the documents as read back from the store.
    """
    settings = settings.in_folder(spark, "backfill")
    tables = ingest_inputs(
        settings.inputs(spark, data_dir), IngestTables(spark, settings.folder)
    )
    transactions, blocks, rates = map(tables.messages, (TRANSACTION, BLOCK, RATE))
    slicer = Slicer.by_arrival(blocks.unionByName(rates, allowMissingColumns=True))
    documents = feed_documents(transactions, blocks, rates, slicer, settings)
    settings.sink(spark).put(documents, job_label(_BACKFILL_LABEL, settings.folder))
    return build_document_report(settings.document_store(spark).read())


def document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's natural-key id, flagging the last write when several documents share an id.

    Ids depend only on the window, the message or the block hash, so replays overwrite existing documents.
    """
    inputs = InputTables(spark, data_dir)

    def select_document_ids(
        df: DataFrame, index: str, source_id_col: str, *extra_cols: str
    ) -> DataFrame:
        doc_id = document_id(index, col(source_id_col), Ids.NATURAL).alias("doc_id")
        return df.select(
            lit(index).alias("doc_index"),
            col(source_id_col).alias("source_id"),
            doc_id,
            *extra_cols,
        )

    rates = materialize(inputs.valid(RATE).select("seq", "arrival_time"), "rates")
    window_messages = inputs.valid(TRANSACTION).select(*rates.columns).union(rates)
    window_starts = window_messages.select(
        floor_time("arrival_time", FIVE_MINUTES).alias("start")
    ).distinct()
    window_ids = select_document_ids(
        window_starts.withColumn("seconds", epoch_seconds("start")),
        TRANSACTIONS_INDEX,
        "seconds",
    )
    unique_ids = window_ids.unionByName(select_document_ids(rates, RATES_INDEX, "seq"))
    block_ids = with_group_totals(
        materialize(
            select_document_ids(
                inputs.valid(BLOCK), BLOCKS_INDEX, "seq", "arrival_time", "seq"
            ),
            "blocks",
        ),
        keys=["doc_id"],
        spread_by=["seq"],
        totals={"writes": (F.sum, lit(1)), "last": (F.max, arrival_struct())},
    )
    return unique_ids.selectExpr("*", "1L AS writes", "true AS survives").unionByName(
        block_ids.select(
            *unique_ids.columns,
            "writes",
            (col("last.seq") == col("seq")).alias("survives"),
        )
    )


def document_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each index request's options into string key-value rows. An empty map yields one row of nulls."""
    requests = (
        InputTables(spark, data_dir)
        .index_requests()
        .select("request_id", "params")
        .distinct()
    )
    return normalise_params(requests).select(
        "request_id",
        explode_outer("options").alias("param_key", "param_value"),
        "defaulted",
    )
