"""Upserts a stream of index requests into the document store by document key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedstats.functions.clock import epoch_micros, from_epoch_micros
from feedstats.operators.messages import is_valid
from feedstats.operators.requests import (
    apply_requests,
    validate_requests,
    deduplicate_requests,
)
from feedstats.schemas import DOCUMENT_KEY_COLUMNS, REJECTED_REQUEST_SCHEMA
from feedstats.session import cached
from feedstats.settings import JobSettings
from feedstats.sinks.store import DocumentStore
from feedstats.sinks.table import Table
from feedstats.sources.tables import InputTables
from feedstats.streaming.job import MicroBatch, StreamJob
from feedstats.streaming.replay import Replay


def upsert_request_stream(
    job: StreamJob, requests_df: DataFrame, store: DocumentStore
) -> Table:
    """Upsert each batch of requests into the store, and return the quarantine table of incomplete requests.

    Requests can arrive out of order and duplicates at any time, so request IDs are retained indefinitely. They are
    stored in a table because streaming ``dropDuplicates`` would shuffle all duplicates of an ID to one task.
    """
    seen_ids_table = job.table("seen", "request_id bigint", order_by=["request_id"])
    rejected_table = job.table("refused", REJECTED_REQUEST_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        min_id, max_id = batch.rows.agg(
            F.min("request_id"), F.max("request_id")
        ).first()
        seen_ids_df = seen_ids_table.read(
            before=batch.label, where=col("request_id").between(min_id, max_id)
        )
        with cached(
            validate_requests(deduplicate_requests(batch.rows, seen_ids_df))
        ) as validated_df:
            seen_ids_table.write(validated_df, batch.label)
            rejected_table.write(validated_df.filter(~is_valid()), batch.label)
            _upsert(store, validated_df.filter(is_valid()), batch.label)

    job.consume("requests", requests_df, process_batch)
    return rejected_table


def stream_store_upsert(
    spark: SparkSession, data_dir: str, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Seed a store with the exported documents, stream the pending requests into it, and return its contents."""
    settings = settings.in_folder(spark, "upsert")
    inputs = InputTables(spark, data_dir)
    store = settings.document_store(spark).seed(inputs.stored_documents())
    replay = Replay(inputs.index_requests(), "requested_at", settings)
    job = StreamJob(spark, settings.folder, settings.parallelism)
    upsert_request_stream(job, replay.stream(), store)
    replay.run(job)
    return store.read().select(
        *DOCUMENT_KEY_COLUMNS, "doc_version", "indexed_at", "document"
    )


def _upsert(store: DocumentStore, requests_df: DataFrame, label: str) -> None:
    """Upsert using version metadata, reading document bodies only where a newer stored request takes precedence."""
    keys_df = requests_df.select(*DOCUMENT_KEY_COLUMNS).distinct()
    versions_df = store.read(
        before=label,
        matching=keys_df,
        columns=("doc_version", "indexed_at", "request_id"),
    )
    with cached(
        apply_requests(
            requests_df, versions_df.withColumn("document", lit(None).cast("string"))
        )
    ) as merged_df:
        superseded_df = merged_df.filter("document IS NULL").drop("document")
        (min_indexed_micros,) = superseded_df.agg(
            F.min(epoch_micros("indexed_at"))
        ).first()
        documents_df = merged_df.filter("document IS NOT NULL")
        if min_indexed_micros is not None:
            is_recent = col("request_id").isNotNull() & (
                col("indexed_at") >= from_epoch_micros(min_indexed_micros)
            )
            bodies_df = store.read(
                before=label,
                matching=superseded_df.select(*DOCUMENT_KEY_COLUMNS),
                where=is_recent,
                columns=["document"],
            )
            documents_df = documents_df.unionByName(
                superseded_df.join(bodies_df, list(DOCUMENT_KEY_COLUMNS))
            )
        store.put(documents_df, label)
