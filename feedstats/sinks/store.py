"""Document sinks: a file-based store, Elasticsearch and the console."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from feedstats.operators.requests import get_options_column
from feedstats.schemas import DOCUMENT_KEY_COLUMNS, STORED_DOCUMENT_SCHEMA
from feedstats.session import cached
from feedstats.sinks.table import MAX_LOADS, Table

_PLAIN_INDEX_NAME = r"\A[A-Za-z0-9][A-Za-z0-9_.-]{0,99}\z"
_OTHER_INDICES = "_other"

_TEXT_FIELD = "feedstats_text"
# Ingest pipeline required by ``ElasticsearchSink``. It parses the JSON string field into the document source.
UNPACKING_PIPELINE = {
    "processors": [
        {"json": {"field": _TEXT_FIELD, "add_to_root": True}},
        {"remove": {"field": _TEXT_FIELD}},
    ]
}


class DocumentSink(Protocol):
    """Writes documents by key. Writes must be idempotent: repeating one must not create duplicates."""

    def put(self, documents: DataFrame, label: str) -> None: ...


class DocumentStore:
    """Stores JSON documents keyed by ``(doc_index, doc_type, doc_id)`` and partitioned by index.

    In addition to the exported columns, ``source_id`` identifies a document's source message or window and
    ``request_id`` the index request that wrote it. Each is null when not applicable.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{STORED_DOCUMENT_SCHEMA}, source_id bigint, request_id bigint, index string"
        self.table = Table(
            spark,
            path,
            schema,
            key=("index", *DOCUMENT_KEY_COLUMNS),
            partition_by=("index",),
            max_loads=MAX_LOADS,
        )

    def put(self, documents: DataFrame, label: str, replace: bool = False) -> None:
        """Upsert the documents, or overwrite the entire store if ``replace`` is set."""
        defaults = {
            "doc_version": "1L",
            "source_id": "CAST(NULL AS BIGINT)",
            "request_id": "CAST(NULL AS BIGINT)",
        }
        missing_columns = {
            name: expr(value)
            for name, value in defaults.items()
            if name not in documents.columns
        }
        # Index names come from the data and may not be valid partition directory names.
        index = when(
            col("doc_index").rlike(_PLAIN_INDEX_NAME), col("doc_index")
        ).otherwise(_OTHER_INDICES)
        self.table.write(
            documents.withColumns({**missing_columns, "index": index}), label, replace
        )

    def read(
        self, *indices: str, where: Column | None = None, **read_options: object
    ) -> DataFrame:
        """Read documents from the given indices (default: all). See ``Table.read`` for the other arguments."""
        if indices:
            index_filter = col("index").isin(*indices)
            where = index_filter if where is None else index_filter & where
        return self.table.read(where=where, **read_options).drop("index")

    def seed(self, exported: DataFrame) -> "DocumentStore":
        """Seed this store from another store's export, unless it has already been seeded."""
        if "export" not in self.table.labels():
            self.put(exported, "export")
        return self


class ElasticsearchSink:
    """Indexes documents into Elasticsearch through the elasticsearch-hadoop connector, which must be installed.

    A single write uses each row's index, type, ID, body and ``routing`` option, so a retried batch overwrites its
    documents. The connector cannot send pre-serialized JSON with a key stored outside that JSON. The body is therefore
    sent as a string field, and ``UNPACKING_PIPELINE`` must be registered on the cluster under the name given by
    ``pipeline``. For other request options, use ``BulkFileSink``. Elasticsearch 7 and later have no document types;
    set ``typed`` for older versions.
    """

    def __init__(
        self,
        nodes: str,
        options: Mapping[str, str] | None = None,
        typed: bool = False,
        pipeline: str = "feedstats-unpack",
        connector: str = "org.elasticsearch.spark.sql",
    ):
        self.options = {
            "es.nodes": nodes,
            "es.write.operation": "index",
            "es.mapping.id": "doc_id",
            "es.mapping.routing": "routing",
            "es.mapping.include": _TEXT_FIELD,
            "es.ingest.pipeline": pipeline,
            **(options or {}),
        }
        self._resource = "{doc_index}/{doc_type}" if typed else "{doc_index}"
        self._connector = connector

    def put(self, documents: DataFrame, label: str) -> None:
        # Elasticsearch routes by document ID by default.
        routing = coalesce(get_options_column(documents)["routing"], "doc_id")
        records = documents.select(
            *DOCUMENT_KEY_COLUMNS,
            routing.alias("routing"),
            col("document").alias(_TEXT_FIELD),
        )
        records.write.format(self._connector).options(**self.options).mode(
            "append"
        ).save(self._resource)


class ConsoleEchoSink:
    """Writes each batch to the wrapped sink and prints its first documents for debugging."""

    def __init__(self, sink: DocumentSink, num_rows: int = 20):
        self._sink = sink
        self._shown = num_rows

    def put(self, documents: DataFrame, label: str) -> None:
        with cached(documents):
            self._sink.put(documents, label)
            documents.select(*DOCUMENT_KEY_COLUMNS, "document").show(
                self._shown, truncate=False
            )
