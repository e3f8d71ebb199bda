"""Readers for the retained input tables, stored as Parquet files or folders in a single data directory."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from feedstats.operators.messages import (
    get_valid_messages,
    filter_by_feed,
    parse_messages,
)
from feedstats.operators.ordered import Slicer
from feedstats.schemas import (
    COMMIT_SCHEMA,
    DELIVERY_SCHEMA,
    FEEDS,
    INDEX_REQUEST_SCHEMA,
    SOURCE_COLUMNS,
    SOURCED_DOCUMENT_SCHEMA,
    STORED_DOCUMENT_SCHEMA,
)
from feedstats.sources.archive import read_archive


class InputTables:
    """Reads the input tables with their declared schemas. Methods that take feeds default to all three."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir

    def raw(self, *feeds: str) -> DataFrame:
        """Return all raw messages from the given feeds, with a ``feed`` column."""
        return _union_feeds(self._feed, feeds)

    def parsed(self, *feeds: str) -> DataFrame:
        """Return all messages from the given feeds, with their parsed fields or rejection reason.

        Each feed is parsed before the union so that its scan, parsing and filters are fused into a single loop.
        """
        return _union_feeds(
            lambda feed: parse_messages(self._feed(feed), [feed]), feeds
        )

    def valid(self, *feeds: str) -> DataFrame:
        """Return the valid messages from the given feeds."""
        return get_valid_messages(self.parsed(*feeds))

    def slicer(self, *feeds: str) -> Slicer:
        """Build a slicer that splits the feeds into balanced ranges by arrival order, without reading payloads."""
        return Slicer.by_arrival(self.raw(*feeds))

    def offset_commits(self) -> DataFrame:
        """Read the log of offsets committed by the feed consumers."""
        return self._read("offset_commits", COMMIT_SCHEMA)

    def stored_documents(self) -> DataFrame:
        """Read the document store export, which has one row per document key."""
        return self._read("stored_documents", STORED_DOCUMENT_SCHEMA)

    def sourced_documents(self) -> DataFrame:
        """Read the export of a store with random IDs, adding each document's declared ``source_id`` (null if absent)."""
        source_ids = (
            when(col("doc_index") == index, col(column))
            for index, column in SOURCE_COLUMNS.items()
        )
        documents = self._read("feed_documents", SOURCED_DOCUMENT_SCHEMA)
        return documents.withColumn("source_id", coalesce(*source_ids)).drop(
            *SOURCE_COLUMNS.values()
        )

    def index_requests(self) -> DataFrame:
        """Read pending writes to the document store. Rows with the same ``request_id`` are duplicates."""
        return self._read("index_requests", INDEX_REQUEST_SCHEMA)

    def _feed(self, feed: str) -> DataFrame:
        return self._read(f"{feed}_feed", DELIVERY_SCHEMA).withColumn("feed", lit(feed))

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self._data_dir}/{table}.parquet"
        )


class ArchivedFeeds(InputTables):
    """Reads the feeds from an archive created by ``write_archive`` instead of from tables."""

    def _feed(self, feed: str) -> DataFrame:
        return filter_by_feed(read_archive(self.spark, self._data_dir), feed).drop(
            "day"
        )


def _union_feeds(
    read_feed: Callable[[str], DataFrame], feeds: Sequence[str]
) -> DataFrame:
    return reduce(DataFrame.unionByName, map(read_feed, feeds or FEEDS))
