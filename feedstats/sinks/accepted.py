"""Typed tables for valid messages and a quarantine for invalid ones."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from feedstats.operators.messages import REJECT_COLUMNS, is_valid, clear_valid_raw_text
from feedstats.schemas import DELIVERY_SCHEMA, FEEDS, TYPED_COLUMNS
from feedstats.sinks.table import Table

ACCEPTED = "accepted"
QUARANTINE = "quarantine"
REPAIRED = "repaired"


class IngestTables:
    """One table per feed, partitioned by ``status``. Methods that take ``*feeds`` default to all three.

    A single write overwrites a feed's accepted and quarantined rows and discards earlier repairs. Each message from
    the latest ingest is therefore in exactly one of those two partitions, even when jobs share the directory.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def write(self, parsed: DataFrame, feed: str) -> None:
        """Overwrite the feed's table with the parsed messages."""
        table = self._table(feed)
        status = when(is_valid(), ACCEPTED).otherwise(QUARANTINE)
        table.write(
            _to_storage_columns(parsed, feed).withColumn("status", status),
            table.next_label("ingest"),
            replace=True,
        )

    def write_repairs(self, repaired: DataFrame, feed: str) -> None:
        """Write repaired versions of ``rejected`` messages, replacing any earlier repairs."""
        table = self._table(feed)
        label = f"repairs-before-{table.next_label('ingest')}"
        table.write(
            _to_storage_columns(repaired, feed).withColumn("status", lit(REPAIRED)),
            label,
        )

    def typed(self, feed: str) -> DataFrame:
        """Return the feed's accepted and repaired messages with feed-specific column names."""
        feed_columns = (name for name, _, _ in TYPED_COLUMNS[feed])
        return self._read(feed, ACCEPTED, REPAIRED).select(
            "seq", "arrival_time", *feed_columns, "event_time"
        )

    def messages(self, *feeds: str, status: str = ACCEPTED) -> DataFrame:
        """Return accepted or repaired messages, depending on ``status``, with the parser's shared column names."""

        def read_feed(feed: str) -> DataFrame:
            rename_map = {name: source for name, _, source in TYPED_COLUMNS[feed]}
            return (
                self._read(feed, status)
                .withColumnsRenamed(rename_map)
                .drop("msg_value", "reason", "status")
            )

        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            map(read_feed, feeds or FEEDS),
        )

    def rejected(self, feed: str) -> DataFrame:
        """Return messages that failed validation at ingest, with their raw payload and rejection reason."""
        return self._read(feed, QUARANTINE).select(*REJECT_COLUMNS)

    def quarantined(self, *feeds: str) -> DataFrame:
        """Return rejected messages that have not been repaired."""
        rejected = reduce(DataFrame.union, map(self.rejected, feeds or FEEDS))
        return rejected.join(
            self.messages(*feeds, status=REPAIRED), ["feed", "seq"], "left_anti"
        )

    def _read(self, feed: str, *statuses: str) -> DataFrame:
        return (
            self._table(feed)
            .read()
            .filter(col("status").isin(*statuses))
            .withColumn("feed", lit(feed))
        )

    def _table(self, feed: str) -> Table:
        feed_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type, _ in TYPED_COLUMNS[feed]
        )
        schema = f"{DELIVERY_SCHEMA}, {feed_ddl}, event_time timestamp_ntz, reason string, status string"
        return Table(
            self._spark,
            f"{self._folder}/ingested/{feed}",
            schema,
            partition_by=("status",),
        )


def _to_storage_columns(parsed: DataFrame, feed: str) -> DataFrame:
    return clear_valid_raw_text(parsed).withColumnsRenamed(
        {source: name for name, _, source in TYPED_COLUMNS[feed]}
    )
