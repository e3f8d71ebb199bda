"""The ingestion stage of every feed job: parses each message once and appends it to a validated log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from feedstats.folders import Folder
from feedstats.functions.arrival import seq_field
from feedstats.operators.messages import (
    REJECT_COLUMNS,
    is_valid,
    parse_messages,
    clear_valid_raw_text,
)
from feedstats.schemas import CLOCK
from feedstats.settings import JobSettings
from feedstats.sinks.accepted import ACCEPTED, QUARANTINE
from feedstats.streaming.job import StreamJob

LOG = "messages"

_PARTITION_COLUMNS = ("status", "feed")


class FeedStream(StreamJob):
    """Validates a stream of raw messages and logs them for any number of downstream queries.

    The log is partitioned by ``status`` (accepted, quarantined or clock tick) and then by feed, so queries can
    prune the feeds they do not need. Malformed payloads cannot fail the stream, and Spark's file sink commits
    each batch atomically and exactly once.

    Downstream queries require every batch of ``raw_df`` to be later in ``arrival_time`` than all previous
    batches. Order within a batch does not matter.
    """

    def __init__(self, raw_df: DataFrame, feeds: Sequence[str], settings: JobSettings):
        super().__init__(raw_df.sparkSession, settings.folder, settings.parallelism)
        self.settings = settings
        self.seq_field = seq_field(raw_df)
        self._log_path = Folder(self.spark, f"{self.folder}/{LOG}").make().path
        status = (
            when(col("feed") == CLOCK, CLOCK)
            .when(is_valid(), ACCEPTED)
            .otherwise(QUARANTINE)
        )
        log_df = clear_valid_raw_text(parse_messages(raw_df, feeds)).withColumn(
            "status", status
        )
        # Put the partition columns last, so readers get the same schema even if they start on an empty log.
        self._log_schema = log_df.select(
            *log_df.drop(*_PARTITION_COLUMNS).columns, *_PARTITION_COLUMNS
        ).schema
        writer = (
            log_df.writeStream.format("parquet")
            .partitionBy(*_PARTITION_COLUMNS)
            .option("path", self._log_path)
        )
        self.produce("intake", writer)

    def log(self) -> DataFrame:
        """Return the full log as a stream, including invalid messages and clock ticks."""
        return self.spark.readStream.schema(self._log_schema).parquet(self._log_path)

    def valid(self, *feeds: str) -> DataFrame:
        """Return a stream of valid messages from the given feeds."""
        return self.log().filter((col("status") == ACCEPTED) & col("feed").isin(*feeds))

    def clocked(self, *feeds: str) -> DataFrame:
        """Like ``valid``, but keep all other rows as clock ticks to advance the watermark while the feeds are idle."""
        is_selected = (col("status") == ACCEPTED) & col("feed").isin(*feeds)
        payload_columns = ("number", "time_text", "hash_text", "found_by", "event_time")
        return self.log().select(
            when(is_selected, col("feed")).otherwise(CLOCK).alias("feed"),
            "seq",
            "arrival_time",
            *(when(is_selected, col(name)).alias(name) for name in payload_columns),
        )

    def logged(self, path: str | None = None) -> DataFrame:
        """Return a static snapshot of this run's log, or of another run's log at ``path``."""
        return self.spark.read.schema(self._log_schema).parquet(path or self._log_path)

    def quarantined(self) -> DataFrame:
        """Return the messages quarantined so far, with their feed, raw text and rejection reason."""
        return self.logged().filter(col("status") == QUARANTINE).select(*REJECT_COLUMNS)
