"""Raw feed ingestion: validation, quarantine, repair and archiving."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, octet_length

from feedstats.folders import materialize, new_work_dir
from feedstats.operators.messages import typed
from feedstats.operators.ordered import Slicer, with_preceding_aggregates
from feedstats.operators.repair import repair_quoted_numbers
from feedstats.schemas import BLOCK, FEEDS, RATE, TRANSACTION
from feedstats.sinks.accepted import REPAIRED, IngestTables
from feedstats.sources.archive import read_archive, write_archive
from feedstats.sources.tables import InputTables


def ingest(
    spark: SparkSession,
    data_dir: str,
    feeds: tuple[str, ...] = FEEDS,
    folder: str | None = None,
) -> IngestTables:
    """Parse the feeds once, write their valid messages to typed tables and quarantine the rest."""
    return ingest_inputs(
        InputTables(spark, data_dir),
        IngestTables(spark, folder or new_work_dir(spark, "ingest")),
        feeds,
    )


def ingest_inputs(
    inputs: InputTables, tables: IngestTables, feeds: tuple[str, ...] = FEEDS
) -> IngestTables:
    """Ingest each feed with one scan and one write. Feeds run concurrently so small ones do not leave cores idle."""
    write_feed = inheritable_thread_target(inputs.spark)(
        lambda feed: tables.write(inputs.parsed(feed), feed)
    )
    with ThreadPoolExecutor() as pool:
        list(pool.map(write_feed, feeds))
    return tables


def ingest_transactions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest valid transactions into a typed table and return that table."""
    return ingest(spark, data_dir, (TRANSACTION,), folder).typed(TRANSACTION)


def ingest_rates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest valid exchange rates into a typed table and return that table."""
    return ingest(spark, data_dir, (RATE,), folder).typed(RATE)


def ingest_blocks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest valid blocks into a typed table and return that table. Block hashes are optional."""
    return ingest(spark, data_dir, (BLOCK,), folder).typed(BLOCK)


def ingest_rejects(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine the invalid messages of all feeds, and return them with the reason each one failed."""
    return (
        ingest(spark, data_dir, folder=folder)
        .quarantined()
        .select("feed", "seq", "msg_value", "reason")
    )


def replay_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Move repairable messages from the quarantine in ``folder`` to the typed tables, and return them.

    Each feed's repairs are saved in a single write that replaces any earlier repairs, so replays are idempotent.
    """
    tables = IngestTables(spark, folder)
    for feed in FEEDS:
        tables.write_repairs(repair_quoted_numbers(tables.rejected(feed)), feed)
    return tables.messages(status=REPAIRED).select("feed", "seq", "number", "time_text")


def reject_repair_replay(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the feeds, then repair and return the messages that were rejected only for a quoted number."""
    folder = folder or new_work_dir(spark, "repair")
    ingest(spark, data_dir, folder=folder)
    return replay_repairs(spark, folder)


def transactions_and_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union valid transactions and rates, tagged by feed. This is the input to the window summaries."""
    return _union_with_rates(InputTables(spark, data_dir), TRANSACTION)


def blocks_and_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union valid blocks and rates, tagged by feed. This is the input to block pricing."""
    return _union_with_rates(InputTables(spark, data_dir), BLOCK)


def _union_with_rates(inputs: InputTables, feed: str) -> DataFrame:
    return typed(inputs.valid(feed), feed).unionByName(
        typed(inputs.valid(RATE), RATE), allowMissingColumns=True
    )


def feed_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid messages as one log, numbered from 1 in arrival order. Rates sort first on ties."""
    columns = (
        "feed",
        "seq",
        "arrival_time",
        "number",
        "time_text",
        "hash_text",
        "found_by",
    )
    messages = materialize(
        InputTables(spark, data_dir).valid().select(*columns), "messages"
    )
    return with_preceding_aggregates(
        messages, Slicer.by_arrival(messages), sums={"earlier": lit(1)}
    ).selectExpr(
        "feed",
        "seq",
        "earlier + 1 AS ordinal",
        "arrival_time",
        "number",
        "time_text",
        "hash_text",
        "found_by",
    )


def feed_archive(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    compression: str = "none",
) -> DataFrame:
    """Archive the raw feeds and return the archive's checksums per feed and day, for verifying completeness."""
    archive_dir = folder or new_work_dir(spark, "archive")
    write_archive(InputTables(spark, data_dir).raw(), archive_dir, compression)
    return compute_archive_checksums(read_archive(spark, archive_dir))


def compute_archive_checksums(raw_messages: DataFrame) -> DataFrame:
    """Compute row counts, payload sizes and arrival time ranges per feed and ``day`` to detect changes in transit."""
    payload_bytes = octet_length("msg_value")
    return raw_messages.groupBy("feed", "day").agg(
        count("*").alias("messages"),
        count_if(payload_bytes.isNull()).alias("null_values"),
        count_if(payload_bytes == 0).alias("empty_values"),
        F.sum(coalesce(payload_bytes, lit(0))).alias("value_bytes"),
        F.min("arrival_time").alias("first_arrival"),
        F.max("arrival_time").alias("last_arrival"),
    )
