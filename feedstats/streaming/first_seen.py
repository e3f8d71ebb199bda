"""Streaming jobs that deduplicate resent messages across windows and batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedstats.functions.arrival import first_by_arrival
from feedstats.functions.clock import from_epoch_micros
from feedstats.operators.dedup import deduplicate_within_timeout
from feedstats.operators.messages import filter_by_feed
from feedstats.operators.ordered import Slicer
from feedstats.operators.pricing import price_blocks
from feedstats.schemas import BLOCK, RATE, TRANSACTION
from feedstats.session import cached
from feedstats.settings import JobSettings
from feedstats.sinks.table import Table
from feedstats.streaming.intake import FeedStream
from feedstats.streaming.job import MicroBatch
from feedstats.streaming.pricing import carry_forward_rates
from feedstats.streaming.replay import FeedReplay

# Seconds before an unacknowledged message is redelivered.
REPLAY_TIMEOUT_SECONDS = 4_000


def pass_new_transactions(
    stream: FeedStream, timeout: int = REPLAY_TIMEOUT_SECONDS
) -> Table:
    """Append transactions deduplicated by hash, expiring each hash's state after ``timeout`` seconds of inactivity.

    Every occurrence must reset the timeout, and the first message to arrive must be the one kept. Spark's
    ``dropDuplicatesWithinWatermark`` guarantees neither. Rows with null hashes are always kept.
    """
    schema = f"{stream.seq_field}, arrival_time timestamp_ntz, transaction_hash string, amount double"
    output_table = stream.table("passed", schema)

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows):
            new_transactions = _filter_new_rows(batch).withColumnsRenamed(
                {"hash_text": "transaction_hash", "number": "amount"}
            )
            output_table.write(new_transactions, batch.label)

    transactions = stream.valid(TRANSACTION).select(
        "hash_text", "arrival_time", "seq", "number"
    )
    has_hash = col("hash_text").isNotNull()
    deduplicated = deduplicate_within_timeout(
        transactions.filter(has_hash), timeout
    ).unionByName(transactions.filter(~has_hash))
    stream.consume("passed", deduplicated, process_batch, mode="update")
    return output_table


def stream_dedup_transactions(
    spark: SparkSession,
    data_dir: str,
    settings: JobSettings = JobSettings(),
    timeout: int = REPLAY_TIMEOUT_SECONDS,
) -> DataFrame:
    """Return transactions with resent and replayed duplicates removed."""
    return FeedReplay.of(spark, data_dir, (TRANSACTION,), settings).result_of(
        pass_new_transactions, timeout=timeout
    )


def total_miners(stream: FeedStream) -> Table:
    """Upsert running totals for the miners in each batch. Blocks are deduplicated by hash, with no state expiry."""
    totals = stream.table(
        "miners",
        "found_by string, blocks bigint, reward double, reward_euro double, last_arrival timestamp_ntz",
        key=["found_by"],
    )

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as df:
            blocks = price_blocks(
                filter_by_feed(_filter_new_rows(batch), BLOCK),
                carry_forward_rates(batch),
                Slicer.by_arrival(df),
            )
            increments = blocks.selectExpr(
                "found_by",
                "1L AS blocks",
                "number AS reward",
                "block_reward_euro AS reward_euro",
                "arrival_time AS last_arrival",
            )
            previous_totals = totals.read(
                before=batch.label,
                matching=filter_by_feed(df, BLOCK).select("found_by").distinct(),
            )
            updated_totals = (
                increments.unionByName(previous_totals)
                .groupBy("found_by")
                .agg(
                    *(
                        F.sum(name).alias(name)
                        for name in ("blocks", "reward", "reward_euro")
                    ),
                    F.max("last_arrival").alias("last_arrival"),
                )
            )
            totals.write(updated_totals, batch.label)

    columns = ("feed", "seq", "arrival_time", "number", "found_by")
    messages = stream.valid(BLOCK, RATE)
    has_hash = col("hash_text").isNotNull()
    without_hash = messages.filter(~has_hash).select(*columns)
    stream.consume(
        "miners",
        _get_first_block_messages(messages.filter(has_hash)).unionByName(without_hash),
        process_batch,
        mode="update",
    )
    return totals


def stream_miner_totals(
    spark: SparkSession, data_dir: str, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Return block counts and rewards per miner, in coins and in euros at the rate when each block first arrived."""
    return FeedReplay.of(spark, data_dir, (BLOCK, RATE), settings).result_of(
        total_miners
    )


def _get_first_block_messages(blocks: DataFrame) -> DataFrame:
    """Return the first message to arrive per hash. ``dropDuplicates`` would keep an arbitrary row from its first batch."""
    return (
        blocks.groupBy("hash_text")
        .agg(first_by_arrival("feed", "number", "found_by").alias("first"))
        .select("first.*")
    )


def _filter_new_rows(batch: MicroBatch) -> DataFrame:
    """Keep rows that arrived after all earlier batches, since update mode re-emits a key's first message on duplicates."""
    high_water_mark, _ = batch.advance_clock()
    return (
        batch.rows
        if high_water_mark is None
        else batch.rows.filter(col("arrival_time") > from_epoch_micros(high_water_mark))
    )
