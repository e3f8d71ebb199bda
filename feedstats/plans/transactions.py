"""Transaction-level reports and the state table that tracks the latest state of each transaction."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lead,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from feedstats.folders import materialize, new_work_dir
from feedstats.functions.arrival import first_by_arrival, last_by_arrival
from feedstats.functions.clock import epoch_micros, from_epoch_micros, seconds_between
from feedstats.operators.dedup import get_latest_per_hash
from feedstats.operators.messages import get_valid_messages, parse_messages
from feedstats.operators.pricing import convert_to_euro, with_latest_rate
from feedstats.plans.windows import deduplicate_window_transactions
from feedstats.schemas import RATE, TRANSACTION
from feedstats.sinks.table import MAX_LOADS, Table
from feedstats.sources.tables import InputTables

# Histogram bucket boundaries. An amount's band is the number of boundaries less than or equal to it.
BAND_BOUNDS = (0.0, 0.0001, 0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)

_LEDGER_SCHEMA = (
    "transaction_hash string, messages bigint, first_arrival timestamp_ntz, "
    "last struct<arrival_time: timestamp_ntz, seq: bigint, number: double, time_text: string>"
)
_LEDGER_MERGES = {"messages": F.sum, "first_arrival": F.min, "last": F.max}


def transactions_in_euro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's euro value at the latest rate (0 before the first rate) and that rate's age."""
    inputs = InputTables(spark, data_dir)
    return with_latest_rate(
        inputs.valid(TRANSACTION), inputs.valid(RATE), inputs.slicer(TRANSACTION, RATE)
    ).select(
        "seq",
        col("hash_text").alias("transaction_hash"),
        col("number").alias("amount"),
        "rate",
        seconds_between("rate_time", "arrival_time").alias("rate_age_seconds"),
        convert_to_euro("number").alias("amount_euro"),
    )


def top_transactions_daily(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return each day's largest transactions with their euro value, using the latest message per hash and day.

    Spark applies the limit to each partition before the shuffle, and only the top rows are converted to euros.
    """
    inputs = InputTables(spark, data_dir)
    latest = get_latest_per_hash(
        inputs.valid(TRANSACTION), to_date("arrival_time").alias("day"), keep=["number"]
    )
    rank = row_number().over(Window.partitionBy("day").orderBy(desc("number"), "seq"))
    top = latest.withColumn("place", rank).filter(col("place") <= places)
    return with_latest_rate(top, inputs.valid(RATE), inputs.slicer(RATE)).select(
        "day",
        "place",
        "seq",
        col("hash_text").alias("transaction_hash"),
        col("number").alias("amount"),
        convert_to_euro("number").alias("amount_euro"),
    )


def amount_histogram_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count, share of count and volume of deduplicated transactions per amount band."""
    band = expr(" + ".join(f"int(number >= {bound}D)" for bound in BAND_BOUNDS))
    return (
        deduplicate_window_transactions(InputTables(spark, data_dir))
        .groupBy(to_date("window_start").alias("day"), band.alias("band"))
        .agg(count("*").alias("transactions"), F.sum("number").alias("total_amount"))
        .withColumn(
            "count_share",
            col("transactions") / F.sum("transactions").over(Window.partitionBy("day")),
        )
    )


def cross_window_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashes counted in multiple windows, with the amount overcounted in all but their last window.

    Deduplication runs first, so the window function sees at most one row per hash and time window.
    """
    is_final = (
        lead("window_start")
        .over(Window.partitionBy("hash_text").orderBy("window_start"))
        .isNull()
    )
    return (
        deduplicate_window_transactions(InputTables(spark, data_dir))
        .filter(col("hash_text").isNotNull())
        .withColumn("is_final", is_final)
        .groupBy(col("hash_text").alias("transaction_hash"))
        .agg(
            F.sum("messages").alias("messages"),
            count("*").alias("windows"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
            F.max(when(col("is_final"), col("number"))).alias("final_amount"),
            F.sum(when(~col("is_final"), col("number"))).alias("overcounted_amount"),
        )
        .filter(col("windows") > 1)
    )


def amount_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashes received with conflicting amounts, which suggests a faulty relay or tampering.

    Window summaries silently keep the latest amount; this report exposes the overwritten values.
    """
    amounts = (
        InputTables(spark, data_dir)
        .valid(TRANSACTION)
        .filter(col("hash_text").isNotNull())
        .groupBy(col("hash_text").alias("transaction_hash"))
        .agg(
            count("*").alias("messages"),
            F.min("number").alias("min_amount"),
            F.max("number").alias("max_amount"),
            first_by_arrival("number", "msg_key").alias("first"),
            last_by_arrival("number", "msg_key").alias("last"),
        )
    )
    return amounts.filter(col("min_amount") < col("max_amount")).selectExpr(
        "* EXCEPT (first, last)",
        "first.number AS first_amount",
        "last.number AS last_amount",
        "first.msg_key AS first_sender",
        "last.msg_key AS last_sender",
    )


class TransactionStateTable:
    """Stores the latest state per transaction hash. Each load is labeled with its high-water mark."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(
            spark, path, _LEDGER_SCHEMA, key=["transaction_hash"], max_loads=MAX_LOADS
        )

    def load(self, raw: DataFrame) -> None:
        """Upsert the raw transactions past the high-water mark, compared by arrival time and then ``seq``.

        The load is incremental and idempotent: it skips earlier messages and rewrites only the affected hashes.
        """
        for label in self._table.labels()[-1:]:
            raw = raw.filter(_arrived_after(*map(int, label.split("_"))))
        (max_position,) = raw.agg(
            F.max(struct(epoch_micros("arrival_time"), "seq"))
        ).first()
        if max_position:
            batch = raw.filter(~_arrived_after(*max_position))
            self._merge(
                get_valid_messages(parse_messages(batch, [TRANSACTION])),
                "_".join(map(str, max_position)),
            )

    def _merge(self, transactions: DataFrame, label: str) -> None:
        updates = (
            transactions.filter(col("hash_text").isNotNull())
            .groupBy(col("hash_text").alias("transaction_hash"))
            .agg(
                count("*").alias("messages"),
                F.min("arrival_time").alias("first_arrival"),
                last_by_arrival("number", "time_text").alias("last"),
            )
        )
        if self._table.labels():
            updates = materialize(updates, "ledger-load")
            existing = self._table.read(matching=updates.select("transaction_hash"))
            updates = (
                updates.unionByName(existing)
                .groupBy("transaction_hash")
                .agg(
                    *(
                        agg_func(name).alias(name)
                        for name, agg_func in _LEDGER_MERGES.items()
                    )
                )
            )
        self._table.write(updates, label)

    def read(self) -> DataFrame:
        """Return the message count, first and last arrival times, and latest amount and timestamp per hash."""
        return self._table.read().selectExpr(
            "transaction_hash",
            "messages",
            "first_arrival",
            "last.arrival_time AS last_arrival",
            "last.number AS amount",
            "last.time_text AS transaction_timestamp",
        )


def transaction_ledger_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Backfill the state table with all but the last day, then upsert the last day as a nightly run would."""
    raw = InputTables(spark, data_dir).raw(TRANSACTION)
    state_table = TransactionStateTable(spark, folder or new_work_dir(spark, "ledger"))
    last_day = raw.agg(to_date(F.max("arrival_time"))).first()[0]
    if last_day:
        state_table.load(
            raw.filter(
                col("arrival_time") < lit(last_day.isoformat()).cast("timestamp_ntz")
            )
        )
        state_table.load(raw)
    return state_table.read()


def _arrived_after(micros: int, seq: int) -> Column:
    cutoff = from_epoch_micros(micros)
    return (col("arrival_time") > cutoff) | (
        (col("arrival_time") == cutoff) & (col("seq") > seq)
    )
