"""Windowed transaction summaries and related diagnostic and rollup reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    to_date,
    when,
)

from feedstats.folders import materialize
from feedstats.functions.arrival import last_by_arrival
from feedstats.functions.clock import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    duration,
    floor_time,
    explode_periods,
)
from feedstats.operators.dedup import get_latest_per_hash
from feedstats.operators.pricing import convert_to_euro, with_latest_rate
from feedstats.operators.summaries import (
    Windowing,
    summarise_windows,
    format_summary_report,
)
from feedstats.schemas import RATE, TRANSACTION
from feedstats.sources.tables import InputTables

_TIME_COLUMNS = {"arrival": "arrival_time", "event": "event_time"}


def transaction_stats(
    spark: SparkSession, data_dir: str, seconds: int, clock: str
) -> DataFrame:
    """Aggregate transactions over tumbling windows of the given duration, by ``arrival`` or ``event`` time.

    Event-time windows exclude messages without an event time and include all others, regardless of lateness.
    """
    if clock not in _TIME_COLUMNS:
        raise ValueError(
            f"the clock must be {' or '.join(_TIME_COLUMNS)}, not {clock!r}"
        )
    messages = InputTables(spark, data_dir).valid(TRANSACTION, RATE)
    return format_summary_report(
        summarise_windows(messages, Windowing(seconds), _TIME_COLUMNS[clock])
    )


def transaction_stats_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count, total and maximum per five-minute arrival window, in coins and euros."""
    return transaction_stats(spark, data_dir, FIVE_MINUTES, "arrival")


def transaction_stats_1h(
    spark: SparkSession, data_dir: str, seconds: int = HOUR, clock: str = "event"
) -> DataFrame:
    """Aggregate transactions per window, using hourly event-time windows by default."""
    return transaction_stats(spark, data_dir, seconds, clock)


def deduplicate_window_transactions(
    inputs: InputTables, keep: Sequence[str] = ("number",)
) -> DataFrame:
    """Return the latest transaction per hash and five-minute ``window_start``."""
    return get_latest_per_hash(
        inputs.valid(TRANSACTION), Windowing().start("arrival_time"), keep=keep
    )


def tx_dedup_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's deduplicated transactions with their message counts before deduplication."""
    return deduplicate_window_transactions(
        InputTables(spark, data_dir), keep=("number", "time_text")
    ).selectExpr(
        "seq",
        "window_start",
        "hash_text AS transaction_hash",
        "number AS amount",
        "time_text AS transaction_timestamp",
        "messages",
    )


def window_last_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate applied to each window. Windows without one get a rate of 0 and a null ``rate_seq``."""
    inputs = InputTables(spark, data_dir)
    transaction_counts = (
        inputs.valid(TRANSACTION).groupBy(Windowing().start("arrival_time")).count()
    )
    return transaction_counts.join(
        compute_closing_rates(inputs.valid(RATE)), "window_start", "full"
    ).selectExpr(
        "window_start",
        "coalesce(count, 0) AS nb_transaction",
        "coalesce(nb_rate, 0) AS nb_rate",
        "coalesce(close, 0D) AS rate",
        "seq AS rate_seq",
    )


def compute_closing_rates(rates: DataFrame) -> DataFrame:
    """Return the rate count and the last rate's ``seq`` and value (``close``) per five-minute window with rates."""
    return (
        rates.groupBy(Windowing().start("arrival_time"))
        .agg(count("*").alias("nb_rate"), last_by_arrival("number").alias("last"))
        .selectExpr("window_start", "nb_rate", "last.seq", "last.number AS close")
    )


def transaction_stats_carried_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled five-minute series for charts, forward-filling missing rates."""
    return (
        build_gap_filled_windows(InputTables(spark, data_dir))
        .selectExpr(
            "window_start",
            "nb_transaction",
            "total_amount",
            "coalesce(own_rate, earlier_rate, 0D) AS rate",
            "own_rate IS NULL AND earlier_rate IS NOT NULL AS carried",
        )
        .withColumn("total_amount_euro", convert_to_euro("total_amount"))
    )


def build_gap_filled_windows(inputs: InputTables) -> DataFrame:
    """Build all five-minute windows, including empty ones, for each day that has a transaction or a rate.

    Each row has its counts, ``total_amount``, ``own_rate`` and the ``earlier_rate`` in effect at the window start.
    """
    summaries = summarise_windows(inputs.valid(TRANSACTION, RATE)).selectExpr(
        "window_start",
        "nb_transaction",
        "nb_hash",
        "nb_rate",
        "transaction_total_amount AS total_amount",
        "IF(nb_rate > 0, struct(window_start, rate), NULL) AS own",
    )
    windows = materialize(summaries, "windows")

    # Forward-fill rates across days using only one row per day. The rest of the fill is partitioned by day.
    preceding_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    time_spine = (
        windows.groupBy(floor_time("window_start", DAY).alias("day"))
        .agg(F.max("own").alias("closing"))
        .select("day", F.max("closing").over(preceding_days).alias("opening"))
        .withColumn("slot", explode(sequence(lit(0), lit(DAY // FIVE_MINUTES - 1))))
        .withColumn("window_start", col("day") + duration(FIVE_MINUTES) * col("slot"))
    )
    preceding_slots = (
        Window.partitionBy("day")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return time_spine.join(windows, "window_start", "left").select(
        "window_start",
        *(
            coalesce(name, lit(0)).alias(name)
            for name in ("nb_transaction", "nb_hash", "nb_rate", "total_amount")
        ),
        col("own.rate").alias("own_rate"),
        coalesce(F.max("own").over(preceding_slots), "opening")["rate"].alias(
            "earlier_rate"
        ),
    )


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up five-minute summaries to hours, days and months. Euro amounts use each window's own rate."""
    return (
        summarise_windows(InputTables(spark, data_dir).valid(TRANSACTION, RATE))
        .select("*", explode_periods("window_start", "hour", "day", "month"))
        .groupBy("grain", "period_start")
        .agg(
            count("*").alias("windows"),
            F.sum("nb_transaction").alias("nb_transaction"),
            F.sum("transaction_total_amount").alias("total_amount"),
            F.sum("transaction_total_amount_euro").alias("total_amount_euro"),
            F.max("max_amount").alias("max_amount"),
            F.max("max_amount_euro").alias("max_amount_euro"),
        )
    )


def valuation_compare_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily euro volume under two pricing rules: the window's closing rate and the latest rate at arrival."""
    inputs = InputTables(spark, data_dir)
    rates = inputs.valid(RATE)
    deduped = deduplicate_window_transactions(inputs).select(
        "feed", "arrival_time", "seq", "window_start", "number"
    )
    window_totals = (
        with_latest_rate(deduped, rates, inputs.slicer(TRANSACTION, RATE))
        .groupBy("window_start")
        .agg(
            count("*").alias("kept"),
            F.sum("number").alias("amount"),
            F.sum(convert_to_euro("number")).alias("euro_by_latest"),
            count_if(col("rate_seq").isNull()).alias("unpriced_by_latest"),
        )
    )
    return (
        window_totals.join(compute_closing_rates(rates), "window_start", "left")
        .groupBy(to_date("window_start").alias("day"))
        .agg(
            F.sum("kept").alias("kept"),
            F.sum("amount").alias("amount"),
            F.sum(convert_to_euro("amount", coalesce("close", lit(0.0)))).alias(
                "euro_by_window"
            ),
            F.sum("euro_by_latest").alias("euro_by_latest"),
            F.sum(when(col("close").isNull(), col("kept")).otherwise(0)).alias(
                "unpriced_by_window"
            ),
            F.sum("unpriced_by_latest").alias("unpriced_by_latest"),
        )
    )
