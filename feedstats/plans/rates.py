"""Exchange rate reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    log,
    sqrt,
    to_date,
)

from feedstats.folders import materialize
from feedstats.functions.arrival import first_by_arrival, last_by_arrival
from feedstats.functions.clock import HOUR, duration, floor_time, seconds_between
from feedstats.operators.groups import lookup_join
from feedstats.operators.median import exact_median
from feedstats.operators.ordered import Slicer
from feedstats.operators.pricing import with_latest_rate, with_previous_rate
from feedstats.operators.smoothing import add_smoothed_rate
from feedstats.plans.windows import (
    compute_closing_rates,
    deduplicate_window_transactions,
)
from feedstats.schemas import BLOCK, RATE
from feedstats.sources.tables import InputTables


def rate_candles_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly open, high, low and close (OHLC) of positive rates, with each hour's transaction volume."""
    inputs = InputTables(spark, data_dir)
    candles = (
        _read_positive_rates(inputs)
        .groupBy(_floor_to_hour("arrival_time"))
        .agg(
            first_by_arrival("number")["number"].alias("open_rate"),
            F.max("number").alias("high_rate"),
            F.min("number").alias("low_rate"),
            last_by_arrival("number")["number"].alias("close_rate"),
            count("*").alias("ticks"),
        )
    )
    volumes = (
        deduplicate_window_transactions(inputs)
        .groupBy(_floor_to_hour("window_start"))
        .agg(F.sum("number").alias("volume"))
    )
    return candles.join(volumes, "hour_start", "left").withColumn(
        "volume", coalesce("volume", lit(0.0))
    )


def rate_time_weighted_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly time-weighted average of positive rates, weighting each by how long it was in effect.

    Each tick contributes the interval that ends at its arrival. The hour's last tick also covers the rest of the hour.
    """
    positive_rates = _read_positive_rates(InputTables(spark, data_dir))
    rates = materialize(
        positive_rates.select("feed", "seq", "arrival_time", "number"), "rates"
    )
    interval_seconds = seconds_between(
        "greatest(previous_time, hour_start)", "arrival_time"
    )
    intervals = (
        with_previous_rate(rates, Slicer.by_arrival(rates))
        .select("*", _floor_to_hour("arrival_time"))
        .withColumn("held", interval_seconds)
    )
    hourly_totals = intervals.groupBy("hour_start").agg(
        coalesce(F.sum(col("held") * col("previous_rate")), lit(0.0)).alias("area"),
        last_by_arrival("number").alias("last"),
        expr("max(IF(previous_rate IS NULL, arrival_time, hour_start))").alias("since"),
    )
    with_hour_end = hourly_totals.withColumn(
        "hour_end", col("hour_start") + duration(HOUR)
    )
    covered_seconds = seconds_between("since", "hour_end")
    weighted_sum = col("area") + col("last.number") * seconds_between(
        "last.arrival_time", "hour_end"
    )
    return with_hour_end.select(
        "hour_start",
        (weighted_sum / covered_seconds).alias("weighted_rate"),
        covered_seconds.alias("covered_seconds"),
    )


def rate_volatility_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realised volatility and maximum drawdown from five-minute closing rates."""
    closing_rates = compute_closing_rates(
        _read_positive_rates(InputTables(spark, data_dir))
    ).withColumn("day", to_date("window_start"))
    day_window = Window.partitionBy("day").orderBy("window_start")
    rate_changes = closing_rates.withColumns(
        {
            "log_return": log(col("close") / lag("close").over(day_window)),
            "drawdown": 1 - col("close") / F.max("close").over(day_window),
        }
    )
    return rate_changes.groupBy("day").agg(
        (count("*") - 1).alias("nb_return"),
        sqrt(coalesce(F.sum(F.pow("log_return", 2)), lit(0.0))).alias("volatility"),
        F.max("drawdown").alias("max_drawdown"),
    )


def rate_outlier_impact(
    spark: SparkSession, data_dir: str, tolerance: float = 0.1
) -> DataFrame:
    """Return valid but implausible rates, with the number of blocks each priced and whether it priced a window.

    A rate is implausible if it is not positive or its relative deviation from the hourly median exceeds ``tolerance``.
    """
    inputs = InputTables(spark, data_dir)
    rates = materialize(
        inputs.valid(RATE).select("feed", "seq", "arrival_time", "number"), "rates"
    )
    outliers = _flag_implausible_rates(rates, tolerance).filter("implausible")
    blocks = inputs.valid(BLOCK).select("feed", "seq", "arrival_time")
    blocks_per_rate = (
        with_latest_rate(blocks, rates, inputs.slicer(BLOCK, RATE))
        .groupBy(col("rate_seq").alias("seq"))
        .agg(count("*").alias("blocks"))
    )
    return (
        outliers.join(blocks_per_rate, "seq", "left")
        .join(compute_closing_rates(rates), "seq", "left")
        .selectExpr(
            "seq",
            "arrival_time",
            "number AS rate",
            "hour_median",
            "coalesce(blocks, 0) AS blocks_priced",
            "close IS NOT NULL AS prices_window",
        )
    )


def ticker_deviation_daily(
    spark: SparkSession, data_dir: str, tolerance: float = 0.1
) -> DataFrame:
    """Compute the daily count of implausible rates and the daily bias for each ticker (rate producer).

    ``bias`` is the mean signed relative deviation of a ticker's plausible rates from the hourly median of all tickers.
    """
    rates = materialize(
        InputTables(spark, data_dir)
        .valid(RATE)
        .select("seq", "msg_key", "arrival_time", "number"),
        "rates",
    )
    return (
        _flag_implausible_rates(rates, tolerance)
        .groupBy(to_date("arrival_time").alias("day"), "msg_key")
        .agg(
            count("*").alias("rates"),
            count_if("implausible").alias("implausible"),
            expr(
                "avg(try_divide(number, hour_median) - 1) FILTER (WHERE NOT implausible)"
            ).alias("bias"),
        )
    )


def rate_smoothing(
    spark: SparkSession, data_dir: str, weight: float = 0.1
) -> DataFrame:
    """Compute a smoothed conversion rate at every tick as the exponential moving average of all positive rates."""
    inputs = InputTables(spark, data_dir)
    return add_smoothed_rate(
        _read_positive_rates(inputs).withColumnRenamed("number", "rate"),
        inputs.slicer(RATE),
        weight,
    )


def _flag_implausible_rates(rates: DataFrame, tolerance: float) -> DataFrame:
    """Add ``hour_median`` and an ``implausible`` flag to each rate. Reads ``rates`` several times."""
    rates_with_hour = rates.select("*", _floor_to_hour("arrival_time"))
    medians = materialize(
        exact_median(rates_with_hour, ["hour_start"], "number", "hour_median"),
        "medians",
    )
    rate = col("number")
    median = col("hour_median")
    return lookup_join(rates_with_hour, medians, ["hour_start"]).withColumn(
        "implausible", (rate <= 0) | (F.abs(rate - median) > F.abs(median) * tolerance)
    )


def _read_positive_rates(inputs: InputTables) -> DataFrame:
    return inputs.valid(RATE).filter(col("number") > 0)


def _floor_to_hour(time_col: str) -> Column:
    return floor_time(time_col, HOUR).alias("hour_start")
