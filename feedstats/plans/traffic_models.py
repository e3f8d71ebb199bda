"""Traffic models: activity clustering, forecasting and anomaly scoring.

The models train on per-window or per-hour aggregates, so training size scales with time span, not message volume.
"""

import math
from collections.abc import Callable

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    hour,
    least,
    lit,
    log,
    map_from_entries,
    percentile_approx,
    row_number,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    to_date,
    try_divide,
    try_element_at,
    when,
)

from feedstats.folders import materialize
from feedstats.functions.clock import (
    FIVE_MINUTES,
    HOUR,
    duration,
    epoch_micros,
    floor_time,
    seconds_between,
)
from feedstats.operators.ordered import Slicer, with_preceding_aggregates
from feedstats.operators.summaries import summarise_windows
from feedstats.plans.windows import build_gap_filled_windows
from feedstats.schemas import TRANSACTION
from feedstats.session import cached, literal_array
from feedstats.sources.tables import InputTables

_CLUSTERING_ATTEMPTS = 20
# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826
# The width of a normal distribution from its 10th to its 90th percentile, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563

# Message count columns to score, keyed by the reported cause.
_ANOMALY_COUNTS = {"traffic": "nb_transaction", "rate_traffic": "nb_rate"}
# Other features as (SQL expression, minimum scale). Without the minimum, quiet hours would alert on any change.
_ANOMALY_FEATURES = {
    "volume": ("IF(nb_transaction > 0, ln(1 + abs(total_amount)), NULL)", 0.5),
    "repeats": ("sqrt(nb_transaction - nb_hash)", 0.5),
    "rate_move": ("rate_move", 0.002),
}


def window_activity_clusters(
    spark: SparkSession, data_dir: str, kinds: int = 4
) -> DataFrame:
    """Cluster five-minute windows by k-means on transaction count and maximum amount. Ids increase with activity."""
    summaries = summarise_windows(InputTables(spark, data_dir).valid(TRANSACTION))
    log_features = summaries.selectExpr(
        "window_start",
        "log1p(nb_transaction) AS log_count",
        "log1p(max_amount) AS log_max",
    )
    windows = materialize(log_features, "activity")
    num_distinct, count_stats, max_stats = windows.agg(
        count_distinct("log_count", "log_max"),
        *map(_mean_and_stddev, ("log_count", "log_max")),
    ).first()
    if num_distinct < 2:
        return windows.withColumn("cluster_id", lit(1))
    features = array(
        _standardise("log_count", *count_stats), _standardise("log_max", *max_stats)
    )
    points = windows.withColumn("features", features)

    # Sort so that the seeded initialisation, and therefore the result, is independent of input partitioning.
    vector_cols = {"features": array_to_vector(col("features"))}
    with cached(
        points.groupBy("features").count().orderBy("features").withColumns(vector_cols)
    ) as weighted_points:
        for attempt in range(_CLUSTERING_ATTEMPTS):
            init_mode = "random" if attempt else "k-means||"
            kmeans = KMeans(
                k=kinds,
                weightCol="count",
                initMode=init_mode,
                seed=attempt,
                maxIter=200,
                tol=1e-3,
            )
            clustered = kmeans.fit(weighted_points).transform(
                points.withColumns(vector_cols)
            )
            centroids = (
                clustered.groupBy("prediction")
                .agg(avg("log_count"), avg("log_max"))
                .collect()
            )
            if len(centroids) == min(kinds, num_distinct):
                break
        else:
            raise RuntimeError(
                f"k-means left a cluster empty in {_CLUSTERING_ATTEMPTS} attempts"
            )
    cluster_order = literal_array(
        (
            centroid.prediction
            for centroid in sorted(centroids, key=lambda centroid: centroid[1:])
        ),
        "int",
    )
    cluster_id = array_position(cluster_order, col("prediction")).cast("int")
    return clustered.select(
        "window_start", "log_count", "log_max", cluster_id.alias("cluster_id")
    )


def _mean_and_stddev(feature: str) -> Column:
    has_variance = F.min(feature) < F.max(feature)
    return array(avg(feature), when(has_variance, stddev_pop(feature)).otherwise(0.0))


def _standardise(feature: str, mean: float, stddev: float) -> Column:
    return (col(feature) - mean) / stddev if stddev else lit(0.0)


def transaction_count_forecast(
    spark: SparkSession, data_dir: str, held_out_days: int = 2
) -> DataFrame:
    """Forecast hourly transaction counts for the last ``held_out_days`` days from the daily pattern of earlier days.

    The model is a one-step Huber estimate per hour of day: the mean of the training counts, after clipping
    outages and bursts to within 1.5 robust standard deviations of the median. That median is the ``baseline``.
    """
    hourly_counts = (
        InputTables(spark, data_dir)
        .valid(TRANSACTION)
        .groupBy(floor_time("arrival_time", HOUR).alias("hour_start"))
        .count()
    )
    counts_by_day = (
        hourly_counts.groupBy(to_date("hour_start").alias("day"))
        .agg(
            map_from_entries(collect_list(struct(hour("hour_start"), "count"))).alias(
                "counts"
            )
        )
        .withColumn(
            "held_out", row_number().over(Window.orderBy(desc("day"))) <= held_out_days
        )
    )
    hourly_grid = counts_by_day.select(
        "*", explode(sequence(lit(0), lit(23))).alias("hour")
    ).select(
        "held_out",
        "hour",
        (col("day").cast("timestamp_ntz") + duration(HOUR) * col("hour")).alias(
            "hour_start"
        ),
        coalesce(try_element_at("counts", "hour"), lit(0)).alias("actual"),
    )

    hour_window = Window.partitionBy("hour")
    training_count = when(~col("held_out"), col("actual"))
    baseline = col("baseline")
    limit = col("limit")
    clipped_count = when(
        ~col("held_out"), least(greatest("actual", baseline - limit), baseline + limit)
    )
    return (
        hourly_grid.withColumn("baseline", F.median(training_count).over(hour_window))
        .withColumn(
            "limit",
            1.5
            * _MAD_TO_STDDEV
            * F.median(F.abs(training_count - baseline)).over(hour_window),
        )
        .withColumn("predicted", avg(clipped_count).over(hour_window))
        .filter(col("held_out") & baseline.isNotNull())
        .select("hour_start", "actual", "baseline", "predicted")
    )


def window_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    training_share: float = 0.5,
    alert_above: float = 6.0,
) -> DataFrame:
    """Compute anomaly scores for the five-minute windows after the training period, including empty windows.

    The first ``training_share`` of the time span is used to estimate each feature's location and scale per hour of
    day. The estimates are robust, so past incidents have little effect. Counts are scored as -log10 of their tail
    probability, so 6 means one in a million, and consecutive empty windows are scored as one gap. The other features
    are heavy-tailed and are scored by absolute robust z-score. ``cause`` names the highest-scoring feature. Hours of
    day without training data get a null score.
    """
    windows = build_gap_filled_windows(InputTables(spark, data_dir))
    active_start = when(col("nb_transaction") + col("nb_rate") > 0, col("window_start"))
    span = windows.agg(
        struct(F.min(active_start).alias("first"), F.max(active_start).alias("last"))
    ).scalar()
    current_rate = col("own_rate")
    previous_rate = col("earlier_rate")
    features = (
        windows.withColumn("span", span)
        .filter("window_start BETWEEN span.first AND span.last")
        .withColumns(
            {
                "training": expr(
                    f"window_start < span.first + (span.last - span.first) * {training_share}D"
                ),
                "rate_move": try_divide(
                    current_rate - previous_rate,
                    greatest(F.abs(current_rate), F.abs(previous_rate)),
                ),
            }
        )
    )

    features = materialize(features, "features")
    last_active = {
        f"last_{count_col}": when(col(count_col) > 0, col("window_start"))
        for count_col in _ANOMALY_COUNTS.values()
    }
    slicer = Slicer.fit(features, struct(epoch_micros("window_start").alias("micros")))

    scores = {
        cause: _count_anomaly_score(count_col)
        for cause, count_col in _ANOMALY_COUNTS.items()
    }
    for cause, (sql, min_scale) in _ANOMALY_FEATURES.items():
        p10, median, p90 = _training_deciles(expr(sql))
        scores[cause] = F.abs(expr(sql) - median) / greatest(
            (p90 - p10) / _NORMAL_INTERDECILE_RANGE, lit(min_scale)
        )
    top_score = greatest(
        *(
            struct(score.alias("score"), lit(cause).alias("cause"))
            for cause, score in scores.items()
        )
    )
    return (
        with_preceding_aggregates(features, slicer, maxima=last_active)
        .withColumns(
            {
                f"high_{count_col}": _training_deciles(col(count_col))[2]
                for count_col in _ANOMALY_COUNTS.values()
            }
        )
        .withColumn("worst", top_score)
        .filter("NOT training")
        .selectExpr(
            "window_start",
            "nb_transaction",
            "nb_transaction - nb_hash AS repeats",
            "total_amount",
            "nb_rate",
            "rate_move",
            "worst.score",
            "IF(worst.score IS NULL, NULL, worst.cause) AS cause",
            f"coalesce(worst.score > {alert_above}D, false) AS alert",
        )
    )


def _aggregate_over_training(
    agg_func: Callable[[Column], Column], value: Column
) -> Column:
    """Aggregate ``value`` over the training windows with the same hour of day."""
    return agg_func(when(col("training"), value)).over(
        Window.partitionBy(hour("window_start"))
    )


def _training_deciles(value: Column) -> list[Column]:
    """Return the approximate 10th, 50th and 90th percentiles of the training values for the same hour of day."""
    deciles = _aggregate_over_training(
        lambda training_value: percentile_approx(training_value, [0.1, 0.5, 0.9]), value
    )
    return [deciles[i] for i in range(3)]


def _count_anomaly_score(count_col: str) -> Column:
    """Score a count as -log10 of the Chernoff bound on its Poisson tail probability, adjusted for overdispersion.

    An empty window is scored by the probability of receiving no messages since the last non-empty window.
    """
    count = col(count_col)
    # Clip bursts when estimating the mean. Add a pseudocount of 0.5 so an hour with no messages still tolerates a few.
    clipped_count = least(count, 2 * col(f"high_{count_col}") + 1)
    mean = try_divide(
        _aggregate_over_training(F.sum, clipped_count) + 0.5,
        _aggregate_over_training(F.count, count),
    )
    # The square root of a Poisson count has a stddev of about 0.5. Skip the lower decile, which training outages skew.
    _, median, p90 = _training_deciles(sqrt(count + 3 / 8))
    dispersion = greatest(
        (4 * (p90 - median) / _NORMAL_INTERDECILE_RANGE) ** 2, lit(1.0)
    )
    last_active_sql = (
        f"coalesce(last_{count_col}, span.first - INTERVAL {FIVE_MINUTES} SECONDS)"
    )
    gap_score = mean * seconds_between(last_active_sql, "window_start") / FIVE_MINUTES
    tail_score = (count * log(count / mean) - count + mean) / dispersion
    return when(count == 0, gap_score).otherwise(tail_score) / math.log(10)
