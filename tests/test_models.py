"""Tests for approximate aggregates and fitted models, using brute-force references and expected guarantees."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from feedstats.plans import amount_models, estimates, rates, traffic_models
from feedstats.session import session_settings
from feedstats.settings import JobSettings
from feedstats.streaming import alerts
from feedstats.streaming.replay import FeedReplay
from tests.checks import assert_rows_equal, rows_of, query_valid_messages
from tests.tables import at, make_rate, make_transaction, write_feeds

_DAY = 86_400


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_smoothing_matches_recurrence_across_slices_and_arrow_batches(spark, data_dir):
    expected, level = [], None
    for seq, arrival_time, value in query_valid_messages(
        data_dir, "seq, arrival_time, number", "positive_rates"
    ):
        level = value if level is None else 0.1 * value + 0.9 * level
        expected.append((seq, arrival_time, value, level))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows_equal(rates.rate_smoothing(spark, data_dir), expected)


def test_outlier_bounds_match_brute_force_sigma_clipping(spark, data_dir):
    expected = []
    for day, amounts in group_by_key(
        row for row in query_valid_messages(data_dir, "day, number") if row[1] > 0
    ).items():
        inliers, iterations = np.log10(amounts), 0
        while (is_outlier := abs(inliers - inliers.mean()) > 2.5 * inliers.std()).any():
            inliers, iterations = inliers[~is_outlier], iterations + 1
        bounds = (
            float(10 ** (inliers.mean() + sign * 2.5 * inliers.std()))
            for sign in (-1, 1)
        )
        expected.append(
            (day, len(inliers), len(amounts) - len(inliers), iterations, *bounds)
        )
    assert_rows_equal(amount_models.amount_outlier_bounds(spark, data_dir), expected)


def test_size_class_mixture_beats_tertile_baseline_and_converges(spark, data_dir):
    values = np.log10(
        sorted(
            amount
            for (amount,) in query_valid_messages(data_dir, "number")
            if amount > 0
        )
    )

    def weighted_densities(weights, means, stddevs):
        return (
            weights
            * np.exp(-(((values[:, None] - means) / stddevs) ** 2) / 2)
            / stddevs
            / np.sqrt(2 * np.pi)
        )

    def mean_log_likelihood(*mixture):
        return np.log(weighted_densities(*mixture).sum(axis=1)).mean()

    actual = rows_of(amount_models.amount_size_classes(spark, data_dir))
    class_ids, weights, means, stddevs, sample_sizes, log_likelihoods = map(
        np.array, zip(*actual)
    )
    assert (
        list(class_ids) == [1, 2, 3]
        and set(sample_sizes) == {len(values)}
        and list(means) == sorted(means)
    )
    assert (
        weights.sum() == pytest.approx(1)
        and weights.min() > 0
        and stddevs.min() >= 0.01
    )
    assert log_likelihoods == pytest.approx(
        mean_log_likelihood(weights, means, stddevs)
    )

    tertile_stats = np.array(
        [
            (tertile.mean(), max(tertile.std(), 0.01))
            for tertile in np.array_split(values, 3)
        ]
    )
    assert log_likelihoods[0] >= mean_log_likelihood(1 / 3, *tertile_stats.T)

    posteriors = weighted_densities(weights, means, stddevs)
    posteriors /= posteriors.sum(axis=1, keepdims=True)
    soft_counts = posteriors.sum(axis=0)
    next_means = values @ posteriors / soft_counts
    next_stddevs = np.sqrt(
        (posteriors * (values[:, None] - next_means) ** 2).sum(axis=0) / soft_counts
    ).clip(0.01)
    assert (
        mean_log_likelihood(soft_counts / len(values), next_means, next_stddevs)
        - log_likelihoods[0]
        < 0.001
    )


def test_windows_are_assigned_to_nearest_centroid(spark, data_dir):
    messages = query_valid_messages(data_dir, "arrival_window, hash_text, number")
    windows = group_by_key(
        (window, (hash_text, amount)) for window, hash_text, amount in messages
    )
    features = np.log1p(
        [
            (len(records), max(0, *dict(records).values()))
            for records in windows.values()
        ]
    )

    starts, *actual, clusters = map(
        np.array,
        zip(*rows_of(traffic_models.window_activity_clusters(spark, data_dir))),
    )
    assert list(starts) == list(windows) and np.transpose(actual) == pytest.approx(
        features
    )
    assert set(clusters) == {1, 2, 3, 4}
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in (1, 2, 3, 4)]
    )
    assert (np.diff(centroids[:, 0]) > -1e-9).all()
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) + 1
        == clusters
    ).mean() >= 0.98


def test_models_handle_constant_amounts(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path,
        [
            make_transaction(seconds, "a", 0.1)
            for seconds in (0, 300, 600, 601, 900, 901, 902)
        ],
    )
    assert_rows_equal(
        amount_models.amount_outlier_bounds(spark, data_dir),
        [(at(0).date(), 7, 0, 0, 0.1, 0.1)],
    )
    classes_df = amount_models.amount_size_classes(spark, data_dir)
    assert_rows_equal(
        classes_df.select("log_mean", "log_deviation"), [(-1.0, 0.01)] * 3
    )
    clusters = rows_of(
        traffic_models.window_activity_clusters(spark, data_dir),
        "window_start",
        "cluster_id",
    )
    assert [cluster for _, cluster in clusters] == [1, 1, 2, 3]


def test_forecast_holdout_error_is_within_tolerance_of_baseline(spark, data_dir):
    counts = Counter(
        hour
        for (hour,) in query_valid_messages(
            data_dir, "date_trunc('hour', arrival_time)"
        )
    )
    days = sorted({hour.replace(hour=0) for hour in counts})
    hours = [timedelta(hours=hour) for hour in range(24)]
    medians = {
        hour: statistics.median(counts[day + hour] for day in days[:-2])
        for hour in hours
    }

    forecast = rows_of(traffic_models.transaction_count_forecast(spark, data_dir))
    assert [row[:3] for row in forecast] == [
        (d + h, counts[d + h], medians[h]) for d in days[-2:] for h in hours
    ]
    _, actual, baseline, predicted = map(np.array, zip(*forecast))
    assert (
        predicted.min() >= 0
        and abs(predicted - actual).mean() <= 1.5 * abs(baseline - actual).mean()
    )


def test_forecast_has_no_holdout_leakage(spark, tmp_path):
    messages = [
        make_transaction(day * _DAY, "a", 1) for day in range(6) for _ in range(day + 1)
    ]
    paths = write_feeds(tmp_path / "usual", messages), write_feeds(
        tmp_path / "burst", messages + messages[-11:] * 50
    )
    baseline, burst = (
        rows_of(traffic_models.transaction_count_forecast(spark, path), "predicted")
        for path in paths
    )
    assert baseline == burst


def test_anomaly_scores_flag_only_injected_incidents(spark, tmp_path):
    rng = random.Random(0)
    burst, outage, volume_spike, duplicate_spike, rate_jump = (
        600 + 40 * incident for incident in range(5)
    )
    messages = []
    for window in range(3 * 288):
        for i in range({burst: 200, outage: 0}.get(window, rng.randint(22, 28))):
            amount = 1e7 if (window, i) == (volume_spike, 0) else rng.uniform(1, 2)
            messages.append(
                make_transaction(
                    window * 300 + i,
                    "stuck" if window == duplicate_spike else f"h{i}",
                    amount,
                )
            )
        messages.append(
            make_rate(
                window * 300, rng.gauss(20_000 if window < rate_jump else 22_000, 10)
            )
        )
    scores_df = traffic_models.window_anomaly_scores(
        spark, write_feeds(tmp_path, messages)
    )
    causes = {
        burst: "traffic",
        outage: "traffic",
        volume_spike: "volume",
        duplicate_spike: "repeats",
        rate_jump: "rate_move",
    }
    assert rows_of(scores_df.where("alert"), "window_start", "cause") == [
        (at(w * 300), c) for w, c in causes.items()
    ]


def test_anomaly_scores_flag_sample_outages_with_few_false_positives(spark, sample_dir):
    scores = traffic_models.window_anomaly_scores(
        spark, str(Path(sample_dir).with_name("sf0.1"))
    ).toPandas()
    scores = scores.sort_values("window_start")
    assert scores.alert[scores.nb_transaction == 0].mean() > 0.8
    # At about seven rates per window, a single window with no rate can occur by chance.
    has_no_rate = scores.nb_rate == 0
    assert (
        scores.alert[has_no_rate & has_no_rate.shift(1) & has_no_rate.shift(2)].mean()
        == 1
    )
    assert scores.alert[(scores.nb_transaction > 0) & ~has_no_rate].mean() < 0.03


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    messages = query_valid_messages(
        data_dir, "date_trunc('hour', arrival_time), hash_text"
    )
    hashes_by_period = group_by_key(
        (period, hash_text)
        for hour, hash_text in messages
        if hash_text is not None
        for period in (
            ("hour", hour),
            ("day", hour.replace(hour=0)),
            ("month", hour.replace(day=1, hour=0)),
        )
    )
    actual = rows_of(estimates.approx_distinct_transactions(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*period, len(hashes)) for period, hashes in hashes_by_period.items()
    )
    for grain, start, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(hashes_by_period[grain, start])), rel=0.05, abs=2
        )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    amounts_by_day = {
        day: np.array(amounts)
        for day, amounts in group_by_key(
            query_valid_messages(data_dir, "day, number")
        ).items()
    }
    actual = rows_of(estimates.approx_amount_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (day, p, len(amounts_by_day[day]))
        for day in amounts_by_day
        for p in (25, 50, 75, 90, 99)
    ]
    for day, percentile, size, amount in actual:
        assert amount in amounts_by_day[day]
        assert (amounts_by_day[day] <= amount).sum() >= (
            percentile / 100 - 0.001
        ) * size - 1
        assert (amounts_by_day[day] < amount).sum() <= (
            percentile / 100 + 0.001
        ) * size + 1


def test_frequent_hash_estimates_are_within_error_bounds(spark, data_dir):
    counts = Counter(
        hash_text
        for (hash_text,) in query_valid_messages(data_dir, "hash_text")
        if hash_text is not None
    )
    total = counts.total()
    actual = rows_of(
        alerts.stream_frequent_hashes(spark, data_dir, JobSettings(deliveries=3))
    )
    assert {row[0] for row in actual} >= {
        hash_text for hash_text, count in counts.items() if count > 0.002 * total
    }
    for hash_text, estimate, reported_total in actual:
        assert reported_total == total and counts[hash_text] >= 0.001 * total
        assert 0 <= counts[hash_text] - estimate <= 0.001 * total


def test_frequent_hash_sketch_size_is_bounded(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path,
        [make_transaction(n, f"h{n}" if n % 3 else "hot", 1) for n in range(300)],
    )
    stream = FeedReplay.of(spark, data_dir, ["transaction"], JobSettings())
    counters_df = stream.result_of(
        lambda stream: alerts.count_frequent_hashes(stream, counters=5)
    )
    estimated_counts = dict(
        rows_of(counters_df, "transaction_hash", "estimated_messages")
    )
    assert (
        len(estimated_counts) <= 6 and 100 - 300 / 6 <= estimated_counts["hot"] <= 100
    )


@pytest.mark.parametrize(
    "job",
    [
        rates.rate_smoothing,
        amount_models.amount_outlier_bounds,
        amount_models.amount_size_classes,
        traffic_models.window_activity_clusters,
        traffic_models.transaction_count_forecast,
        traffic_models.window_anomaly_scores,
        estimates.approx_distinct_transactions,
        estimates.approx_amount_quantiles,
        alerts.stream_frequent_hashes,
    ],
)
def test_empty_feeds_produce_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
