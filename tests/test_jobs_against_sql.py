"""Check that every deterministic job matches its reference SQL, regardless of how the feeds are batched."""

import inspect

import pytest

from feedstats.catalogue import JOBS
from feedstats.settings import JobSettings
from tests.checks import assert_matches_sql, get_statement_name

# These jobs return JSON text, estimates or fitted models and are tested in other modules.
JOBS_WITHOUT_SQL = {
    "documents_all",
    "documents_transactions",
    "documents_blocks",
    "documents_rates",
    "export_bulk_files",
    "reconcile_store",
    "approx_distinct_transactions",
    "approx_amount_quantiles",
    "stream_frequent_hashes",
    "rate_smoothing",
    "amount_outlier_bounds",
    "amount_size_classes",
    "window_activity_clusters",
    "transaction_count_forecast",
    "window_anomaly_scores",
}


@pytest.fixture(scope="module")
def comparisons(request, side_by_side, awkward_dir, sample_dir, empty_dir):
    data_dirs = {"awkward": awkward_dir, "sample": sample_dir, "empty": empty_dir}

    def compare_with_sql(spark, name, tables):
        job = JOBS[name]
        use_batches = (
            tables == "awkward" and "settings" in inspect.signature(job).parameters
        )
        result_df = job(
            spark,
            data_dirs[tables],
            **({"settings": JobSettings(deliveries=4)} if use_batches else {})
        )
        assert_matches_sql(result_df, get_statement_name(name), data_dirs[tables])

    return side_by_side(request, compare_with_sql)


@pytest.mark.parametrize("tables", ["awkward", "sample", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITHOUT_SQL]
)
def test_job_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node].result()
