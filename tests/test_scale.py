"""Tests for the balanced slices and query plan properties that keep jobs fast on large, skewed input."""

import itertools
import re
import statistics
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, spark_partition_id

from feedstats.operators import groups
from feedstats.operators.documents import parse_documents
from feedstats.operators.median import exact_median
from feedstats.operators.messages import parse_messages
from feedstats.operators.ordered import (
    MAX_SLICES,
    SLICE,
    Slicer,
    with_preceding_aggregates,
)
from feedstats.plans import (
    blocks,
    delivery,
    indexing,
    ingest,
    rates,
    transactions,
    windows,
)
from feedstats.session import session_settings
from feedstats.sources.tables import InputTables
from tests.checks import assert_rows_equal, rows_of

_ROW_COUNT = 9_000


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame where a third of the rows share a timestamp, a third a key, and the rest a value."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield spark.range(_ROW_COUNT).selectExpr(
            "'rate' AS feed",
            "id AS seq",
            "TIMESTAMP_NTZ '2024-03-01' + INTERVAL 1 SECOND * IF(id % 3 = 0, 500, id * 7919 % 1000) AS arrival_time",
            "IF(id % 3 = 1, 0, id % 50) AS key",
            "double(IF(id % 3 = 2, 3, id * 31 % 977)) AS number",
        )


@pytest.fixture
def explained(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_skewed_timestamp_is_spread_across_slices(skewed):
    slice_sizes = rows_of(
        Slicer.by_arrival(skewed).apply(skewed).groupBy(SLICE).count(), "count"
    )
    assert max(slice_sizes)[0] < _ROW_COUNT / 15


def test_max_slice_count_preserves_order_and_uses_whole_stage_codegen(
    spark, skewed, explained
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(MAX_SLICES)}):
        slicer = Slicer.by_arrival(skewed)
    sliced_df = slicer.apply(skewed)
    slice_ids = [
        slice_id for *_, slice_id in rows_of(sliced_df, "arrival_time", "seq", SLICE)
    ]
    assert slicer.count == MAX_SLICES and slice_ids == sorted(set(slice_ids))
    assert all(
        "*(1)" in line
        for line in explained(sliced_df).splitlines()
        if "Project" in line
    )
    counts_df = with_preceding_aggregates(skewed, slicer, sums={"earlier": lit(1)})
    assert [
        count for *_, count in rows_of(counts_df, "arrival_time", "seq", "earlier")
    ] == list(range(_ROW_COUNT))


def test_running_aggregates_span_slices_within_each_group(skewed):
    expected = []
    for _, group in itertools.groupby(
        rows_of(skewed, "key", "arrival_time", "seq", "number"), lambda row: row[0]
    ):
        running_sum, running_max = 0.0, None
        for _, _, seq, number in group:
            expected.append((seq, running_sum, running_max))
            running_sum = running_sum + number
            running_max = max(number, running_max or 0.0)
    number = col("number")
    actual_df = with_preceding_aggregates(
        skewed,
        Slicer.by_arrival(skewed),
        ["key"],
        {"total": number},
        {"highest": number},
    )
    assert_rows_equal(actual_df.select("seq", "total", "highest"), expected)


def test_medians_are_exact(skewed):
    by_key = itertools.groupby(rows_of(skewed, "key", "number"), lambda row: row[0])
    expected = [
        (key, statistics.median(number for _, number in group)) for key, group in by_key
    ]
    assert_rows_equal(exact_median(skewed, ["key"], "number", "median"), expected)


@pytest.mark.parametrize(("size", "is_broadcast"), [(10, True), (11, False)])
def test_lookup_join_broadcasts_within_row_limit_and_salts_otherwise(
    spark, skewed, monkeypatch, explained, size, is_broadcast
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", 10)
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = groups.lookup_join(
            skewed,
            spark.range(size).selectExpr("id AS key", "-id AS found"),
            ["key"],
            "left",
        )
        assert ("BroadcastHashJoin" in explained(joined_df)) == is_broadcast
        actual = rows_of(
            joined_df.withColumn("task", spark_partition_id()), "seq", "found", "task"
        )
    expected = [
        (seq, -key if key < size else None)
        for seq, key in rows_of(skewed, "seq", "key")
    ]
    assert [row[:2] for row in actual] == expected
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < _ROW_COUNT / 6
    )


def test_summaries_parse_each_feed_once_and_partially_aggregate_before_both_shuffles(
    spark, sample_dir, explained
):
    plan = explained(windows.transaction_stats_5m(spark, sample_dir))
    assert plan.count("regexp_replace(") == plan.count("FileScan") == 2
    assert (
        plan.count("Exchange") == len(re.findall(r"Exchange.*\n.*partial_", plan)) == 2
    )


@pytest.mark.parametrize(
    ("job", "feeds"),
    [
        (indexing.documents_all, 3),
        (indexing.document_ids, 3),
        (indexing.backfill_feeds_to_store, 3),
        (ingest.feed_timeline, 3),
        (rates.rate_time_weighted_hourly, 1),
    ],
)
def test_job_parses_each_feed_once_across_all_steps(
    spark, awkward_dir, monkeypatch, job, feeds
):
    step_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        step_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    step_dfs.append(job(spark, awkward_dir))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in step_dfs
    )
    assert (
        plans.count("regexp_replace(msg_value") == feeds
        and "InMemoryRelation" not in plans
    )


@pytest.mark.parametrize(
    "job",
    [
        blocks.block_stats,
        blocks.block_interval_activity,
        transactions.transactions_in_euro,
    ],
)
def test_as_of_joins_avoid_cartesian_products_and_python_udfs(
    spark, sample_dir, explained, job
):
    plan = explained(job(spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    assert plan.count("SinglePartition") == len(
        re.findall(rf"SinglePartition.*\n.*Aggregate\(key=\[{SLICE}", plan)
    )


def test_daily_top_n_applies_limit_before_shuffle(spark, sample_dir, explained):
    assert re.search(
        "WindowGroupLimit.*Partial",
        explained(transactions.top_transactions_daily(spark, sample_dir)),
    )


@pytest.mark.parametrize("job", [delivery.offset_audit, delivery.consumer_lag])
def test_offset_checks_prune_payload_column(spark, sample_dir, explained, job):
    assert "msg_value" not in explained(job(spark, sample_dir), "formatted")


def test_generated_parsing_code_is_within_jit_method_size_limit(
    spark, sample_dir, explained
):
    inputs = InputTables(spark, sample_dir)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for parsed_df in (
            parse_messages(inputs.raw().repartition(2)),
            parse_documents(inputs.stored_documents()),
        ):
            assert (
                max(
                    map(
                        int,
                        re.findall(
                            r"maxMethodCodeSize:(\d+)", explained(parsed_df, "codegen")
                        ),
                    )
                )
                < 8_000
            )
