"""Tests for idempotent table writes and the directory shared between jobs."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import SparkContext
from pyspark.errors import PySparkException

from feedstats.folders import get_shared_root, materialize
from feedstats.session import literal_frame
from feedstats.sinks.table import Table
from tests.checks import assert_rows_equal, rows_of

_SCHEMA = "name string, value int"


@pytest.fixture
def frame(spark):
    return lambda *rows: literal_frame(
        spark, [{"name": name, "value": value} for name, value in rows], _SCHEMA
    )


def test_retried_load_is_idempotent(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), _SCHEMA)
    for label, value in (("one", 1), ("two", 2), ("one", 1)):
        table.write(frame(("a", value)), label)
    assert (table.labels(), rows_of(table.read())) == (
        ["one", "two"],
        [("a", 1), ("a", 2)],
    )


@pytest.mark.parametrize("partition_by", [[], ["name"]])
def test_retried_load_with_fewer_rows_leaves_no_stale_rows(
    spark, tmp_path, frame, partition_by
):
    table = Table(spark, str(tmp_path), _SCHEMA, partition_by=partition_by)
    table.write(frame(("a", 1), ("b", 2)), "one")
    table.write(frame(("a", 3)), "one")
    assert rows_of(table.read()) == [("a", 3)]
    table.write(frame(), "one")
    assert rows_of(table.read()) == []


def test_retried_load_does_not_undo_later_upserts(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), _SCHEMA, key=["name"])
    table.write(frame(("a", 1), (None, 1)), "one")
    table.write(frame((None, 2), ("b", None)), "two")
    table.write(frame(("a", 1), (None, 1)), "one")
    assert rows_of(table.read()) == [(None, 2), ("a", 1), ("b", None)]
    assert rows_of(
        table.read(before="two", matching=frame((None, 0)).select("name"))
    ) == [(None, 1)]


@pytest.mark.parametrize(("rewritten", "merged"), [(0, 0), (3, 3), (4, 100)])
def test_read_merges_only_updated_keys_when_within_broadcast_limit(
    spark, tmp_path, monkeypatch, rewritten, merged
):
    table = Table(spark, str(tmp_path), _SCHEMA, key=["name"])
    row_counts = []
    original_latest = Table._latest

    def latest_spy(*args):
        row_counts.append(original_latest(*args).count())
        return original_latest(*args)

    monkeypatch.setattr("feedstats.sinks.table.MAX_BROADCAST_ROWS", 3)
    monkeypatch.setattr(Table, "_latest", latest_spy)
    for value, ids_df in enumerate((spark.range(-50, rewritten), spark.range(50))):
        table.write(
            ids_df.selectExpr("string(nullif(id, 0)) AS name", f"{value} AS value"),
            f"load-{value}",
        )
    assert_rows_equal(
        table.read(),
        [
            (str(row_id) if row_id else None, int(row_id >= 0))
            for row_id in range(-50, 50)
        ],
    )
    assert sum(row_counts) == merged


@pytest.mark.parametrize("partition_by", [[], ["value"]])
@pytest.mark.parametrize("label", ["one", "two"])
def test_failed_load_leaves_table_unchanged(
    spark, tmp_path, frame, partition_by, label
):
    table = Table(spark, str(tmp_path), _SCHEMA, partition_by=partition_by)
    table.write(frame(("a", 1)), "one")
    failing_df = spark.range(8).selectExpr(
        "'b' AS name", "IF(id = 7, raise_error('lost'), 2) AS value"
    )
    with pytest.raises(PySparkException):
        table.write(failing_df, label, replace=True)
    assert (table.labels(), rows_of(table.read())) == (["one"], [("a", 1)])


def test_compaction_preserves_rows_and_snapshot_read_by_retry(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), _SCHEMA, key=["name"], max_loads=2)
    for load_id in (0, 1, 2, 2):
        table.write(frame(("a", load_id), (f"k{load_id}", load_id)), f"load-{load_id}")
    assert rows_of(table.read()) == [("a", 2), ("k0", 0), ("k1", 1), ("k2", 2)]
    assert rows_of(table.read(before="load-2")) == [("a", 1), ("k0", 0), ("k1", 1)]
    assert table.superseded() == []
    table.write(frame(("a", 3)), "load-3")
    # The three compacted loads and the retry of load-2 are now superseded.
    assert len(table.superseded()) == 4


def test_concurrent_loads_are_compacted_with_bounded_write_amplification(
    spark, tmp_path, frame
):
    def write_load(load_id):
        Table(spark, str(tmp_path), _SCHEMA, max_loads=6).write(
            frame(("a", load_id)), f"load-{load_id}"
        )

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(write_load, range(100)))
    table = Table(spark, str(tmp_path), _SCHEMA)
    assert (
        rows_of(table.read()) == [("a", load_id) for load_id in range(100)]
        and len(table.labels()) == 100
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 6
    assert len(list(tmp_path.glob("_commits/[0-9]*"))) < 20
    assert spark.read.parquet(str(tmp_path)).count() < 100 * 6


def test_write_rejects_path_traversal_in_label(spark, tmp_path, frame):
    with pytest.raises(ValueError):
        Table(spark, str(tmp_path), _SCHEMA).write(frame(), "../other")


def test_materialize_writes_under_shared_root(spark, frame):
    (file,) = materialize(frame(("a", 1)), "rows").inputFiles()
    assert file.startswith(f"file://{spark.conf.get('spark.checkpoint.dir')}/")


def test_shared_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _: None)
    assert get_shared_root(spark).startswith("file://")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(spark)
