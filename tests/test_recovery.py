"""Tests that jobs neither lose nor duplicate data when they are rerun or fail after any write."""

import inspect
import itertools
import json
import re
from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest

from feedstats.catalogue import JOBS
from feedstats.folders import new_work_dir
from feedstats.plans.indexing import backfill_feeds_to_store
from feedstats.plans.maintenance import bulk_load, store_rate_retention
from feedstats.plans.reconcile import reconcile_store
from feedstats.plans.transactions import transaction_ledger_merge
from feedstats.settings import JobSettings
from feedstats.sinks.store import DocumentStore
from feedstats.sinks.table import Table
from feedstats.sources.tables import InputTables
from feedstats.streaming.indexing import stream_rate_documents, stream_transaction_stats
from feedstats.streaming.job import MicroBatch
from feedstats.streaming.resume import resume_from_commits, stream_reader_positions
from tests.checks import (
    assert_matches_sql,
    assert_rows_equal,
    rows_of,
    get_statement_name,
)
from tests.tables import (
    at,
    make_block,
    make_rate,
    make_transaction,
    write_feeds,
    write_tables,
)
from tests.test_jobs_against_sql import JOBS_WITHOUT_SQL

_INJECTED_FAILURE_MESSAGE = "cut off by the test"
_FRAGILE = "fragile"

WRITING_JOBS = (
    "stream_feeds_to_store",
    "resume_from_commits",
    "stream_reader_positions",
    "stream_store_upsert",
    "stream_event_time_stats",
    "stream_window_corrections",
    "stream_block_stats_event_time",
    "stream_sliding_stats",
    "stream_dedup_transactions",
    "stream_miner_totals",
    "stream_large_transactions",
    "stream_frequent_hashes",
    "stream_rate_jumps",
    "stream_feed_silence",
    "stream_reject_monitor",
    "backfill_feeds_to_store",
    "reject_repair_replay",
    "transaction_ledger_merge",
    "store_bulk_load",
    "store_dedup_replays",
    "store_reprice_blocks",
    "store_rate_retention",
    "store_bulk_export",
    "store_to_tables",
)


@pytest.fixture(scope="module")
def recoveries(request, side_by_side, awkward_dir):
    """Run the recovery checks in `_FRAGILE` directories, where each write's first attempt raises after writing."""
    attempted_writes = set()
    original_write = Table.write
    original_carry = MicroBatch.carry

    def fail_once(path, write_id):
        if f"/{_FRAGILE}-" in path and (path, write_id) not in attempted_writes:
            attempted_writes.add((path, write_id))
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    def write_then_fail_once(table, rows, label, replace=False):
        original_write(table, rows, label, replace)
        fail_once(table.path, re.sub(r"(positions|ingest)-\d+", r"\1", label))

    def save_state_then_fail_once(batch, rows):
        original_carry(batch, rows)
        fail_once(batch.carry_folder, batch.number)

    def assert_job_recovers(spark, name):
        job = JOBS[name]
        work_dir = new_work_dir(spark, _FRAGILE)
        job_arg = (
            JobSettings(folder=work_dir)
            if "settings" in inspect.signature(job).parameters
            else work_dir
        )
        for failures in itertools.count():
            try:
                job(spark, awkward_dir, job_arg)
                break
            except Exception as error:
                if _INJECTED_FAILURE_MESSAGE not in str(error) or failures > 20:
                    raise
        assert failures > 0
        if name in JOBS_WITHOUT_SQL:
            assert_rows_equal(
                job(spark, awkward_dir, job_arg), rows_of(job(spark, awkward_dir))
            )
        else:
            assert_matches_sql(
                job(spark, awkward_dir, job_arg), get_statement_name(name), awkward_dir
            )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "write", write_then_fail_once)
        patch.setattr(MicroBatch, "carry", save_state_then_fail_once)
        yield side_by_side(request, assert_job_recovers)


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_job_recovers_from_failure_after_each_write_and_is_idempotent(
    request, recoveries, name
):
    recoveries[request.node].result()


def test_replay_stopped_after_last_input_flushes_final_windows_on_restart(
    spark, tmp_path, monkeypatch
):
    data_dir = write_feeds(
        tmp_path / "data", [make_transaction(0, "a", 1), make_transaction(300, "a", 2)]
    )
    settings = JobSettings(folder=str(tmp_path / "job"), deliveries=1)
    with monkeypatch.context() as patch:
        patch.setattr(
            "feedstats.streaming.job._REQUIRED",
            {"spark.sql.streaming.noDataMicroBatches.enabled": "false"},
        )
        assert stream_transaction_stats(spark, data_dir, settings).isEmpty()
    assert rows_of(
        stream_transaction_stats(spark, data_dir, settings), "max_amount"
    ) == [(1.0,), (2.0,)]


def test_resume_after_second_checkpoint_loss_writes_no_new_data(
    spark, awkward_dir, tmp_path
):
    settings = JobSettings(store=str(tmp_path / "store"))
    commits_path = str(tmp_path / "commits")
    resume_from_commits(spark, awkward_dir, settings, commits_path=commits_path)
    files_before = set(Path(settings.store).rglob("*.parquet"))
    rerun_df = resume_from_commits(
        spark, awkward_dir, settings, commits_path=commits_path
    )
    assert_matches_sql(rerun_df, "unread_documents", awkward_dir)
    assert set(Path(settings.store).rglob("*.parquet")) == files_before


def test_completed_replay_rejects_changed_input(spark, tmp_path):
    settings = JobSettings(folder=str(tmp_path / "job"), deliveries=1)
    stream_rate_documents(
        spark, write_feeds(tmp_path / "data", [make_rate(0, 1)]), settings
    )
    for name, messages in {
        "grown": [make_rate(0, 1), make_rate(1, 2)],
        "corrected": [make_rate(0, 3)],
    }.items():
        with pytest.raises(ValueError, match="has changed"):
            stream_rate_documents(
                spark, write_feeds(tmp_path / name, messages), settings
            )


def test_restart_with_appended_messages_reads_only_new_offsets(spark, tmp_path):
    settings = JobSettings(folder=str(tmp_path / "job"), deliveries=1)
    commits = [(0, at(0), "stats", "rate", 0, 1)]
    messages = [
        make_rate(0, 1),
        make_rate(1, 2),
        make_block(2, 1),
        make_rate(400, 3),
        make_rate(401, "bad"),
    ]

    def run_job(message_count):
        data_dir = write_feeds(
            tmp_path / str(message_count),
            messages[:message_count],
            offset_commits=commits,
        )
        return rows_of(stream_reader_positions(spark, data_dir, settings))

    assert run_job(3) == [("block", 0, None, 1, 1), ("rate", 0, 1, 1, 2)]
    (offsets_file,) = tmp_path.glob("job/runs/*/startingOffsets.json")
    assert json.loads(offsets_file.read_text()) == {
        "block": {"0": -2},
        "rate": {"0": 1},
    }
    assert run_job(5) == [("block", 0, 1, 0, 1), ("rate", 0, 2, 2, 4)]
    stored_df = settings.document_store(spark).read("blocks", "rates")
    assert rows_of(stored_df, "doc_id") == [("block-0",), ("rate-1",), ("rate-2",)]


def test_incremental_runs_within_a_window_match_single_run(spark, tmp_path):
    settings = JobSettings(folder=str(tmp_path / "job"), deliveries=1)
    commits = [(0, at(0), "stats", "rate", 0, 1)]
    increments = [
        [
            make_rate(0, 99),
            make_rate(1, 10),
            make_transaction(301, "a", 1),
            make_transaction(302, "b", 8),
        ],
        [make_transaction(303, "a", 2), make_block(304, 1), make_rate(305, 20)],
        [make_transaction(306, "c", 4), make_block(700, 1)],
    ]
    for step, messages in enumerate(itertools.accumulate(increments)):
        data_dir = write_feeds(tmp_path / str(step), messages, offset_commits=commits)
        assert_matches_sql(
            resume_from_commits(spark, data_dir, settings), "unread_documents", data_dir
        )


def test_incremental_ledger_merge_matches_full_load(spark, tmp_path):
    base_time = 13 * 3_600
    arrivals = (
        (0, "a"),
        (base_time, "b"),
        (base_time + 60, "a"),
        (base_time + 60, "a"),
        (base_time + 60, "c"),
        (base_time + 86_400, "b"),
    )
    messages = [
        make_transaction(seconds, hash_text, amount)
        for amount, (seconds, hash_text) in enumerate(arrivals)
    ]
    for step, message_count in enumerate((2, 3, 6, 6)):
        data_dir = write_feeds(tmp_path / str(step), messages[:message_count])
        ledger_df = transaction_ledger_merge(spark, data_dir, str(tmp_path / "ledger"))
        assert_matches_sql(ledger_df, "transaction_ledger_merge", data_dir)


def test_backfill_of_later_feeds_preserves_earlier_documents(spark, tmp_path):
    settings = JobSettings(store=str(tmp_path / "store"))
    for name, messages in {
        "old": [(0, 1), (300, 2)],
        "new": [(300, 3), (600, 4)],
    }.items():
        data_dir = write_feeds(
            tmp_path / name,
            [make_transaction(seconds, "a", amount) for seconds, amount in messages],
        )
        stored_df = backfill_feeds_to_store(spark, data_dir, settings)
    assert rows_of(stored_df, "amount") == [(1.0,), (3.0,), (4.0,)]


def test_bulk_loads_from_two_directories_share_a_store(spark, tmp_path):
    store = DocumentStore(spark, str(tmp_path / "store"))
    for name in ("one", "two"):
        data_dir = write_tables(
            tmp_path / name,
            index_requests=[(0, at(0), "rates", "rate", name, "{}", None)],
        )
        bulk_load(
            store, InputTables(spark, data_dir).index_requests(), f"{data_dir}/job"
        )
    assert rows_of(store.read(), "doc_id") == [("one",), ("two",)]


def test_retention_retry_does_not_double_count_after_intervening_write(
    spark, tmp_path, monkeypatch
):
    payload = make_rate(0, 2)[2]
    documents = [
        ("rates", "rate", str(days), 1, at(days * 86_400), payload) for days in (0, 40)
    ]
    exported_df = InputTables(
        spark, write_tables(tmp_path / "data", stored_documents=documents)
    ).stored_documents()
    store = DocumentStore(spark, str(tmp_path / "job/store")).seed(exported_df)
    run_retention = partial(
        store_rate_retention, spark, str(tmp_path / "data"), str(tmp_path / "job")
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=_INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(
            DocumentStore,
            "put",
            Mock(side_effect=RuntimeError(_INJECTED_FAILURE_MESSAGE)),
        )
        run_retention()
    store.put(exported_df.filter("doc_id = '40'"), "meanwhile")
    assert rows_of(run_retention(), "hour_start", "documents") == [(at(0), 1)]


def test_reconcile_repairs_stale_and_missing_documents_after_resume_from_commits(
    spark, tmp_path
):
    messages = [
        make_rate(0, 10),
        make_block(1, 2),
        make_transaction(2, "a", 1),
        make_rate(400, 20),
        make_block(401, 2),
    ]
    data_dir = write_feeds(
        tmp_path / "data", messages, offset_commits=[(0, at(0), "stats", "rate", 0, 1)]
    )
    settings = JobSettings(store=str(tmp_path / "store"))
    resume_from_commits(spark, data_dir, replace(settings, deliveries=1))

    repairs = rows_of(
        reconcile_store(spark, data_dir, settings), "doc_index", "fault", "doc_version"
    )
    assert repairs == [
        ("blocks", "stale", 2),
        ("rates", "missing", 1),
        ("transactions", "stale", 2),
    ]
    assert reconcile_store(spark, data_dir, settings).isEmpty()

    backfill_settings = JobSettings(folder=str(tmp_path / "rebuilt"))
    backfill_feeds_to_store(spark, data_dir, backfill_settings)
    expected = rows_of(
        backfill_settings.document_store(spark).read(), "doc_id", "document"
    )
    assert_rows_equal(
        settings.document_store(spark).read().select("doc_id", "document"), expected
    )
