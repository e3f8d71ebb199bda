"""Tests for batch job side outputs: quarantine tables, archives and document store updates."""

import json
from collections import Counter

from pyspark.sql.functions import col, to_date

from feedstats.operators.documents import build_document_report
from feedstats.plans import export, indexing, ingest, maintenance, reconcile
from feedstats.schemas import DOCUMENT_KEY_COLUMNS, FEEDS
from feedstats.settings import JobSettings
from feedstats.sinks.accepted import IngestTables
from feedstats.sinks.store import DocumentStore
from feedstats.sources.archive import read_archive, write_archive
from feedstats.sources.tables import InputTables
from feedstats.sql import load_duckdb_sql
from tests.checks import (
    assert_matches_sql,
    assert_rows_equal,
    run_duckdb_query,
    rows_of,
)
from tests.tables import at, make_rate, format_timestamp, write_feeds, write_tables


def collect_by_document_key(documents_df):
    return {
        row[:3]: row[3:]
        for row in rows_of(
            documents_df, *DOCUMENT_KEY_COLUMNS, "doc_version", "indexed_at", "document"
        )
    }


def collect_before_and_after(spark, data_dir, work_dir):
    before_df = InputTables(spark, data_dir).stored_documents()
    after_df = DocumentStore(spark, f"{work_dir}/store").read()
    return collect_by_document_key(before_df), collect_by_document_key(after_df)


def test_archive_round_trips_all_rows_and_overwrites_only_written_partitions(
    spark, awkward_dir, tmp_path
):
    raw_df = InputTables(spark, awkward_dir).raw()
    write_archive(raw_df, str(tmp_path))
    assert rows_of(read_archive(spark, str(tmp_path)), *raw_df.columns) == rows_of(
        raw_df
    )

    in_partition = (col("feed") == "rate") & (to_date("arrival_time") == "2024-03-01")
    write_archive(raw_df.filter(in_partition & (col("seq") > 1_000)), str(tmp_path))
    expected_df = raw_df.filter(~in_partition | (col("seq") > 1_000))
    assert (
        rows_of(read_archive(spark, str(tmp_path)), *raw_df.columns)
        == rows_of(expected_df)
        != rows_of(raw_df)
    )


def test_backfill_from_archive_populates_store_and_quarantine(
    spark, awkward_dir, tmp_path
):
    archive_dir = str(tmp_path / "archive")
    settings = JobSettings(folder=str(tmp_path / "job"), from_archive=True)
    ingest.feed_archive(spark, awkward_dir, archive_dir, compression="gzip")
    assert_matches_sql(
        indexing.backfill_feeds_to_store(spark, archive_dir, settings),
        "indexed_documents",
        awkward_dir,
    )
    quarantined_df = IngestTables(spark, settings.folder).quarantined()
    assert_matches_sql(
        quarantined_df.select("feed", "seq", "msg_value", "reason"),
        "ingest_rejects",
        awkward_dir,
    )
    partition_dirs = sorted(path.name for path in tmp_path.glob("job/store/index=*"))
    assert partition_dirs == ["index=blocks", "index=rates", "index=transactions"]


def test_every_message_is_either_accepted_or_quarantined_after_repair(
    spark, awkward_dir, tmp_path
):
    repaired = rows_of(
        ingest.reject_repair_replay(spark, awkward_dir, str(tmp_path)), "feed", "seq"
    )
    ingest.replay_repairs(spark, str(tmp_path))
    tables = IngestTables(spark, str(tmp_path))
    accepted = [
        (feed, seq) for feed in FEEDS for (seq,) in rows_of(tables.typed(feed), "seq")
    ]
    quarantined = rows_of(tables.quarantined(), "feed", "seq")
    assert sorted(accepted + quarantined) == rows_of(
        InputTables(spark, awkward_dir).raw(), "feed", "seq"
    )
    assert repaired and set(repaired) <= set(accepted)


def test_ingest_jobs_sharing_a_directory_return_independent_results(
    spark, awkward_dir, tmp_path
):
    job_names = (
        "ingest_rates",
        "reject_repair_replay",
        "ingest_rejects",
        "reject_repair_replay",
        "ingest_blocks",
    )
    for job_name in (*job_names, "ingest_transactions", "ingest_rates"):
        assert_matches_sql(
            getattr(ingest, job_name)(spark, awkward_dir, str(tmp_path)),
            job_name,
            awkward_dir,
        )


def test_corrected_message_is_removed_from_quarantine(spark, tmp_path):
    for name, value in (("wrong", "bad"), ("right", 2)):
        data_dir = write_feeds(tmp_path / name, [make_rate(0, 1), make_rate(1, value)])
        tables = ingest.ingest(spark, data_dir, ("rate",), str(tmp_path / "job"))
    assert (rows_of(tables.typed("rate"), "rate"), rows_of(tables.quarantined())) == (
        [(1.0,), (2.0,)],
        [],
    )


def test_second_migration_replaces_previous_partitions_and_quarantine(spark, tmp_path):
    for name, payloads in {
        "first": (make_rate(0, 1, format_timestamp(0))[2], "{"),
        "second": (make_rate(0, 1, format_timestamp(86_400))[2],),
    }.items():
        documents = [
            ("rates", "rate", str(doc_id), 1, at(0), payload)
            for doc_id, payload in enumerate(payloads)
        ]
        data_dir = write_tables(tmp_path / name, stored_documents=documents)
        migrated_df = export.store_to_tables(spark, data_dir, str(tmp_path / "job"))
    assert rows_of(migrated_df, "outcome", "day") == [("migrated", at(86_400).date())]


def test_store_repaired_by_source_matches_backfill_except_for_ids(
    spark, awkward_dir, tmp_path
):
    settings = JobSettings(folder=str(tmp_path))
    outcomes = {
        row.outcome
        for row in reconcile.store_mend_by_source(
            spark, awkward_dir, settings
        ).collect()
    }
    assert outcomes == {"kept", "written", "stray", "damaged", "stale", "duplicate"}
    _, backfilled = run_duckdb_query(
        awkward_dir,
        f"SELECT * EXCLUDE (doc_id) FROM ({load_duckdb_sql('indexed_documents')})",
    )
    assert_rows_equal(
        build_document_report(settings.document_store(spark).read()).drop("doc_id"),
        backfilled,
    )


def test_bulk_load_produces_same_store_as_streaming_upsert(
    spark, awkward_dir, tmp_path
):
    outcomes_df = maintenance.store_bulk_load(spark, awkward_dir, str(tmp_path))
    stored_df = (
        DocumentStore(spark, f"{tmp_path}/store")
        .read()
        .select(*DOCUMENT_KEY_COLUMNS, "doc_version", "indexed_at", "document")
    )
    assert_matches_sql(stored_df, "upserted_store", awkward_dir)
    rejected = rows_of(
        spark.read.parquet(f"{tmp_path}/refused"), "request_id", "reason"
    )
    assert rejected == rows_of(
        outcomes_df.filter("doc_version IS NULL"), "request_id", "outcome"
    )


def test_deduplication_records_removed_documents_and_leaves_others_unchanged(
    spark, awkward_dir, tmp_path
):
    maintenance.store_dedup_replays(spark, awkward_dir, str(tmp_path))
    before, after = collect_before_and_after(spark, awkward_dir, tmp_path)
    assert after.items() < before.items()
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/removed"), *DOCUMENT_KEY_COLUMNS
    ) == sorted(before.keys() - after.keys())


def test_repricing_updates_only_euro_value_and_version(spark, awkward_dir, tmp_path):
    repairs = maintenance.store_reprice_blocks(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    before, after = collect_before_and_after(spark, awkward_dir, tmp_path)
    for repair in repairs:
        doc_key = "blocks", repair.doc_type, repair.doc_id
        (version, indexed_at, payload), (*new_metadata, new_payload) = before.pop(
            doc_key
        ), after.pop(doc_key)
        assert new_metadata == [version + 1, indexed_at]
        assert json.loads(new_payload) == {
            **json.loads(payload),
            "block_reward_euro": repair.block_reward_euro,
        }
    assert repairs and after == before


def test_retention_removes_exactly_the_aggregated_rates(spark, awkward_dir, tmp_path):
    hourly_counts = rows_of(
        maintenance.store_rate_retention(spark, awkward_dir, str(tmp_path)),
        "hour_start",
        "documents",
    )
    before, after = collect_before_and_after(spark, awkward_dir, tmp_path)
    assert after.items() < before.items()
    removed_counts = Counter(
        (key[0], before[key][1].replace(minute=0, second=0))
        for key in before.keys() - after.keys()
    )
    assert removed_counts == {
        ("rates", hour): doc_count for hour, doc_count in hourly_counts
    }
