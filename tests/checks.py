"""Helpers for comparing results with expected rows and with the jobs' reference SQL."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from feedstats.sql import load_duckdb_sql
from tests.tables import COLUMNS

# Jobs whose SQL statement name differs from the job name.
_JOB_STATEMENTS = {
    "backfill_feeds_to_store": "indexed_documents",
    "stream_feeds_to_store": "indexed_documents",
    "stream_transaction_stats": "transaction_stats_5m",
    "stream_hourly_stats": "hourly_summaries",
    "stream_block_stats": "block_stats",
    "stream_rate_documents": "rate_documents",
    "resume_from_commits": "unread_documents",
    "stream_reader_positions": "reader_positions",
    "stream_store_upsert": "upserted_store",
    "stream_event_time_stats": "on_time_summaries",
    "stream_window_corrections": "corrected_summaries",
    "stream_block_stats_event_time": "blocks_by_event_time",
    "stream_sliding_stats": "sliding_summaries",
    "stream_dedup_transactions": "passed_transactions",
    "stream_miner_totals": "miner_totals",
    "stream_producer_sessions": "producer_sessions",
    "stream_large_transactions": "large_transactions",
    "stream_rate_jumps": "rate_jumps",
    "stream_feed_silence": "feed_silences",
    "stream_reject_monitor": "reject_shares",
}


def get_statement_name(job: str) -> str:
    return _JOB_STATEMENTS.get(job, job)


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    table = (frame.select(*columns) if columns else frame).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def run_duckdb_query(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the input tables and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in COLUMNS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def query_valid_messages(
    data_dir: str, columns: str, view: str = "transactions"
) -> list[tuple]:
    """Return the given columns of the valid messages in arrival order, parsed independently of Spark."""
    sql = f"WITH {load_duckdb_sql('all_messages')} SELECT {columns} FROM {view} ORDER BY arrival_time, seq"
    return run_duckdb_query(data_dir, sql)[1]


def assert_rows_equal(frame: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, allowing for floating-point summation error."""
    got_rows = rows_of(frame)
    want_rows = _sort_rows(expected)
    mismatches = [
        (got, want)
        for got, want in zip(got_rows, want_rows)
        if not all(map(_values_match, got, want))
    ]
    assert (len(got_rows), mismatches[:3]) == (len(want_rows), [])


def assert_matches_sql(frame: DataFrame, statement_name: str, data_dir: str) -> None:
    columns, expected = run_duckdb_query(data_dir, load_duckdb_sql(statement_name))
    assert frame.columns == columns
    assert_rows_equal(frame, expected)


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float | int):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort by non-float columns first, so rounding errors cannot reorder rows that have a key."""
    rows = [tuple(row) for row in rows]
    columns = list(zip(*rows))
    column_order = sorted(
        range(len(columns)),
        key=lambda i: any(isinstance(value, float) for value in columns[i]),
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )
