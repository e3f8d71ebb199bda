"""Tests for the command-line interface."""

from unittest.mock import Mock

import pytest

from feedstats import cli
from feedstats.catalogue import JOBS, LIVE_TABLES
from feedstats.sources.broker import Broker
from feedstats.sources.tables import InputTables
from feedstats.streaming.job import StreamJob
from feedstats.streaming.resume import GroupPositions
from tests.checks import rows_of
from tests.tables import (
    TOPICS,
    at,
    make_block,
    make_kafka_stream,
    make_rate,
    make_transaction,
    write_feeds,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda command: cli.main(command.split())


def test_list_shows_every_job(run, capsys):
    run("list")
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_run_forwards_settings_to_job(spark, run, tmp_path, capsys):
    data_dir = write_feeds(
        tmp_path / "data",
        [make_rate(0, 2), make_transaction(1, "a", 3), make_transaction(61, "a", 4)],
    )
    path_args = f"--data {data_dir} --store {tmp_path}/store --output {tmp_path}/out"
    run(f"run backfill_feeds_to_store {path_args} --window-seconds 60 --echo")
    actual = rows_of(
        spark.read.parquet(f"{tmp_path}/out"), "doc_index", "amount", "amount_euro"
    )
    assert actual == [
        ("rates", 2.0, None),
        ("transactions", 3.0, 6.0),
        ("transactions", 4.0, 0.0),
    ]
    assert (
        tmp_path / "store" / "index=rates"
    ).is_dir() and "rate-0" in capsys.readouterr().out


def test_run_sets_job_specific_parameters(spark, run, tmp_path):
    data_dir = write_feeds(
        tmp_path / "data", [make_transaction(1, "a", 3), make_transaction(61, "a", 4)]
    )
    run(
        f"run transaction_stats_1h --data {data_dir} --output {tmp_path}/out --set seconds=60 --set clock=arrival"
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/out"), "max_amount") == [
        (3.0,),
        (4.0,),
    ]


def test_live_job_reads_options_file_and_writes_selected_tables(
    spark, run, tmp_path, monkeypatch
):
    messages = [
        make_rate(0, 10),
        make_rate(0, 20),
        make_transaction(0, "a", 1e6),
        make_block(0, 3, block_hash="h"),
    ]
    monkeypatch.setattr(
        Broker,
        "stream",
        lambda *_: make_kafka_stream(spark, tmp_path / "topics", messages),
    )
    monkeypatch.setattr(StreamJob, "run_until", lambda job, *_: job.run_available())
    monkeypatch.setattr(cli.signal, "signal", lambda *_: None)
    topic_args = (f"--{feed}-topic {topic}" for feed, topic in TOPICS.items())
    (tmp_path / "options").write_text(
        "\n".join(("# the broker", "--servers broker.invalid:9092", *topic_args))
    )

    run(
        f"live @{tmp_path}/options --folder {tmp_path}/job --tables {' '.join(LIVE_TABLES)}"
    )

    def read_output(table, *columns):
        return rows_of(spark.read.parquet(f"{tmp_path}/job/{table}"), *columns)

    written_tables = {path.parent.name for path in tmp_path.glob("job/*/_commits")}
    assert written_tables == {"store", "amounts", "panes", *LIVE_TABLES}
    assert read_output("rate_jumps", "ratio") == [(2.0,)]
    assert read_output("large_transactions", "amount_euro") == [(2e7,)]
    assert read_output("miners", "found_by", "reward_euro") == [("m", 60.0)]


def test_live_job_resumes_from_consumer_group_offsets(
    spark, run, tmp_path, monkeypatch
):
    data_dir = write_feeds(
        tmp_path / "data", [], offset_commits=[(0, at(0), "mine", "rate", 1, 8)]
    )
    commits = GroupPositions(spark, f"{tmp_path}/commits", "mine").commits
    commits.write(InputTables(spark, data_dir).offset_commits(), "export")
    mock_stream = Mock(
        return_value=make_kafka_stream(spark, tmp_path / "topics", [make_rate(0, 1)])
    )
    monkeypatch.setattr(
        Broker,
        "stream",
        lambda broker, _: mock_stream(broker.reader_options()["startingOffsets"]),
    )
    monkeypatch.setattr(StreamJob, "run_until", Mock())
    monkeypatch.setattr(cli.signal, "signal", Mock())
    run(
        f"live --servers x --folder {tmp_path}/job --commits {tmp_path}/commits --group mine --rate-partitions 2"
    )
    mock_stream.assert_called_once_with('{"rate": {"0": -2, "1": 8}}')


@pytest.mark.parametrize(
    "line",
    [
        "run unknown --data x",
        "run block_stats --data x --echo",
        "run block_stats --data x --set places=3",
        "run ingest_rates --data x --store y",
        "run stream_block_stats --data x --window-seconds 0",
        "live --servers x",
        "live --servers x --folder y --broker-option z",
        "live --servers x --folder y --tables z",
    ],
)
def test_rejects_invalid_arguments(run, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code
