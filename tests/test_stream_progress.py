"""Tests for the incremental output and state of streaming queries while input is still arriving."""

import json
import shutil
import threading
import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from feedstats.operators.documents import build_document_report
from feedstats.operators.offsets import get_group_offsets, get_committed_offsets
from feedstats.operators.summaries import Windowing
from feedstats.schemas import FEEDS, INDEX_REQUEST_SCHEMA
from feedstats.session import literal_frame
from feedstats.settings import JobSettings
from feedstats.sinks.store import DocumentStore
from feedstats.sinks.table import Table
from feedstats.sources.broker import Broker, to_retained_messages
from feedstats.sources.tables import InputTables
from feedstats.streaming import (
    event_time,
    first_seen,
    indexing,
    producers,
    resume,
    sliding,
    upsert,
)
from feedstats.streaming.job import StreamJob
from feedstats.streaming.live import build_live_job, get_live_window_spec
from feedstats.streaming.replay import FeedReplay
from tests.checks import assert_matches_sql, rows_of
from tests.tables import (
    TOPICS,
    at,
    make_block,
    make_kafka_stream,
    make_rate,
    format_timestamp,
    make_transaction,
    write_feeds,
    write_tables,
)


@pytest.fixture
def replay(spark, tmp_path):
    """Return a factory that replays messages in two deliveries, split at the midpoint of their time range."""

    def make_replay(*messages):
        arrival_times = [seconds for _, seconds, _ in messages]
        settings = JobSettings(
            folder=str(tmp_path / "job"),
            deliveries=(at((min(arrival_times) + max(arrival_times)) / 2),),
        )
        return FeedReplay.of(
            spark, write_feeds(tmp_path / "data", messages), FEEDS, settings
        )

    return make_replay


@pytest.fixture
def save_positions(spark, tmp_path):
    group_offsets = resume.GroupPositions(spark, str(tmp_path / "commits"), "stats")

    def commit_offsets(stream):
        group_offsets.save(stream.logged(), stream.settings.windowing)
        return dict(
            rows_of(
                get_committed_offsets(group_offsets.commits.read()),
                "feed",
                "next_offset",
            )
        )

    return commit_offsets


def observe_after_each_delivery(stream, take_snapshot):
    snapshots = []
    for _ in stream.replay.steps():
        stream.run_available()
        snapshots.append(take_snapshot())
    return snapshots


def test_window_is_written_on_close_while_rate_feed_is_idle(
    spark, replay, save_positions
):
    transactions = (
        make_transaction(1, "a", 1),
        make_transaction(301, "a", 3),
        make_transaction(599, "b", 4),
    )
    stream = replay(make_rate(0, 2), *transactions, make_block(700, 1))
    store = stream.settings.document_store(spark)
    indexing.index_summaries(stream, store, stream.settings)

    def take_snapshot():
        return rows_of(build_document_report(store.read()), "amount"), save_positions(
            stream
        )

    assert observe_after_each_delivery(stream, take_snapshot) == [
        ([(1.0,)], {"rate": 1, "transaction": 1}),
        ([(1.0,), (7.0,)], {"rate": 1, "transaction": 3, "block": 1}),
    ]
    assert spark.read.parquet(store.table.path).count() == 2


def test_redelivery_in_open_window_does_not_rewind_committed_offset(
    spark, tmp_path, save_positions
):
    arrivals = ((0, 0), (1, 1), (300, 0), (301, 2), (1_000, 3))
    payload = make_rate(0, 1)[2]
    rows = [
        (seq, at(seconds), 0, offset, None, payload)
        for seq, (seconds, offset) in enumerate(arrivals)
    ]
    stream = FeedReplay.of(
        spark,
        write_tables(tmp_path, rate_feed=rows),
        FEEDS,
        JobSettings(deliveries=(at(500),)),
    )
    assert observe_after_each_delivery(stream, lambda: save_positions(stream)) == [
        {"rate": 2},
        {"rate": 4},
    ]


def test_invalid_messages_are_quarantined_exactly_once(spark, awkward_dir):
    stream = FeedReplay.of(spark, awkward_dir, FEEDS, JobSettings())
    stream.run()
    assert_matches_sql(
        stream.quarantined().select("feed", "seq", "msg_value", "reason"),
        "ingest_rejects",
        awkward_dir,
    )


def test_block_pricing_waits_for_out_of_order_rates(replay):
    stream = replay(
        make_block(0, 1, time_text=format_timestamp(0)),
        make_block(900, 1, time_text=format_timestamp(900)),
        make_rate(1_400, 5, format_timestamp(800)),
        make_rate(1_500, 6, format_timestamp(899)),
        make_rate(1_600, 7, format_timestamp(2_201)),
        make_rate(2_000, 8, None),
    )
    priced_blocks = event_time.price_blocks_by_event_time(stream)
    mistimed_messages = event_time.set_aside_mistimed(stream)
    snapshots = observe_after_each_delivery(
        stream, lambda: rows_of(priced_blocks.read(), "seq", "rate")
    )
    assert snapshots == [[(0, 0.0)], [(0, 0.0), (1, 5.0)]]
    assert rows_of(mistimed_messages.read(), "seq", "fault") == [
        (1, "late"),
        (2, "early"),
        (3, "undated"),
    ]


def test_late_message_updates_only_its_own_window(spark, replay):
    stream = replay(
        make_transaction(0, "a", 9, format_timestamp(0)),
        make_transaction(300, "b", 2, format_timestamp(300)),
        make_transaction(90_000, "a", 1, format_timestamp(5)),
    )
    summaries = event_time.correct_windows(stream)
    snapshots = observe_after_each_delivery(
        stream, lambda: rows_of(summaries.read(), "window_start", "max_amount")
    )
    assert snapshots == [[(at(0), 9.0), (at(300), 2.0)], [(at(0), 1.0), (at(300), 2.0)]]
    assert spark.read.parquet(summaries.path).count() == 3


def test_message_arriving_months_late_replaces_transaction_with_same_hash(replay):
    delay_seconds = 100 * 86_400
    stream = replay(
        make_transaction(0, "a", 9, format_timestamp(0)),
        make_transaction(1, "b", 7, format_timestamp(delay_seconds)),
        make_transaction(delay_seconds, "a", 1, format_timestamp(5)),
        make_transaction(delay_seconds, "c", 2, format_timestamp(delay_seconds)),
    )
    summaries_df = stream.result_of(event_time.correct_windows)
    actual = rows_of(
        summaries_df, "window_start", "nb_transaction", "transaction_total_amount"
    )
    assert actual == [(at(0), 2, 1.0), (at(delay_seconds), 2, 9.0)]


def test_deduplication_state_expires_after_timeout(spark, replay):
    arrivals = ((0, "old"), (5_000, "a"), (9_000, "a"), (13_000, "a"), (17_000.5, "a"))
    stream = replay(
        *(make_transaction(seconds, hash_text, 1) for seconds, hash_text in arrivals)
    )
    assert rows_of(stream.result_of(first_seen.pass_new_transactions), "seq") == [
        (0,),
        (1,),
        (4,),
    ]
    state_df = spark.read.format("statestore").load(
        f"{stream.folder}/checkpoints/passed"
    )
    assert set(rows_of(state_df, "key.hash_text")) == {("a",)}


def test_burst_is_split_evenly_across_deliveries_and_job_restarts_once(spark, tmp_path):
    messages = [make_rate(seconds, 1) for seconds in (*range(22), 10_000, 90_000)]
    stream = FeedReplay.of(
        spark, write_feeds(tmp_path, messages), FEEDS, JobSettings(rows_per_delivery=5)
    )
    batches = []

    def record_batch(batch):
        run_id = batch.rows.sparkSession.sparkContext.getLocalProperty(
            "spark.jobGroup.id"
        )
        batches.append((run_id, batch.rows.count()))

    stream.consume("sizes", stream.valid("rate"), record_batch)
    stream.run()
    run_ids, batch_sizes = zip(*batches)
    assert (len(set(run_ids)), sorted(batch_sizes)) == (2, [4, 5, 5, 5, 5])


def test_batches_write_state_once_and_read_only_nearby_time_ranges(
    spark, tmp_path, monkeypatch
):
    hour_starts = range(0, 20 * 3_600, 3_600)
    messages = [
        make_transaction(start + n, f"h{n}", 1, format_timestamp(start - 3_600 * n))
        for start in hour_starts
        for n in range(2)
    ]
    stream = FeedReplay.of(
        spark, write_feeds(tmp_path, messages), FEEDS, JobSettings(deliveries=20)
    )
    row_counts, original_read = [], Table.read

    def read_spy(table, **kwargs):
        row_counts.append(original_read(table, **kwargs).count())
        return original_read(table, **kwargs)

    sliding.summarise_past_hour(stream)
    event_time.correct_windows(stream)
    monkeypatch.setattr(Table, "read", read_spy)
    stream.run()
    assert len(row_counts) == 40 and max(row_counts) <= 4
    assert [
        spark.read.parquet(f"{stream.folder}/{name}").count()
        for name in ("panes", "amounts")
    ] == [40, 40]


def test_upsert_reads_document_column_only_for_out_of_order_request(
    spark, tmp_path, monkeypatch
):
    def make_request(seq, seconds):
        return seq, at(seconds), "rates", "rate", "a", f'{{"n": {seq}}}', None

    job = StreamJob(spark, str(tmp_path / "job"))
    store = DocumentStore(spark, str(tmp_path / "store"))
    (tmp_path / "inbox").mkdir()
    upsert.upsert_request_stream(
        job,
        spark.readStream.schema(INDEX_REQUEST_SCHEMA).parquet(f"{tmp_path}/inbox"),
        store,
    )
    document_read_flags = []

    def read_spy(**kwargs):
        document_read_flags.append("document" in kwargs["columns"])
        return DocumentStore.read(store, **kwargs)

    monkeypatch.setattr(store, "read", read_spy)
    for seq, seconds in enumerate((10, 30, 20)):
        write_tables(tmp_path / "data", index_requests=[make_request(seq, seconds)])
        shutil.copy(
            tmp_path / "data/index_requests.parquet", tmp_path / f"inbox/{seq}.parquet"
        )
        job.run_available()
    assert document_read_flags == [False, False, False, True]
    assert rows_of(DocumentStore.read(store), "doc_version", "document") == [
        (3, '{"n": 1}')
    ]


def test_session_is_emitted_while_its_producer_is_idle(replay):
    stream = replay(
        make_rate(0, 1), make_rate(60, "bad"), make_block(200, 1), make_rate(1_000, 1)
    )
    sessions = producers.track_producers(stream, gap=60)
    snapshots = observe_after_each_delivery(
        stream, lambda: rows_of(sessions.read(), "feed", "received", "rejected")
    )
    assert snapshots == [
        [("rate", 2, 1)],
        [("block", 1, 0), ("rate", 1, 0), ("rate", 2, 1)],
    ]


def test_live_window_closes_on_processing_time_while_all_feeds_are_idle(
    spark, tmp_path
):
    messages = [
        make_rate(0, 10),
        make_transaction(0, "a", 1),
        make_transaction(0, "a", 2),
        make_block(0, 3),
        make_rate(0, "bad"),
    ]
    settings = JobSettings(folder=str(tmp_path / "job"), windowing=Windowing(4))
    store = settings.document_store(spark)
    job = build_live_job(
        make_kafka_stream(spark, tmp_path / "topics", messages), TOPICS, store, settings
    )
    deadline = time.monotonic() + 120
    with job.running("1 second"):
        while store.read().count() < 3 and time.monotonic() < deadline:
            time.sleep(1)

    get_report_rows = partial(rows_of, build_document_report(store.read()), "doc_index")
    assert get_report_rows("amount", "amount_euro") == [
        ("blocks", 3.0, 30.0),
        ("rates", 10.0, None),
        ("transactions", 2.0, 20.0),
    ]
    (start_marker,) = tmp_path.glob("job/first_start/[0-9]*")
    assert (
        dict(get_report_rows("source_id"))["transactions"] - int(start_marker.name)
    ) % 4 == 0
    assert rows_of(job.quarantined(), "feed", "reason") == [("rate", "type_mismatch")]


def test_live_batch_is_ordered_by_broker_timestamp_not_offset(spark, tmp_path):
    messages = [
        make_block(0, 1),
        make_rate(1, 100),
        make_rate(2, 200),
        make_block(2, 1),
    ]
    kafka_df = make_kafka_stream(
        spark, tmp_path / "topics", messages, [(0, 7), (0, 900), (1, 5), (5_000, 7)]
    )
    settings = JobSettings(folder=str(tmp_path / "job"))
    store = settings.document_store(spark)
    build_live_job(kafka_df, TOPICS, store, settings).run_available()
    priced_blocks = rows_of(
        build_document_report(store.read("blocks")), "doc_id", "amount_euro"
    )
    assert priced_blocks == [("block-0-7", 0.0), ("block-5000-7", 200.0)]


def test_live_job_commits_offset_only_after_writing_documents(spark, tmp_path):
    settings = JobSettings(folder=str(tmp_path / "job"), windowing=Windowing(2))
    store = settings.document_store(spark)
    stop_event = threading.Event()
    job = build_live_job(
        make_kafka_stream(spark, tmp_path / "topics", [make_rate(0, 1)], [(3, 41)]),
        TOPICS,
        store,
        settings,
    )
    group_offsets = resume.GroupPositions(spark, str(tmp_path / "commits"), "stats")
    committer = resume.OffsetCommitter(
        job, group_offsets, get_live_window_spec(spark, settings)
    )
    deadline = time.monotonic() + 180

    def commit_and_verify(queries):
        prior_commit_count = len(group_offsets.commits.labels())
        committer(queries)
        assert time.monotonic() < deadline
        if len(group_offsets.commits.labels()) > prior_commit_count and (
            42,
        ) in rows_of(group_offsets.commits.read(), "next_offset"):
            assert rows_of(store.read(), "doc_index") == [("rates",), ("transactions",)]
            stop_event.set()

    job.run_until(stop_event, "1 second", commit_and_verify)


def test_sink_failure_stops_all_live_queries(spark, tmp_path):
    class UnreachableStore:
        def put(self, documents, label):
            raise ConnectionError("the store is down")

    kafka_df = make_kafka_stream(spark, tmp_path / "topics", [make_rate(0, 1)])
    job = build_live_job(
        kafka_df, TOPICS, UnreachableStore(), JobSettings(folder=str(tmp_path / "job"))
    )
    with pytest.raises(StreamingQueryException, match="the store is down"):
        job.run_until(threading.Event(), "1 second")
    assert spark.streams.active == []


def test_shutdown_waits_for_in_flight_batch(spark, tmp_path):
    batch_started = threading.Event()
    active_at_batch_end = []

    def process_batch_slowly(batch):
        batch_started.set()
        time.sleep(2)
        active_at_batch_end.append([query.isActive for query in spark.streams.active])

    job = StreamJob(spark, str(tmp_path / "job"))
    job.consume(
        "slow",
        make_kafka_stream(spark, tmp_path / "topics", [make_rate(0, 1)]),
        process_batch_slowly,
    )
    with job.running("1 second"):
        assert batch_started.wait(60)
    assert (active_at_batch_end, spark.streams.active) == ([[True]], [])


def test_two_queries_cannot_share_a_checkpoint(replay):
    stream = replay(make_rate(0, 1))
    producers.track_producers(stream)
    with pytest.raises(ValueError, match="checkpoint"):
        producers.track_producers(stream)


def test_broker_options_override_the_defaults():
    assert Broker(
        "broker.invalid:9092", TOPICS, {"startingOffsets": "latest"}
    ).reader_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "coin-transaction,coin-rate,coin-block",
        "startingOffsets": "latest",
    }


def test_group_offsets_set_starting_offsets_for_every_partition(spark, tmp_path):
    commits = [
        (0, at(0), "stats", "rate", 1, 9),
        (1, at(1), "stats", "rate", 1, 4),
        (2, at(2), "other", "rate", 0, 6),
    ]
    inputs = InputTables(
        spark,
        write_feeds(
            tmp_path, [make_rate(0, 1), make_block(0, 1)], offset_commits=commits
        ),
    )
    group_offsets = get_group_offsets(inputs.raw(), inputs.offset_commits(), "stats")
    options = (
        Broker("broker.invalid:9092", TOPICS)
        .starting_at(group_offsets)
        .reader_options()
    )
    assert json.loads(options["startingOffsets"]) == {
        "coin-block": {"0": -2},
        "coin-rate": {"0": -2, "1": 4},
    }


def test_retained_messages_use_broker_timestamp_and_preserve_partition_and_offset(
    spark,
):
    record_metadata = [(4, 9, 2**62), (5, 3, 2), (5, 3, 7), (5, 5_000, 1)]
    base_record = {"key": "p", "value": "{}", "topic": TOPICS["block"]}
    records = [
        base_record
        | {
            "timestamp": format_timestamp(seconds),
            "partition": partition,
            "offset": offset,
        }
        for seconds, partition, offset in record_metadata
    ]
    schema = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
    assert rows_of(
        to_retained_messages(literal_frame(spark, records[::-1], schema), TOPICS)
    ) == [
        (seq, at(seconds), partition, offset, "p", "{}", "block")
        for seq, (seconds, partition, offset) in enumerate(record_metadata)
    ]
