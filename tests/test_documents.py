"""Tests for document serialization, ID strategies and document sinks."""

import json

import pytest
from pyspark.sql import DataFrameWriter

from feedstats.operators.documents import Ids
from feedstats.operators.requests import normalise_params
from feedstats.plans import indexing
from feedstats.schemas import DOCUMENT_KEY_COLUMNS, DOCUMENT_FIELDS
from feedstats.session import literal_frame
from feedstats.settings import JobSettings
from feedstats.sinks.bulk import BulkFileSink
from feedstats.sinks.store import ElasticsearchSink
from feedstats.sql import load_duckdb_sql
from feedstats.streaming.indexing import stream_block_stats
from tests.checks import run_duckdb_query, rows_of
from tests.tables import at, make_block, make_rate, write_feeds, write_tables


@pytest.fixture(scope="module")
def expected(awkward_dir):
    """Return the expected JSON fields for each document key."""
    columns, rows = run_duckdb_query(awkward_dir, load_duckdb_sql("indexed_documents"))
    return {
        tuple(row[column] for column in DOCUMENT_KEY_COLUMNS): {
            field.key: row[field.column] for field in DOCUMENT_FIELDS[index]
        }
        for row in (dict(zip(columns, values)) for values in rows)
        for index in [row["doc_index"]]
    }


@pytest.mark.parametrize(
    ("job", "indices"),
    [
        (indexing.documents_all, DOCUMENT_FIELDS),
        (indexing.export_bulk_files, DOCUMENT_FIELDS),
        (indexing.documents_transactions, ["transactions"]),
        (indexing.documents_blocks, ["blocks"]),
        (indexing.documents_rates, ["rates"]),
    ],
)
def test_documents_deserialize_to_expected_fields(
    spark, awkward_dir, expected, job, indices
):
    actual = rows_of(job(spark, awkward_dir), *DOCUMENT_KEY_COLUMNS, "document")
    assert [row[:3] for row in actual] == sorted(
        doc_key for doc_key in expected if doc_key[0] in indices
    )
    for *doc_key, document in actual:
        fields = json.loads(document)
        assert fields == {
            key: pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for key, value in expected[tuple(doc_key)].items()
        }
        assert isinstance(fields.get("nb_transaction", 0), int)


@pytest.mark.parametrize("job", [indexing.documents_all, indexing.export_bulk_files])
def test_empty_feeds_produce_no_documents(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_natural_ids_upsert_duplicate_blocks(spark, tmp_path):
    duplicate_blocks = [
        make_block(seconds, reward, block_hash="h")
        for seconds, reward in ((0, 1), (1, 2), (1_000, 3), (1_000, 4))
    ]
    data_dir = write_feeds(
        tmp_path, [*duplicate_blocks, make_block(2, 5), make_block(3, 5)]
    )
    settings = JobSettings(ids=Ids.NATURAL)
    expected_rows = [(3, 4.0), (4, 5.0), (5, 5.0)]
    assert (
        rows_of(
            indexing.backfill_feeds_to_store(spark, data_dir, settings),
            "source_id",
            "amount",
        )
        == expected_rows
    )
    assert (
        rows_of(stream_block_stats(spark, data_dir, settings), "seq", "block_reward")
        == expected_rows
    )


def test_offset_ids_upsert_redelivered_messages(spark, tmp_path):
    partition_offsets = ((0, 7), (5_000, 7), (0, 7))
    rows = [
        (seq, at(seq), *partition_offset, None, make_rate(0, seq)[2])
        for seq, partition_offset in enumerate(partition_offsets)
    ]
    data_dir = write_tables(tmp_path, rate_feed=rows)
    stored_df = indexing.backfill_feeds_to_store(
        spark, data_dir, JobSettings(ids=Ids.OFFSET)
    )
    assert rows_of(stored_df.filter("doc_type = 'rate'"), "doc_id", "amount") == [
        ("rate-0-7", 2.0),
        ("rate-5000-7", 1.0),
    ]


def test_random_ids_differ_between_runs(spark, tmp_path):
    data_dir = write_feeds(tmp_path, [make_rate(0, 1), make_rate(0, 1)])
    runs = [
        rows_of(
            indexing.documents_rates(spark, data_dir, JobSettings(ids=Ids.RANDOM)),
            "doc_id",
        )
        for _ in range(2)
    ]
    assert len({*runs[0], *runs[1]}) == 4


def test_feed_documents_have_empty_params(spark, awkward_dir):
    assert set(rows_of(indexing.documents_rates(spark, awkward_dir), "params")) == {
        ("{}",)
    }


def test_bulk_files_contain_action_and_source_line_per_document(spark, tmp_path):
    rows = [
        {"doc_index": "rates", "doc_id": f'"{n}', "document": '{\r\n"text": "a\\nb"\n}'}
        for n in range(3)
    ]
    sink = BulkFileSink(str(tmp_path), per_file=2)
    for _ in range(2):
        sink.put(
            literal_frame(
                spark, rows, "doc_index string, doc_id string, document string"
            ),
            "load",
        )
    bodies = [file.read_bytes() for file in sorted(tmp_path.glob("load=*/part-*.txt"))]
    assert [body.count(b"\n") for body in bodies] == [4, 2]
    assert [json.loads(line) for line in b"".join(bodies).splitlines()] == [
        line
        for row in rows
        for line in (
            {"index": {"_index": "rates", "_id": row["doc_id"]}},
            {"text": "a\nb"},
        )
    ]
    assert [row.doc_id for row in sink.read(spark).orderBy("position").collect()] == [
        row["doc_id"] for row in rows
    ]


@pytest.fixture
def requests(spark):
    rows = [
        (
            "any index",
            "Odd",
            "1",
            '{"extra": [1, 2.50]}',
            '{"routing": "r1", "version": 7, "x": null, "_id": "2"}',
        ),
        ("rates", "rate", "2", "{}", None),
    ]
    return normalise_params(
        spark.createDataFrame(
            rows, [*DOCUMENT_KEY_COLUMNS, "document", "params"]
        ).coalesce(1)
    )


def test_action_line_includes_request_params_without_overriding_document_key(
    requests, tmp_path
):
    BulkFileSink(str(tmp_path), typed=True).put(requests, "load")
    (file,) = tmp_path.glob("load=*/part-*.txt")
    assert [
        json.loads(line)["index"] for line in file.read_bytes().splitlines()[::2]
    ] == [
        {
            "_index": "any index",
            "_type": "Odd",
            "_id": "1",
            "routing": "r1",
            "version": "7",
            "x": None,
        },
        {"_index": "rates", "_type": "rate", "_id": "2"},
    ]


def test_elasticsearch_sink_preserves_index_type_and_document(requests, monkeypatch):
    saved = {}
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, resource: saved.update({resource: rows_of(writer._df)}),
    )
    ElasticsearchSink("search.invalid", typed=True).put(requests, "load")
    rows = [
        ("any index", "Odd", "1", "r1", '{"extra": [1, 2.50]}'),
        ("rates", "rate", "2", "2", "{}"),
    ]
    assert saved == {"{doc_index}/{doc_type}": rows}
