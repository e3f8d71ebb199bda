import base64
import gzip
import hashlib
import re

import pyarrow as pa
import pytest
from pyspark.sql import datasource as spark_source
from pyspark.sql.types import StructType

from feedstats.llm.jobs import page_archive
from feedstats.llm.warc import archive_pages, list_archived_pages, read_warc
from feedstats.llm.warc_records import (
    CorruptArchiveError,
    format_record,
    compress_gzip_member,
)
from feedstats.llm.warc_source import DEFAULT_SCHEMA, WarcReader, WarcWriter
from tests.checks import assert_rows_equal, rows_of
from tests.llm.corpus import pages, generate_text, read_sample_rows

HTTP_HEADERS = {"Content-Type": "application/http; msgtype=response"}
RECORDS = [
    format_record({"WARC-Type": "warcinfo"}, b"software: none\r\n"),
    format_record(
        {
            "WARC-Type": "response",
            "WARC-Target-URI": "http://a.example/",
            **HTTP_HEADERS,
        },
        b"HTTP/1.1 200 OK\r\n\r\na",
    ),
    format_record(
        {
            "warc-type": "response",
            "WARC-Target-URI": "http://b.example/",
            "WARC-IP-Address": "192.0.2.1",
            **HTTP_HEADERS,
        },
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nbb\r\n1;x\r\nb\r\n0\r\n\r\n",
    ),
    b"WARC/1.0\r\nWARC-Type: metadata\r\nNote: two\r\n lines\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]
ENCODED_FILES = {
    "plain.warc": b"".join(RECORDS),
    "members.warc.gz": b"".join(map(gzip.compress, RECORDS)),
    "whole.warc.gz": gzip.compress(b"".join(RECORDS)),
    "sized.warc.gz": b"".join(compress_gzip_member(record, 6) for record in RECORDS),
}


def expected_listing(rows: list[tuple], min_bytes: int = 0) -> list[tuple]:
    listing = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        duplicate_ids = [
            other_id
            for other_id, _, text in rows
            if (text or "") == (html or "") and other_id is not None
        ]
        original_id = (
            max(duplicate_ids, default=None) if len(payload) >= min_bytes else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        listing.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
                url,
            )
        )
    return listing


def read_locally(
    path, schema: str = DEFAULT_SCHEMA, filters=(), **options: str
) -> list[dict]:
    reader = WarcReader(
        StructType.fromDDL(schema),
        {"path": str(path), "pushFilters": "true", **options},
    )
    assert list(reader.pushFilters(list(filters))) == []
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize(("min_bytes", "level"), [(0, 1), (5, 0)])
def test_edge_case_pages_round_trip(spark, tmp_path, min_bytes, level):
    rows = [
        *(
            (n, f"http://example.com/{n}", "<p>the same</p>")
            for n in (3, 1, 2, 2, None)
        ),
        *((10, None, None), (11, "", ""), (-5, "http://example.com/é", None)),
        (
            20,
            "http://example.com/trap",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00é\U0001f600\r\n",
        ),
        (21, "http://example.com/long", generate_text("long", 200_000)),
        *[(22, "http://example.com/twice", "a repeated row")] * 2,
        (None, "http://example.com/nameless", "no id"),
    ]
    archive_dir = str(tmp_path / "with space")
    archive_pages(
        pages(spark, rows), archive_dir, min_bytes, gzipLevel=level, maxFileBytes=500
    )
    assert_rows_equal(
        list_archived_pages(spark, archive_dir), expected_listing(rows, min_bytes)
    )


def test_empty_input(spark, tmp_path):
    archive_pages(pages(spark, []), str(tmp_path / "none"))
    assert list_archived_pages(spark, str(tmp_path / "none")).isEmpty()


@pytest.mark.parametrize("name", ENCODED_FILES)
def test_reads_third_party_archives(spark, tmp_path, name):
    (tmp_path / name).write_bytes(ENCODED_FILES[name])
    rows = read_locally(tmp_path, f"{DEFAULT_SCHEMA}, warc_ip_address string")
    assert [row["payload"] for row in rows] == [
        b"software: none\r\n",
        b"a",
        b"bbb",
        b"",
    ]
    assert (
        rows[2]["warc_ip_address"] == "192.0.2.1"
        and ("note", "two lines") in rows[3]["headers"]
    )
    assert len(read_locally(tmp_path, "record_type string")) == 4


def test_members_with_size_header_are_valid_gzip():
    assert (
        gzip.decompress(ENCODED_FILES["sized.warc.gz"]) == ENCODED_FILES["plain.warc"]
    )


def test_filtered_or_pruned_payload_is_not_decompressed(spark, tmp_path):
    # Corrupt the end of this synthetic record so that any attempt to decompress its payload fails.
    member = compress_gzip_member(
        format_record(
            {"WARC-Type": "resource"}, generate_text("large", 20_000).encode()
        ),
        6,
    )
    (tmp_path / "a.warc.gz").write_bytes(
        member[:-2_000] + b"\xff" * 2_000 + ENCODED_FILES["sized.warc.gz"]
    )
    assert (
        len(
            read_locally(
                tmp_path, filters=[spark_source.EqualTo(("record_type",), "response")]
            )
        )
        == 2
    )
    assert len(read_locally(tmp_path, "record_type string")) == 5
    with pytest.raises(CorruptArchiveError, match="a.warc.gz"):
        read_locally(tmp_path)


@pytest.mark.parametrize("name", ["plain.warc", "sized.warc.gz", "members.warc.gz"])
def test_truncated_file_raises_unless_ignoring_corrupt_files(spark, tmp_path, name):
    (tmp_path / name).write_bytes(ENCODED_FILES[name][:-40])
    with pytest.raises(CorruptArchiveError):
        read_locally(tmp_path)
    assert len(read_locally(tmp_path, ignoreCorruptFiles="true")) == 3


def test_files_are_pruned_and_partitioned_by_size(spark, tmp_path):
    for file_index in range(7):
        (tmp_path / f"{file_index}.warc").write_bytes(b"x" * 100)
    options = {"path": str(tmp_path), "pushFilters": "true", "maxPartitionBytes": "250"}
    reader = WarcReader(StructType.fromDDL("file string"), options)
    reader.pushFilters(
        [spark_source.Not(spark_source.StringEndsWith(("file",), "3.warc"))]
    )
    assert [len(partition.value) for partition in reader.partitions()] == [2, 2, 2]


def test_writer_publishes_only_committed_attempt_and_prevents_header_injection(
    spark, tmp_path
):
    writer = WarcWriter({"path": str(tmp_path)})
    batch = pa.record_batch(
        {"target_uri": ["http://example.com/\r\nWARC-Type: forged"], "payload": [b"a"]}
    )
    attempts = [writer.write(iter([batch])) for _ in range(2)]
    assert read_locally(tmp_path) == []
    writer.commit(attempts[1:])
    (row,) = read_locally(tmp_path)
    assert (row["record_type"], row["target_uri"]) == (
        "resource",
        "http://example.com/%0D%0AWARC-Type: forged",
    )


def test_pushed_down_filters_are_removed_from_plan_and_match_spark(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(ENCODED_FILES["plain.warc"])
    schema = "record_type string, target_uri string, content_length long"
    reference_df = spark.createDataFrame(
        pa.Table.from_pylist(read_locally(tmp_path, schema))
    )
    for condition in (
        "record_type IN ('response', 'metadata') AND content_length < 50",
        "target_uri NOT LIKE 'http://a%'",
        "NOT target_uri <=> 'http://b.example/'",
    ):
        records_df = read_warc(spark, str(tmp_path), schema, condition)
        plan = records_df._jdf.queryExecution().optimizedPlan().toString()
        assert re.findall("Filter (.*)", plan) == ["(SPARK_PARTITION_ID() >= 0)"]
        assert rows_of(records_df) == rows_of(reference_df.filter(condition))


def test_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(ENCODED_FILES["plain.warc"])
    records_df = read_warc(spark, str(tmp_path), "record_type string")
    responses_df, metadata_df = (
        records_df.filter(records_df.record_type == kind)
        for kind in ("response", "metadata")
    )
    assert [
        len(rows_of(df))
        for df in (responses_df, records_df, responses_df.union(metadata_df))
    ] == [2, 4, 3]


def test_job_lists_all_pages(spark, sample_dir):
    rows = [
        (page["page_id"], page["url"], page["html"])
        for page in read_sample_rows(sample_dir, "pages")
    ]
    assert_rows_equal(page_archive(spark, sample_dir), expected_listing(rows))
