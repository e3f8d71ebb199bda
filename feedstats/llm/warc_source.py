"""Spark data source for WARC files on any file system supported by PyArrow.

Each row is one record. ``HEADER_COLUMNS`` maps column names to the common headers. Other columns in a user-supplied
schema map to headers by replacing underscores with hyphens, so ``warc_ip_address`` is ``WARC-IP-Address``. The special
columns are ``headers`` (a map of all headers), ``file``, and ``http_headers`` and ``payload`` (from the content block).

Pushed filters on header columns are evaluated before a block is read, and filters on ``file`` before a file is
opened. Blocks are never decoded if the schema contains neither block column.
"""

import io
import operator
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from gzip import BadGzipFile
from itertools import chain
from os.path import abspath
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import datasource as spark_source
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from feedstats.llm.warc_records import (
    CorruptArchiveError,
    WarcRecord,
    format_record,
    compress_gzip_member,
    read_records,
    split_http,
)

HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
DEFAULT_SCHEMA = ", ".join(f"{column} string" for column in HEADER_COLUMNS) + (
    ", content_length long, headers map<string, string>, file string, http_headers string, payload binary"
)

_BLOCK_COLUMNS = {"http_headers", "payload"}
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
# Estimated row size, excluding the payload.
_ROW_BYTES = 1024

_COMPARISONS = {
    spark_source.EqualTo: operator.eq,
    spark_source.GreaterThan: operator.gt,
    spark_source.GreaterThanOrEqual: operator.ge,
    spark_source.LessThan: operator.lt,
    spark_source.LessThanOrEqual: operator.le,
    spark_source.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    spark_source.StringStartsWith: str.startswith,
    spark_source.StringEndsWith: str.endswith,
    spark_source.StringContains: operator.contains,
}


class WarcDataSource(spark_source.DataSource):
    """Data source for ``format("warc")``.

    Read options: ``maxPartitionBytes``, ``minPartitions`` and ``ignoreCorruptFiles`` (keep the records preceding
    the corruption instead of failing). Write options: ``gzipLevel`` (0 for no compression) and ``maxFileBytes``.

    Filter pushdown is opt-in through ``pushFilters``, because Spark 4.1 retains the pushed filters from a DataFrame's
    latest query and applies them to its other queries too. ``read_warc`` enables the option and works around this.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return DEFAULT_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever appended to")
        return WarcWriter(self.options)


class WarcReader(spark_source.DataSourceReader):
    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self._schema = schema
        self._path = options["path"]
        self._max_bytes = int(options.get("maxPartitionBytes", 128 << 20))
        self._min_partitions = int(options.get("minPartitions", 1))
        self._ignore_corrupt = (
            options.get("ignoreCorruptFiles", "false").lower() == "true"
        )
        self._takes_conditions = options.get("pushFilters", "false").lower() == "true"
        self._headers = {
            field.name: (
                _column_to_header_name(field.name).lower(),
                isinstance(field.dataType, LongType),
            )
            for field in schema
            if field.name not in {"headers", "file", *_BLOCK_COLUMNS}
        }
        self._conditions: dict[str, list[spark_source.Filter]] = {}

    def pushFilters(
        self, filters: list[spark_source.Filter]
    ) -> Iterable[spark_source.Filter]:
        """Push down filters on header columns and ``file``, and return the rest for Spark to evaluate."""
        residual_filters = []
        for predicate in filters:
            column = ".".join(getattr(predicate, "child", predicate).attribute)
            can_push_down = self._takes_conditions and (
                column in self._headers or column == "file"
            )
            (
                self._conditions.setdefault(column, [])
                if can_push_down
                else residual_filters
            ).append(predicate)
        return residual_filters

    def partitions(self) -> list[spark_source.InputPartition]:
        """Bin-pack whole files, largest first, into similarly sized partitions. Gzip files are not splittable."""
        files = [
            file
            for file in _list_archives(self._path)
            if self._passes("file", file.path)
        ]
        target_bytes = min(
            self._max_bytes, sum(file.size for file in files) / self._min_partitions
        )
        file_groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if group_bytes and group_bytes + file.size > target_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [spark_source.InputPartition(group) for group in file_groups]

    def read(self, partition: spark_source.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, path: str) -> Iterator[dict]:
        fs, _ = _resolve_file_system(self._path)
        needs_block = not _BLOCK_COLUMNS.isdisjoint(self._schema.names)
        with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as file:
            try:
                for record in read_records(file):
                    row = {
                        column: _get_header_value(record, *header)
                        for column, header in self._headers.items()
                    }
                    row |= {"headers": record.headers, "file": path}
                    if all(
                        self._passes(column, row[column]) for column in self._conditions
                    ):
                        yield row | _decode_block(record) if needs_block else row
            except (CorruptArchiveError, EOFError, zlib.error, BadGzipFile) as error:
                if not self._ignore_corrupt:
                    raise CorruptArchiveError(f"{path}: {error}") from error

    def _passes(self, column: str, value: str | int | None) -> bool:
        return all(
            _evaluate_filter(predicate, value)
            for predicate in self._conditions.get(column, ())
        )


@dataclass
class _WarcCommitMessage(spark_source.WriterCommitMessage):
    names: list[str]


class WarcWriter(spark_source.DataSourceArrowWriter):
    """Writes hidden staging files for each task attempt, and publishes those of successful attempts on commit.

    Null columns are omitted from the headers, and a null payload is written as empty. Missing record types, IDs and
    dates get default values.
    """

    def __init__(self, options: Mapping[str, str]):
        self._path = options["path"]
        self._level = int(options.get("gzipLevel", 1))
        self._max_bytes = int(options.get("maxFileBytes", 128 << 20))

    def write(self, batches: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        fs, output_dir = _resolve_file_system(self._path)
        fs.create_dir(output_dir)
        now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        records = (
            _serialize_row(row, now) for batch in batches for row in batch.to_pylist()
        )
        if self._level:
            records = (compress_gzip_member(record, self._level) for record in records)
        file_names = []
        for first_record in records:
            file_names.append(
                f"part-{uuid.uuid4().hex}.warc" + (".gz" if self._level else "")
            )
            with fs.open_output_stream(
                f"{output_dir}/_{file_names[-1]}", None, _BUFFER_BYTES
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._max_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        fs, output_dir = _resolve_file_system(self._path)
        fs.create_dir(output_dir)
        for name in chain.from_iterable(message.names for message in messages):
            fs.move(f"{output_dir}/_{name}", f"{output_dir}/{name}")


def _serialize_row(row: dict, now: str) -> bytes:
    http_headers = row.pop("http_headers", None)
    block = row.pop("payload", None) or b""
    if http_headers is not None:
        block = http_headers.encode() + b"\r\n\r\n" + block
    defaults = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": now,
    }
    map_headers = row.pop("headers", None) or ()
    column_headers = (
        (_column_to_header_name(column), value)
        for column, value in row.items()
        if column != "file"
    )
    headers = {
        k.lower(): (k, v)
        for k, v in chain(defaults.items(), map_headers, column_headers)
        if v is not None
    }
    headers.pop("content-length", None)
    return format_record(dict(headers.values()), block)


def _column_to_header_name(column: str) -> str:
    return HEADER_COLUMNS.get(column) or column.replace("_", "-").title()


def _get_header_value(
    record: WarcRecord, header: str, is_numeric: bool
) -> str | int | None:
    value = record.headers.get(header)
    if value is None or not is_numeric:
        return value
    return int(value) if value.removeprefix("-").isdecimal() else None


def _decode_block(record: WarcRecord) -> dict:
    block = record.read_block()
    is_http = block and record.headers.get("content-type", "").lower().startswith(
        "application/http"
    )
    http_headers, payload = split_http(block) if is_http else (None, block)
    return {"http_headers": http_headers, "payload": payload}


def _evaluate_filter(
    predicate: spark_source.Filter, value: str | int | None
) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where a comparison with null returns ``None``."""
    match predicate:
        case spark_source.Not():
            child_result = _evaluate_filter(predicate.child, value)
            return None if child_result is None else not child_result
        case spark_source.IsNull():
            return value is None
        case spark_source.IsNotNull():
            return value is not None
        case spark_source.EqualNullSafe():
            return value == predicate.value
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    # Translate Hadoop's s3a scheme to the s3 scheme that PyArrow expects.
    return FileSystem.from_uri(
        re.sub("^s3a:", "s3:", path) if urlsplit(path).scheme else abspath(path)
    )


def _list_archives(path: str) -> list[FileInfo]:
    """Return the file at ``path``, or list its archives recursively, skipping names that start with "." or "_"."""
    fs, root = _resolve_file_system(path)
    if (root_info := fs.get_file_info(root)).type == FileType.File:
        return [root_info]
    return [
        file
        for file in fs.get_file_info(FileSelector(root, recursive=True))
        if file.is_file
        and file.base_name.endswith((".warc", ".warc.gz"))
        and not any(
            name.startswith((".", "_"))
            for name in file.path.removeprefix(root).split("/")
        )
    ]
