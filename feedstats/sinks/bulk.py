"""Export documents as Elasticsearch bulk API request bodies, for clusters that Spark cannot reach directly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    create_map,
    from_json,
    lit,
    map_concat,
    map_filter,
    monotonically_increasing_id,
    regexp_extract,
    split,
    struct,
    to_json,
    translate,
)

from feedstats.folders import Folder
from feedstats.operators.requests import get_options_column

# The bulk API accepts LF or CRLF. Only source lines end in CRLF, so each action/source pair is read as one record.
_RECORD_SEPARATOR = "\r\n"
# Maps the metadata fields of an action line to the document key columns.
_ACTION_KEY_COLUMNS = {"_index": "doc_index", "_type": "doc_type", "_id": "doc_id"}
_PART_FILE_PATTERN = r"\Apart-([0-9]+)-.*[-.]c([0-9]+)\."


class BulkFileSink:
    """Writes an action line and a source line per document, into one directory per label.

    The action line contains the document key and ``options``, if that column exists. Each file is one request of
    at most ``per_file`` documents, and part files are numbered in row order. Elasticsearch 7 and later have no
    document types; set ``typed`` for older versions.
    """

    def __init__(self, path: str, typed: bool = False, per_file: int = 50_000):
        self._path = path
        self._typed = typed
        self._per_file = per_file

    def put(self, documents: DataFrame, label: str) -> None:
        """Publish a load once fully staged. Any earlier load with this label moves to the hidden ``_attempts``."""
        keys = [key for key in _ACTION_KEY_COLUMNS if self._typed or key != "_type"]
        doc_key = create_map(
            *(part for key in keys for part in (lit(key), _ACTION_KEY_COLUMNS[key]))
        )
        options = map_filter(
            get_options_column(documents),
            lambda key, _: ~key.isin(*_ACTION_KEY_COLUMNS),
        )
        action = to_json(struct(map_concat(doc_key, options).alias("index")))
        # Unescaped line breaks in JSON can only be whitespace, so they are safe to replace.
        records = documents.select(
            concat_ws("\n", action, translate("document", "\r\n", "  "))
        )

        root = Folder(documents.sparkSession, self._path)
        staging_dir, backup_dir = (
            root / f"_attempts/{uuid.uuid4().hex}" for _ in range(2)
        )
        records.write.option("maxRecordsPerFile", self._per_file).text(
            staging_dir.path, lineSep=_RECORD_SEPARATOR
        )
        load_dir = root / f"load={label}"
        if load_dir.exists():
            load_dir.move_to(backup_dir)
        staging_dir.move_to(load_dir)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read each document's key, body and ``options``, with a ``position`` that orders documents within a load."""
        lines = split("value", "\n")
        action = col("action")
        task, file = (
            regexp_extract("_metadata.file_name", _PART_FILE_PATTERN, group).cast(
                "long"
            )
            for group in (1, 2)
        )
        position = struct(
            task.alias("task"),
            file.alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("row"),
        )
        records = spark.read.schema("value string").text(
            self._path, lineSep=_RECORD_SEPARATOR
        )
        return records.select(
            from_json(lines[0], "index map<string, string>")["index"].alias("action"),
            lines[1].alias("document"),
            position.alias("position"),
        ).select(
            *(action[key].alias(column) for key, column in _ACTION_KEY_COLUMNS.items()),
            "document",
            map_filter(action, lambda key, _: ~key.isin(*_ACTION_KEY_COLUMNS)).alias(
                "options"
            ),
            "position",
        )
