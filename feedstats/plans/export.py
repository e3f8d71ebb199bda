"""Jobs that export stored documents as bulk requests for a search store, or migrate them to typed tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    concat_ws,
    lit,
    map_entries,
    size,
    to_date,
    transform,
    when,
)

from feedstats.folders import materialize, new_work_dir
from feedstats.functions.clock import parse_utc_timestamp
from feedstats.operators.documents import parse_documents
from feedstats.operators.messages import is_valid
from feedstats.operators.ordered import Slicer, with_preceding_aggregates
from feedstats.operators.requests import (
    validate_requests,
    normalise_params,
    write_order_key,
)
from feedstats.schemas import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_FIELDS,
    REJECTED_REQUEST_SCHEMA,
    STORED_DOCUMENT_SCHEMA,
)
from feedstats.sinks.bulk import BulkFileSink
from feedstats.sinks.table import Table
from feedstats.sources.tables import InputTables

_LOAD_LABEL = "export"
_UNKNOWN_INDEX = "unknown_index"
_VALUE_COLUMNS = (
    "amount",
    "amount_euro",
    "max_amount",
    "max_amount_euro",
    "nb_transaction",
    "found_by",
    "time_text",
)


def store_bulk_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write stored documents and pending requests to bulk files, and return the exported records.

    Each request keeps its index, type, id, body and options. For each document key, the stored document comes first,
    followed by its requests in issue order, so replaying the files in order leaves the latest write. Duplicate
    requests are written once, and incomplete requests go to the ``refused`` table.
    """
    folder = folder or new_work_dir(spark, "store-export")
    inputs = InputTables(spark, data_dir)
    stored_documents = inputs.stored_documents().select(
        *DOCUMENT_KEY_COLUMNS, "document"
    )
    requests = (
        inputs.index_requests()
        .distinct()
        .unionByName(stored_documents, allowMissingColumns=True)
    )
    validated_df = materialize(
        validate_requests(requests).withColumn("position", write_order_key()),
        "requests",
    )
    Table(spark, f"{folder}/refused", REJECTED_REQUEST_SCHEMA).write(
        validated_df.filter(~is_valid()), _LOAD_LABEL
    )

    # The range-partitioned sort lets the writes for a hot key span consecutive files.
    valid_requests = validated_df.filter(is_valid())
    bulk_sink = BulkFileSink(f"{folder}/bulk", typed=True)
    bulk_sink.put(
        normalise_params(valid_requests).orderBy(*DOCUMENT_KEY_COLUMNS, "position"),
        _LOAD_LABEL,
    )

    # Bulk action lines have no request id field, so recover it by joining on document key and write order.
    request_ids = _add_write_order(
        valid_requests.select(*DOCUMENT_KEY_COLUMNS, "position", "request_id")
    )
    option_pairs = transform(
        array_sort(map_entries("options")),
        lambda entry: concat_ws("=", entry.key, entry.value),
    )
    return (
        _add_write_order(materialize(bulk_sink.read(spark), "exported"))
        .join(request_ids, [*DOCUMENT_KEY_COLUMNS, "write_order"], "left")
        .withColumns(
            {"option_count": size("options"), "options": array_join(option_pairs, "&")}
        )
        .select(
            *DOCUMENT_KEY_COLUMNS,
            "write_order",
            "request_id",
            "document",
            "option_count",
            "options",
        )
    )


def _add_write_order(writes: DataFrame) -> DataFrame:
    numbered_writes = with_preceding_aggregates(
        writes,
        Slicer.fit(writes, col("position")),
        by=DOCUMENT_KEY_COLUMNS,
        sums={"earlier": lit(1)},
    )
    return numbered_writes.withColumn("write_order", col("earlier") + 1).drop(
        "earlier", "position"
    )


def store_to_tables(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Migrate a store to one typed table per index, partitioned by day, and return each document's outcome.

    The partition day comes from the document's timestamp, falling back to ``indexed_at``. Invalid documents and those
    from unknown indices go to the ``quarantine`` table with their raw text. A rerun overwrites the previous output.
    """
    folder = folder or new_work_dir(spark, "store-tables")
    is_known_index = col("doc_index").isin(*DOCUMENT_FIELDS)
    parsed_df = parse_documents(
        InputTables(spark, data_dir).stored_documents()
    ).withColumns(
        {
            "document": when(~is_valid(), col("document")),
            "reason": when(is_known_index, col("reason")).otherwise(_UNKNOWN_INDEX),
            "event_time": parse_utc_timestamp("time_text"),
        }
    )
    parsed_df = materialize(
        parsed_df.withColumn("day", to_date(coalesce("event_time", "indexed_at"))),
        "documents",
    )

    quarantine_table = Table(
        spark, f"{folder}/quarantine", f"{STORED_DOCUMENT_SCHEMA}, reason string"
    )
    quarantine_table.write(parsed_df.filter(~is_valid()), _LOAD_LABEL)
    outcome_dfs = [
        quarantine_table.read().withColumn(
            "outcome", when(is_known_index, "invalid").otherwise(_UNKNOWN_INDEX)
        )
    ]
    for index, fields in DOCUMENT_FIELDS.items():
        columns = (
            *DOCUMENT_KEY_COLUMNS,
            "doc_version",
            "indexed_at",
            *(field.column for field in fields),
            "event_time",
            "day",
        )
        index_df = parsed_df.filter(is_valid() & (col("doc_index") == index)).select(
            *columns
        )
        table = Table(spark, f"{folder}/{index}", index_df.schema, partition_by=["day"])
        table.write(index_df.hint("rebalance", "day"), _LOAD_LABEL)
        outcome_dfs.append(table.read().withColumn("outcome", lit("migrated")))
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), outcome_dfs
    )
    return combined_df.select(
        *DOCUMENT_KEY_COLUMNS,
        "indexed_at",
        "outcome",
        *_VALUE_COLUMNS,
        "event_time",
        "day",
    )
