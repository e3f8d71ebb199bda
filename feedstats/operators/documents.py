"""Serialise summaries, priced blocks and rates to JSON documents, and parse documents back into columns."""

from collections.abc import Mapping
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    lit,
    max_by,
    sha2,
    struct,
    to_json,
    uuid,
)

from feedstats.functions.arrival import is_from_broker, arrival_struct
from feedstats.functions.clock import duration, epoch_seconds
from feedstats.operators.validation import validate
from feedstats.schemas import (
    BLOCKS_INDEX,
    DOCUMENT_FIELDS,
    DOCUMENT_TYPES,
    RATES_INDEX,
    TRANSACTIONS_INDEX,
)


class Ids(Enum):
    """Strategy for assigning document ids."""

    # One id per message or window. A replayed batch overwrites its documents.
    SOURCE = "source"
    # Like SOURCE, but messages with the same block hash share an id, so only the latest is kept.
    NATURAL = "natural"
    # One id per partition and offset, as in a live job. A redelivery overwrites its document.
    OFFSET = "offset"
    # A new id for every write. A replayed batch creates duplicates in the sink.
    RANDOM = "random"


def document_id(index: str, source_id: Column, strategy: Ids = Ids.SOURCE) -> Column:
    """Build the document id for the given index. Natural block ids require the ``hash_text`` column."""
    if strategy is Ids.RANDOM:
        return uuid()
    default_id = concat(lit(f"{DOCUMENT_TYPES[index]}-"), source_id.cast("string"))
    if strategy is Ids.NATURAL and index == BLOCKS_INDEX:
        return coalesce(concat(lit("block-hash-"), sha2("hash_text", 256)), default_id)
    return default_id


def build_summary_documents(
    summaries: DataFrame, window_seconds: int, strategy: Ids = Ids.SOURCE
) -> DataFrame:
    """Build one document per window summary, timestamped at the window end."""
    window_end = col("window_start") + duration(window_seconds)
    start_seconds = epoch_seconds("window_start")
    doc_id = document_id(TRANSACTIONS_INDEX, start_seconds, strategy)
    return summaries.select(
        *_document_columns(TRANSACTIONS_INDEX, {}, start_seconds, doc_id, window_end)
    )


def build_block_documents(
    priced_blocks: DataFrame, strategy: Ids = Ids.SOURCE
) -> DataFrame:
    """Build one document per priced block, omitting the block hash."""
    return _build_message_documents(
        priced_blocks,
        BLOCKS_INDEX,
        {"foundBy": "found_by", "block_timestamp": "time_text"},
        strategy,
    )


def rate_documents(rates: DataFrame, strategy: Ids = Ids.SOURCE) -> DataFrame:
    """Build one document per rate message."""
    return _build_message_documents(
        rates, RATES_INDEX, {"rate": "number", "timestamp": "time_text"}, strategy
    )


def document_schema(*indices: str) -> str:
    """Return the combined document schema of the given indices as a DDL string."""
    return ", ".join(
        f"`{field.key}` {field.kind}"
        for index in indices
        for field in DOCUMENT_FIELDS[index]
    )


def parse_documents(documents: DataFrame, *indices: str) -> DataFrame:
    """Parse and validate untrusted documents, adding their fields and a ``reason`` if they are invalid.

    Documents outside ``indices``, which defaults to all three known indices, are invalid.
    """
    fields_by_index = {
        index: DOCUMENT_FIELDS[index] for index in indices or DOCUMENT_FIELDS
    }
    return validate(documents, "document", fields_by_index, "doc_index")


def build_document_report(documents: DataFrame) -> DataFrame:
    """Flatten documents written by these jobs into one wide table. Fields missing from an index are null."""
    paths_by_column: dict[str, list[str]] = {}
    for fields in DOCUMENT_FIELDS.values():
        for field in fields:
            paths_by_column.setdefault(field.column, []).append(f"body.`{field.key}`")
    return (
        documents.withColumn(
            "body", from_json("document", document_schema(*DOCUMENT_FIELDS))
        )
        .withColumns(
            {column: coalesce(*paths) for column, paths in paths_by_column.items()}
        )
        .selectExpr(
            "doc_index",
            "source_id",
            "doc_type",
            "doc_id",
            "amount",
            "amount_euro",
            "max_amount",
            "max_amount_euro",
            "int(nb_transaction) AS nb_transaction",
            "found_by",
            "time_text",
        )
    )


def _build_message_documents(
    messages: DataFrame, index: str, column_map: Mapping[str, str], strategy: Ids
) -> DataFrame:
    """Build documents from messages, keeping only the latest message per document id."""
    id_suffix = source_id = col("seq")
    if is_from_broker(messages):
        id_suffix = concat_ws("-", "seq.partition", "seq.offset")
        source_id = col("seq.offset")
    elif strategy is Ids.OFFSET:
        id_suffix = concat_ws("-", "msg_partition", "msg_offset")
        source_id = col("msg_offset")
    doc_id = document_id(index, id_suffix, strategy)
    columns = _document_columns(
        index, column_map, source_id, doc_id, col("arrival_time")
    )
    if strategy is Ids.OFFSET or (strategy is Ids.NATURAL and index == BLOCKS_INDEX):
        return (
            messages.groupBy(doc_id)
            .agg(max_by(struct(*columns), arrival_struct()).alias("last"))
            .select("last.*")
        )
    return messages.select(*columns)


def _document_columns(
    index: str,
    column_map: Mapping[str, str],
    source_id: Column,
    doc_id: Column,
    indexed_at: Column,
) -> list[Column]:
    body = struct(
        *(
            col(column_map.get(field.key, field.key)).alias(field.key)
            for field in DOCUMENT_FIELDS[index]
        )
    )
    return [
        lit(index).alias("doc_index"),
        source_id.alias("source_id"),
        lit(DOCUMENT_TYPES[index]).alias("doc_type"),
        doc_id.alias("doc_id"),
        to_json(body, {"ignoreNullFields": "false"}).alias("document"),
        indexed_at.alias("indexed_at"),
    ]
