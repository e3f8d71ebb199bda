"""Validate index requests, parse their options and compute the resulting document store upserts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    map_zip_with,
    regexp_replace,
    sha2,
    struct,
    when,
)

from feedstats.functions.clock import epoch_micros
from feedstats.functions.json_text import json_type, with_json_object, with_json_variant
from feedstats.operators.ordered import Slicer, with_preceding_aggregates
from feedstats.schemas import DOCUMENT_KEY_COLUMNS
from feedstats.session import literal_map

BAD_ADDRESS = "bad_address"
BAD_DOCUMENT = "bad_document"

# Captures the text up to the next number outside a string literal, then the number itself.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][-+.eE0-9]*+)'


def deduplicate_requests(requests: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Return the distinct requests whose ``request_id`` is not in ``seen_ids``, which must have no duplicates.

    Avoids an anti join, which Spark would push below the deduplication, shuffling all copies of an id to one task.
    """
    seen_flags = seen_ids.select("request_id", lit(True).alias("_seen"))
    return (
        requests.distinct()
        .join(seen_flags, "request_id", "left")
        .filter(col("_seen").isNull())
        .drop("_seen")
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add a ``reason``, which is null if the key is complete and the document is a single strict JSON object."""
    has_complete_key = " AND ".join(
        f"{key_col} <> ''" for key_col in DOCUMENT_KEY_COLUMNS
    )
    return with_json_object(requests, "document", "_members").selectExpr(
        *requests.columns,
        f"""CASE WHEN ({has_complete_key}) IS NOT TRUE THEN '{BAD_ADDRESS}'
                 WHEN _members IS NULL THEN '{BAD_DOCUMENT}' END AS reason""",
    )


def normalise_params(
    requests: DataFrame, default_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse ``params`` into the string-to-string map ``options``, and add a ``defaulted`` flag.

    Anything other than a single strict JSON object falls back to ``default_options``, or an empty map. JSON nulls
    stay null, numbers keep their original formatting, and nested values become JSON strings.
    """
    quoted = requests.withColumn(
        "_quoted", regexp_replace("params", _NEXT_NUMBER, '$1"$2"')
    )
    parsed = with_json_variant(
        with_json_object(quoted, "params", "_members"), "_quoted", "_spelled"
    )
    options = map_zip_with(
        "_members",
        expr("try_cast(_spelled AS MAP<STRING, STRING>)"),
        lambda _, value, raw_text: when(
            json_type(value) == "number", raw_text
        ).otherwise(value.cast("string")),
    )
    return parsed.select(
        *requests.columns,
        coalesce(options, literal_map(default_options or {})).alias("options"),
        col("_members").isNull().alias("defaulted"),
    )


def get_options_column(documents: DataFrame) -> Column:
    """Return the ``options`` column added by ``normalise_params``, or an empty map if it is missing or null."""
    return (
        coalesce("options", literal_map({}))
        if "options" in documents.columns
        else literal_map({})
    )


def write_order_key() -> Column:
    """Return a sort key for a document's writes: the stored version (null ``request_id``) first, then requests."""
    return struct(
        col("request_id").isNotNull().cast("int").alias("requested"),
        coalesce(epoch_micros("requested_at"), lit(0)).alias("micros"),
        coalesce("request_id", lit(0)).alias("request_id"),
    )


def apply_requests(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the row to upsert for each document key in ``requests``, which must be valid and deduplicated.

    The latest request by ``requested_at`` and ``request_id`` supplies the document, even if it was applied in an
    earlier batch. Every request increments the version. ``stored`` only needs a ``document`` value for rows
    whose document is not overwritten.
    """
    updates = requests.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        count("*").alias("writes"),
        F.max(struct("requested_at", "request_id", "document")).alias("new"),
    )
    stored_write = struct(
        col("indexed_at").alias("requested_at"), "request_id", "document"
    )
    current = stored.select(
        *DOCUMENT_KEY_COLUMNS,
        "doc_version",
        when(col("request_id").isNotNull(), stored_write).alias("held"),
    )
    return (
        updates.join(current, list(DOCUMENT_KEY_COLUMNS), "left")
        .withColumn("winner", greatest("new", "held"))
        .selectExpr(
            *DOCUMENT_KEY_COLUMNS,
            "coalesce(doc_version, 0) + writes AS doc_version",
            "winner.requested_at AS indexed_at",
            "winner.document",
            "winner.request_id",
        )
    )


def compute_request_outcomes(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``outcome`` and resulting ``doc_version`` of each valid, deduplicated request.

    The outcome is created, updated or unchanged. Documents are compared by digest to reduce shuffle size.
    Each stored document is unioned in as the first row for its key, which avoids a skewed join on hot keys.
    """
    digest = sha2("document", 256).alias("digest")
    sort_key = struct(
        col("request_id").isNotNull().cast("int").alias("requested"),
        "micros",
        "request_id",
    )
    writes = requests.select(
        *DOCUMENT_KEY_COLUMNS,
        "request_id",
        epoch_micros("requested_at").alias("micros"),
        lit(1).alias("versions"),
        digest,
    )
    initial_state = stored.select(
        *DOCUMENT_KEY_COLUMNS, col("doc_version").alias("versions"), digest
    )
    history = with_preceding_aggregates(
        writes.unionByName(initial_state, allowMissingColumns=True),
        Slicer.fit(writes, sort_key),
        by=DOCUMENT_KEY_COLUMNS,
        sums={"version_before": col("versions")},
        maxima={"before": struct(sort_key.alias("place"), "digest")},
    )
    return history.filter(col("request_id").isNotNull()).selectExpr(
        "request_id",
        "IF(before IS NULL, 'created', IF(before.digest = digest, 'unchanged', 'updated')) AS outcome",
        "version_before + 1 AS doc_version",
    )
