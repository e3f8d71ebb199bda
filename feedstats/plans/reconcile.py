"""Jobs that reconcile a document store against the retained feeds and repair discrepancies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    from_json,
    greatest,
    lit,
    struct,
    when,
    zip_with,
)

from feedstats.folders import materialize
from feedstats.operators.documents import document_schema, parse_documents
from feedstats.operators.groups import salted_join
from feedstats.operators.messages import is_valid
from feedstats.plans.indexing import build_documents_from_inputs
from feedstats.schemas import DOCUMENT_KEY_COLUMNS, DOCUMENT_FIELDS, NUMBER
from feedstats.settings import JobSettings
from feedstats.sinks.table import job_label
from feedstats.sources.tables import InputTables

# Relative tolerance for floating-point differences caused by summation order.
_TOLERANCE = 1e-9
_SOURCE_KEYS = ["doc_index", "source_id"]


def reconcile_store(
    spark: SparkSession, data_dir: str, settings: JobSettings
) -> DataFrame:
    """Compare the store with the documents built from the feeds, and upsert those that are missing or stale.

    A restart without checkpoints leaves windows partially counted and blocks unpriced. A backfill would fix that
    by rewriting everything; this writes only the discrepancies. Returns the upserted documents, each with its
    ``fault``: ``missing`` or ``stale``. Documents that predate the retained feeds are left unchanged.
    """
    if not (settings.store or settings.folder):
        raise ValueError("name the store to reconcile")
    store = settings.document_store(spark)
    stored = store.read(*DOCUMENT_FIELDS).select(
        *DOCUMENT_KEY_COLUMNS, "doc_version", col("document").alias("held")
    )
    fault = (
        when(col("held").isNull(), "missing")
        .when(col("held") == col("document"), None)
        .when(_documents_differ("held", "document"), "stale")
    )
    discrepancies = (
        build_documents_from_inputs(settings.inputs(spark, data_dir), settings)
        .join(stored, list(DOCUMENT_KEY_COLUMNS), "left")
        .withColumns(
            {"fault": fault, "doc_version": coalesce("doc_version", lit(0)) + 1}
        )
        .filter(col("fault").isNotNull())
        .drop("held")
    )
    upserts = materialize(discrepancies, "faults")
    if not upserts.isEmpty():
        store.put(upserts, store.table.next_label("reconcile"))
    return upserts.select("doc_index", "source_id", "doc_id", "fault", "doc_version")


def store_mend_by_source(
    spark: SparkSession, data_dir: str, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Rebuild a store that uses random ids so that it has one correct document per message and window.

    Stored documents are joined to the feeds on index and source id. The earliest correct document per source is
    ``kept`` with its id, and a new one is ``written`` for any source without one. The rest are dropped: as ``stray``
    if the feeds have no such source, ``damaged`` if invalid or of the wrong type, ``stale`` if a value differs, or
    otherwise as ``duplicate``. Returns this ``outcome`` for every existing and new document.
    """
    settings = settings.in_folder(spark, "mend")
    expected = materialize(
        build_documents_from_inputs(settings.inputs(spark, data_dir), settings),
        "wanted",
    )
    fault = (
        when(col("wanted").isNull(), "stray")
        .when(~is_valid() | (col("doc_type") != col("wanted.doc_type")), "damaged")
        .when(_documents_differ("document", "wanted.document"), "stale")
    )
    stored = materialize(
        parse_documents(InputTables(spark, data_dir).sourced_documents()), "held"
    )
    expected_by_source = expected.select(
        *_SOURCE_KEYS, struct("doc_type", "document").alias("wanted")
    )
    compared = salted_join(
        stored, expected_by_source, _SOURCE_KEYS, DOCUMENT_KEY_COLUMNS, "left"
    ).select(*expected.columns, fault.alias("fault"))
    compared = materialize(compared, "compared")

    first_indexed = F.min(struct("indexed_at", "doc_id")).alias("first")
    earliest_matches = (
        compared.filter("fault IS NULL").groupBy(*_SOURCE_KEYS).agg(first_indexed)
    )
    outcome = coalesce(
        "fault",
        when(col("doc_id") == col("first.doc_id"), "kept").otherwise("duplicate"),
    )
    existing = salted_join(
        compared, earliest_matches, _SOURCE_KEYS, DOCUMENT_KEY_COLUMNS, "left"
    ).select(*expected.columns, outcome.alias("outcome"))
    missing = expected.join(earliest_matches, _SOURCE_KEYS, "left_anti").withColumn(
        "outcome", lit("written")
    )
    classified = materialize(existing.unionByName(missing), "judged")
    to_write = classified.filter(col("outcome").isin("kept", "written"))
    settings.document_store(spark).put(to_write, job_label("mend", settings.folder))
    return classified.select(*DOCUMENT_KEY_COLUMNS, "source_id", "outcome")


def _documents_differ(left_col: str, right_col: str) -> Column:
    """Return whether two JSON documents differ. Text and counts must match exactly, other numbers within tolerance."""
    fields = [
        field for index_fields in DOCUMENT_FIELDS.values() for field in index_fields
    ]

    def any_field_differs(left: Column, right: Column) -> Column:
        field_matches = []
        for field in fields:
            a, b = left[field.key], right[field.key]
            is_equal = a.eqNullSafe(b)
            if field.kind == NUMBER:
                is_equal = coalesce(
                    F.abs(a - b) <= _TOLERANCE * greatest(F.abs(a), F.abs(b)), is_equal
                )
            field_matches.append(is_equal)
        return array_contains(array(*field_matches), False)

    # Pass the documents as lambda arguments so that each is parsed once rather than once per field.
    parsed = (
        array(from_json(json_col, document_schema(*DOCUMENT_FIELDS)))
        for json_col in (left_col, right_col)
    )
    return zip_with(*parsed, any_field_differs)[0]
