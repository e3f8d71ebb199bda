"""Document store maintenance: bulk loads, compaction, repair, retention and reporting.

The input is a store export. Jobs that modify documents work on a copy in their own folder.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    to_date,
    try_divide,
    when,
    xxhash64,
)

from feedstats.folders import materialize, new_work_dir
from feedstats.functions.clock import FIVE_MINUTES, HOUR, floor_time
from feedstats.functions.json_text import replace_json_number
from feedstats.operators.documents import parse_documents
from feedstats.operators.gaps import find_long_gaps
from feedstats.operators.groups import with_group_totals
from feedstats.operators.messages import is_valid
from feedstats.operators.ordered import Slicer
from feedstats.operators.pricing import convert_to_euro, with_latest_rate
from feedstats.operators.requests import (
    apply_requests,
    validate_requests,
    compute_request_outcomes,
    deduplicate_requests,
)
from feedstats.schemas import (
    DOCUMENT_KEY_COLUMNS,
    BLOCK,
    BLOCKS_INDEX,
    RATE,
    RATES_INDEX,
    REJECTED_REQUEST_SCHEMA,
    TRANSACTIONS_INDEX,
)
from feedstats.session import cached
from feedstats.sinks.store import DocumentStore
from feedstats.sinks.table import Table, job_label
from feedstats.sources.tables import InputTables

_OUTCOME_SCHEMA = "request_id bigint, outcome string, doc_version bigint"
_REMOVAL_SCHEMA = "doc_index string, doc_type string, doc_id string, kept_id string"
_REPAIR_SCHEMA = "doc_type string, doc_id string, block_reward double, rate double, block_reward_euro double, doc_version bigint"
_HOURLY_RATE_SCHEMA = (
    "hour_start timestamp_ntz, documents bigint, min_rate double, max_rate double, rate_sum double, "
    "last struct<indexed_at: timestamp_ntz, amount: double>"
)


def bulk_load(store: DocumentStore, requests: DataFrame, folder: str) -> DataFrame:
    """Apply the requests not processed by an earlier load, and return the outcomes of all requests so far.

    Rejected requests are quarantined in ``folder``. The outcomes are written last and determine the load's label,
    so an interrupted load is retried under the same label, and reloading the same requests is a no-op.
    """
    spark = requests.sparkSession
    outcomes_table = Table(spark, f"{folder}/outcomes", _OUTCOME_SCHEMA)
    label = outcomes_table.next_label(job_label("bulk", folder))
    with cached(
        validate_requests(deduplicate_requests(requests, outcomes_table.read()))
    ) as validated:
        if not validated.isEmpty():
            accepted = validated.filter(is_valid())
            rejected = validated.filter(~is_valid())
            stored = store.read(
                before=label, matching=accepted.select(*DOCUMENT_KEY_COLUMNS).distinct()
            )
            Table(spark, f"{folder}/refused", REJECTED_REQUEST_SCHEMA).write(
                rejected, label
            )
            store.put(
                apply_requests(
                    accepted, stored.withColumn("request_id", lit(None).cast("bigint"))
                ),
                label,
            )
            rejected_outcomes = rejected.select(
                "request_id", col("reason").alias("outcome")
            )
            outcomes_table.write(
                compute_request_outcomes(accepted, stored).unionByName(
                    rejected_outcomes, allowMissingColumns=True
                ),
                label,
            )
    return outcomes_table.read()


def store_bulk_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the backlog of index requests into a copy of the store, and report each request's outcome."""
    folder = folder or new_work_dir(spark, "bulk-load")
    inputs = InputTables(spark, data_dir)
    return bulk_load(
        _create_seeded_store(spark, inputs, folder), inputs.index_requests(), folder
    )


def store_dedup_replays(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate block and rate documents that replays stored under new ids, writing the result to a new store.

    Documents are duplicates if their parsed values match, ignoring a block's euro value. The earliest is kept.
    Returns the remaining documents, each with its count of ``removed`` duplicates, and records the keys of the
    removed documents in the ``removed`` table.
    """
    folder = folder or new_work_dir(spark, "dedup-replays")
    stored = InputTables(spark, data_dir).stored_documents()
    value_cols = ["amount", "found_by", "time_text"]
    parsed = parse_documents(stored, BLOCKS_INDEX, RATES_INDEX).filter(is_valid())
    grouped = with_group_totals(
        materialize(
            parsed.select(*DOCUMENT_KEY_COLUMNS, "indexed_at", *value_cols), "values"
        ),
        keys=["doc_index", "doc_type", *value_cols],
        spread_by=["doc_id"],
        totals={"original": (F.min, struct("indexed_at", "doc_id"))},
    )
    removals_table = Table(spark, f"{folder}/removed", _REMOVAL_SCHEMA)
    removals_table.write(
        grouped.withColumn("kept_id", col("original.doc_id")).filter(
            "doc_id <> kept_id"
        ),
        "compaction",
    )
    store = DocumentStore(spark, f"{folder}/store")
    store.put(
        stored.join(removals_table.read(), list(DOCUMENT_KEY_COLUMNS), "left_anti"),
        "compaction",
        replace=True,
    )
    removed_counts = (
        removals_table.read()
        .groupBy("doc_index", "doc_type", col("kept_id").alias("doc_id"))
        .count()
    )
    return (
        store.read()
        .join(removed_counts, list(DOCUMENT_KEY_COLUMNS), "left")
        .selectExpr(
            *DOCUMENT_KEY_COLUMNS, "indexed_at", "coalesce(count, 0) AS removed"
        )
    )


def store_merge_worker_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the partial summaries that parallel workers stored for each five-minute slot.

    Most workers received no rate, so each slot is priced at the latest rate implied by any of its summaries.
    """
    summaries = _parse_valid_documents(
        InputTables(spark, data_dir).stored_documents(), TRANSACTIONS_INDEX
    )
    coin_amount = col("amount")
    euro_amount = col("amount_euro")
    implied_rate = when(
        (coin_amount != 0) & (euro_amount != 0),
        struct("indexed_at", try_divide(euro_amount, coin_amount).alias("rate")),
    )
    return (
        summaries.groupBy(floor_time("indexed_at", FIVE_MINUTES).alias("slot_start"))
        .agg(
            count("*").alias("summaries"),
            F.sum("nb_transaction").alias("nb_transaction"),
            F.sum("amount").alias("total_amount"),
            F.max("max_amount").alias("max_amount"),
            coalesce(F.max(implied_rate)["rate"], lit(0.0)).alias("rate"),
        )
        .withColumns(
            {
                "total_amount_euro": convert_to_euro("total_amount"),
                "max_amount_euro": convert_to_euro("max_amount"),
            }
        )
    )


def reprice_blocks(store: DocumentStore, repairs_table: Table) -> None:
    """Reprice blocks valued at zero euro using the latest positive rate stored at or before each block.

    Only the euro value and the version change. Repairs are logged first, then applied under a label derived from
    the store's history, so an interrupted run can be retried and rerunning a completed one is a no-op.
    """
    label = store.table.next_label("reprice")
    stored = store.read(BLOCKS_INDEX, RATES_INDEX)
    # Stored documents have no arrival order, but the as-of join only needs a feed, a time and a tie-breaker.
    message_cols = {
        "feed": when(col("doc_index") == RATES_INDEX, RATE).otherwise(BLOCK),
        "arrival_time": col("indexed_at"),
        "seq": xxhash64("doc_type", "doc_id"),
    }
    messages = stored.withColumns(message_cols)
    rates = (
        _parse_valid_documents(stored, RATES_INDEX)
        .filter(col("amount") > 0)
        .groupBy(col("indexed_at").alias("arrival_time"))
        .agg(F.max("amount").alias("number"), lit(0).cast("bigint").alias("seq"))
    )
    unpriced = _parse_valid_documents(messages, BLOCKS_INDEX).filter(
        "amount_euro = 0 AND amount <> 0"
    )
    priced = with_latest_rate(unpriced, rates, Slicer.by_arrival(messages)).filter(
        col("rate_seq").isNotNull()
    )
    euro_amount = convert_to_euro("amount")
    repaired = priced.withColumns(
        {
            "block_reward": col("amount"),
            "block_reward_euro": euro_amount,
            "doc_version": col("doc_version") + 1,
            "document": replace_json_number(
                "document", "block_reward_euro", euro_amount
            ),
        }
    )
    with cached(repaired):
        if not repaired.isEmpty():
            repairs_table.write(repaired, label)
            store.put(repaired, label)


def store_reprice_blocks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Reprice blocks that were valued at zero because a restart lost the rate. Works on a copy of the store."""
    folder = folder or new_work_dir(spark, "reprice")
    repairs_table = Table(spark, f"{folder}/repairs", _REPAIR_SCHEMA)
    reprice_blocks(
        _create_seeded_store(spark, InputTables(spark, data_dir), folder), repairs_table
    )
    return repairs_table.read()


def store_dashboard_daily(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute daily volume, block rewards and mean rate from the three indices. Invalid documents are quarantined."""
    folder = folder or new_work_dir(spark, "dashboard")
    parsed = parse_documents(InputTables(spark, data_dir).stored_documents())
    # Write the valid and invalid partitions in one pass, so the aggregation reads only typed columns.
    parsed = parsed.withColumns(
        {"valid": is_valid(), "document": when(~is_valid(), col("document"))}
    )
    documents_table = Table(
        spark, f"{folder}/documents", parsed.schema, partition_by=["valid"]
    )
    documents_table.write(parsed, "export")

    def value_for_index(index: str, column: str) -> Column:
        return when(col("doc_index") == index, col(column))

    def sum_for_index(index: str, column: str) -> Column:
        return coalesce(F.sum(value_for_index(index, column)), lit(0))

    return (
        documents_table.read()
        .filter("valid")
        .groupBy(to_date("indexed_at").alias("day"))
        .agg(
            sum_for_index(TRANSACTIONS_INDEX, "nb_transaction").alias("nb_transaction"),
            sum_for_index(TRANSACTIONS_INDEX, "amount").alias("total_amount"),
            sum_for_index(TRANSACTIONS_INDEX, "amount_euro").alias("total_amount_euro"),
            F.max("max_amount").alias("max_amount"),
            count(value_for_index(BLOCKS_INDEX, "doc_id")).alias("blocks"),
            count_distinct("found_by").alias("miners"),
            sum_for_index(BLOCKS_INDEX, "amount_euro").alias("reward_euro"),
            avg(value_for_index(RATES_INDEX, "amount")).alias("mean_rate"),
        )
    )


def store_coverage_gaps(
    spark: SparkSession, data_dir: str, longer_than: int = HOUR
) -> DataFrame:
    """Find periods in which an index received no valid document. These show as dashboard gaps and need a backfill."""
    documents = parse_documents(InputTables(spark, data_dir).stored_documents()).filter(
        is_valid()
    )
    return find_long_gaps(documents, ["doc_index"], "indexed_at", longer_than)


def expire_rates(store: DocumentStore, hourly_table: Table, keep_days: int) -> None:
    """Replace valid rate documents from before the last ``keep_days`` full days with hourly aggregates.

    The aggregates are written before anything is deleted, under a label derived from the store's history. A run
    interrupted between the two steps is retried under that label, so nothing is lost or double-counted.
    """
    label = store.table.next_label("retention")
    stored = store.read()
    latest_date = stored.agg(to_date(F.max("indexed_at"))).first()[0]
    if latest_date is None:
        return
    cutoff = lit(latest_date - timedelta(days=keep_days)).cast("timestamp_ntz")
    is_expired_rate = (col("doc_index") == RATES_INDEX) & (col("indexed_at") < cutoff)
    expired_rates = parse_documents(stored.filter(is_expired_rate), RATES_INDEX)
    aggregates = (
        expired_rates.filter(is_valid())
        .groupBy(floor_time("indexed_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("documents"),
            F.min("amount").alias("min_rate"),
            F.max("amount").alias("max_rate"),
            F.sum("amount").alias("rate_sum"),
            F.max(struct("indexed_at", "amount")).alias("last"),
        )
    )
    with cached(aggregates):
        if not aggregates.isEmpty():
            hourly_table.write(aggregates, label)
            invalid_rates = expired_rates.filter(~is_valid()).select(*stored.columns)
            store.put(
                stored.filter(~is_expired_rate).unionByName(invalid_rates),
                label,
                replace=True,
            )


def store_rate_retention(
    spark: SparkSession, data_dir: str, folder: str | None = None, keep_days: int = 30
) -> DataFrame:
    """Downsample expired rate documents in a copy of the store, and return the hourly aggregates that replace them."""
    folder = folder or new_work_dir(spark, "retention")
    hourly_table = Table(spark, f"{folder}/hourly_rates", _HOURLY_RATE_SCHEMA)
    expire_rates(
        _create_seeded_store(spark, InputTables(spark, data_dir), folder),
        hourly_table,
        keep_days,
    )
    # Re-aggregate, because late-arriving documents can add a second aggregate for the same hour in a later run.
    return (
        hourly_table.read()
        .groupBy("hour_start")
        .agg(
            F.sum("documents").alias("documents"),
            F.min("min_rate").alias("min_rate"),
            F.max("max_rate").alias("max_rate"),
            (F.sum("rate_sum") / F.sum("documents")).alias("mean_rate"),
            F.max("last")["amount"].alias("last_rate"),
        )
    )


def _create_seeded_store(
    spark: SparkSession, inputs: InputTables, folder: str
) -> DocumentStore:
    return DocumentStore(spark, f"{folder}/store").seed(inputs.stored_documents())


def _parse_valid_documents(stored: DataFrame, index: str) -> DataFrame:
    return parse_documents(stored.filter(col("doc_index") == index), index).filter(
        is_valid()
    )
