"""Audits of broker logs and consumer offsets. These jobs do not parse payloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lit,
    octet_length,
    struct,
)

from feedstats.folders import materialize
from feedstats.functions.clock import FIVE_MINUTES, epoch_micros, floor_time
from feedstats.operators.groups import lookup_join
from feedstats.operators.offsets import (
    PARTITION_KEYS,
    offset_mask,
    offset_word,
    get_committed_offsets,
)
from feedstats.operators.ordered import Slicer, with_preceding_aggregates
from feedstats.sources.tables import InputTables

_WORDS_PER_SEGMENT = 1 << 14


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered and missing offsets per feed partition to verify at-least-once delivery.

    Gaps are detected within 64-bit bitmap words, then between the words of a segment and then between segments,
    so no task sorts a whole partition.
    """
    offset_bitmaps = (
        InputTables(spark, data_dir)
        .raw()
        .groupBy(*PARTITION_KEYS, offset_word())
        .agg(
            offset_mask(),
            count("*").alias("deliveries"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
    trimmed_bits_sql = "trim(BOTH '0' FROM bin(mask))"
    offset_ranges = offset_bitmaps.selectExpr(
        "*",
        f"word DIV {_WORDS_PER_SEGMENT} AS segment",
        "bit_count(mask) AS offsets",
        f"regexp_count({trimmed_bits_sql}, '0+') AS gaps",
        f"length(array_max(split({trimmed_bits_sql}, '1+'))) AS longest_gap",
    )
    return _merge_offset_ranges(
        _merge_offset_ranges(offset_ranges, [*PARTITION_KEYS, "segment"]),
        PARTITION_KEYS,
    ).selectExpr(
        *PARTITION_KEYS,
        "deliveries",
        "offsets",
        "deliveries - offsets AS redelivered",
        "first_offset",
        "last_offset",
        "gaps",
        "last_offset - first_offset + 1 - offsets AS missing",
        "longest_gap",
    )


def _merge_offset_ranges(offset_ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's disjoint offset ranges into one, counting the gaps between them."""
    previous_offset = lag("last_offset").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    return (
        offset_ranges.withColumn(
            "gap", coalesce(col("first_offset") - previous_offset - 1, lit(0))
        )
        .groupBy(*keys)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("offsets").alias("offsets"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("gaps") + count_if(col("gap") > 0)).alias("gaps"),
            F.max(greatest("longest_gap", "gap")).alias("longest_gap"),
        )
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog each consumer group would read from each feed partition after a restart."""
    inputs = InputTables(spark, data_dir)
    raw_df = inputs.raw()
    commits = inputs.offset_commits()
    consumer_keys = ["consumer_group", *PARTITION_KEYS]
    # Consumer groups are a small, configured set, so they are safe to collect. Every partition is reported for each.
    consumer_groups = commits.agg(collect_set("consumer_group")).scalar()
    consumer_offsets = materialize(
        raw_df.select(*PARTITION_KEYS)
        .distinct()
        .withColumn("groups", consumer_groups)
        .select(explode("groups").alias("consumer_group"), *PARTITION_KEYS)
        .join(get_committed_offsets(commits), consumer_keys, "left"),
        "readers",
    )
    # Split each partition into ranges at the committed offsets, so each message is counted only once.
    range_boundaries = consumer_offsets.groupBy(*PARTITION_KEYS).agg(
        collect_set("next_offset").alias("cuts")
    )
    offset_ranges = (
        lookup_join(raw_df, range_boundaries, PARTITION_KEYS)
        .groupBy(
            *PARTITION_KEYS,
            expr("array_max(filter(cuts, cut -> cut <= msg_offset))").alias("cut"),
            offset_word(),
        )
        .agg(offset_mask(), F.min("arrival_time").alias("oldest"))
        .groupBy(*PARTITION_KEYS, "cut")
        .agg(F.sum(bit_count("mask")).alias("offsets"), F.min("oldest").alias("oldest"))
    )
    pending_df = (
        offset_ranges.join(consumer_offsets, PARTITION_KEYS)
        .filter("next_offset IS NULL OR cut >= next_offset")
        .groupBy(*consumer_keys)
        .agg(F.sum("offsets").alias("pending"), F.min("oldest").alias("oldest_pending"))
    )
    return consumer_offsets.join(pending_df, consumer_keys, "left").fillna(0, "pending")


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound a consumer's offset, and by how much. Rewinds explain replayed documents."""
    commits = InputTables(spark, data_dir).offset_commits()
    sort_key = struct(epoch_micros("committed_at").alias("micros"), "commit_id")
    commits_with_previous = with_preceding_aggregates(
        commits.distinct(),
        Slicer.fit(commits, sort_key),
        by=["consumer_group", *PARTITION_KEYS],
        maxima={"before": struct("committed_at", "commit_id", "next_offset")},
    )
    return commits_with_previous.filter("next_offset < before.next_offset").selectExpr(
        *commits.columns,
        "before.next_offset AS previous_offset",
        "before.next_offset - next_offset AS rewound",
    )


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed partition's traffic and peak five-minute window, to help size consumer groups.

    ``load`` is the message count divided by the mean across the feed's partitions. Ties use the latest peak window.
    """
    window_counts = (
        InputTables(spark, data_dir)
        .raw()
        .groupBy(
            *PARTITION_KEYS,
            floor_time("arrival_time", FIVE_MINUTES).alias("peak_window"),
        )
        .agg(
            count("*").alias("peak_messages"),
            F.sum(octet_length("msg_value")).alias("value_bytes"),
        )
    )
    return (
        window_counts.groupBy(*PARTITION_KEYS)
        .agg(
            F.sum("peak_messages").alias("messages"),
            coalesce(F.sum("value_bytes"), lit(0)).alias("value_bytes"),
            F.max(struct("peak_messages", "peak_window")).alias("peak"),
        )
        .withColumn(
            "load", col("messages") / avg("messages").over(Window.partitionBy("feed"))
        )
        .select(*PARTITION_KEYS, "messages", "value_bytes", "load", "peak.*")
    )
