"""Message offsets and consumer group positions in the feeds' partitioned logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright, struct

from feedstats.operators.groups import lookup_join
from feedstats.schemas import FEEDS

PARTITION_KEYS = ["feed", "msg_partition"]


def offset_word() -> Column:
    """Return the index of the bitmap ``word`` for a message's offset. Each word covers 64 consecutive offsets."""
    return shiftright("msg_offset", 6).alias("word")


def offset_mask() -> Column:
    """Aggregate a bitmap word's offsets into a ``mask`` with one bit set per offset delivered at least once.

    Counting distinct offsets this way shuffles one row per word instead of one per offset.
    """
    return expr("bit_or(shiftleft(1L, int(msg_offset & 63)))").alias("mask")


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return ``next_offset`` per consumer group and feed partition from the latest commit, even if it rewinds."""
    latest_commit = F.max(struct("committed_at", "commit_id", "next_offset"))
    return commits.groupBy("consumer_group", *PARTITION_KEYS).agg(
        latest_commit["next_offset"].alias("next_offset")
    )


def is_unread() -> Column:
    """Return whether a message's offset is at or above ``next_offset``. Always true if no offset is committed."""
    return col("next_offset").isNull() | (col("msg_offset") >= col("next_offset"))


def get_group_offsets(
    partitions: DataFrame, commits: DataFrame, group_id: str
) -> DataFrame:
    """Return the group's ``next_offset``, or null, for each feed partition in ``partitions`` or with a commit."""
    return (
        partitions.select(*PARTITION_KEYS)
        .distinct()
        .join(_positions(commits, group_id), PARTITION_KEYS, "full")
    )


def get_unread_deliveries(
    raw: DataFrame, commits: DataFrame, group_id: str
) -> DataFrame:
    """Return the deliveries that the consumer group has not yet read."""
    return filter_from_offsets(raw, _positions(commits, group_id))


def filter_from_offsets(raw: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Keep deliveries at or above their partition's ``next_offset``. Partitions without one are kept in full."""
    return (
        lookup_join(raw, start_offsets, PARTITION_KEYS, "left")
        .filter(is_unread())
        .select(*raw.columns)
    )


def _positions(commits: DataFrame, group_id: str) -> DataFrame:
    group_commits = commits.filter(
        (col("consumer_group") == group_id) & col("feed").isin(*FEEDS)
    )
    return get_committed_offsets(group_commits).select(*PARTITION_KEYS, "next_offset")
