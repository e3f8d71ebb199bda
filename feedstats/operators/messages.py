"""Parse and validate raw messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from feedstats.functions.clock import parse_utc_timestamp
from feedstats.operators.validation import validate
from feedstats.schemas import FEED_FIELDS, FEEDS, TYPED_COLUMNS

REJECT_COLUMNS = (
    "feed",
    "seq",
    "arrival_time",
    "msg_partition",
    "msg_offset",
    "msg_key",
    "msg_value",
    "reason",
)
_TEXT_COLUMNS = ("time_text", "hash_text", "found_by")


def parse_messages(raw: DataFrame, feeds: Sequence[str] = FEEDS) -> DataFrame:
    """Add ``number``, ``time_text``, ``hash_text``, ``found_by``, ``event_time`` and ``reason`` to raw rows.

    ``number`` is a transaction's amount, a rate's value or a block's reward. No rows are dropped: ``reason``
    records why a message is invalid. Supports both batch and streaming DataFrames.
    """
    parsed = validate(
        raw, "msg_value", {feed: FEED_FIELDS[feed] for feed in feeds}, "feed"
    )
    missing_cols = {
        name: expr("CAST(NULL AS STRING)")
        for name in _TEXT_COLUMNS
        if name not in parsed.columns
    }
    return parsed.withColumns(
        {**missing_cols, "event_time": parse_utc_timestamp("time_text")}
    )


def is_valid() -> Column:
    """Return whether a parsed row passed validation."""
    return col("reason").isNull()


def get_valid_messages(parsed: DataFrame) -> DataFrame:
    """Return the valid messages without their raw payload."""
    return parsed.filter(is_valid()).drop("msg_value", "reason")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the invalid messages in their raw form, with the rejection reason."""
    return parsed.filter(~is_valid()).select(*REJECT_COLUMNS)


def clear_valid_raw_text(parsed: DataFrame) -> DataFrame:
    """Null out the raw payload of valid messages. It dominates row size and only rejected messages need it."""
    return parsed.withColumn("msg_value", when(~is_valid(), col("msg_value")))


def filter_by_feed(messages: DataFrame, feed: str) -> DataFrame:
    """Return the messages from the given feed."""
    return messages.filter(col("feed") == feed)


def typed(messages: DataFrame, feed: str) -> DataFrame:
    """Select one feed from valid messages, aliasing the parsed columns to their feed-specific names."""
    feed_cols = (col(source).alias(name) for name, _, source in TYPED_COLUMNS[feed])
    return filter_by_feed(messages, feed).select(
        "feed", "seq", "arrival_time", *feed_cols, "event_time"
    )
