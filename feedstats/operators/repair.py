"""Repair messages whose numeric field was serialised as a string by the producer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_replace, to_json, try_element_at

from feedstats.functions.json_text import with_json_object, append_json_member
from feedstats.operators.messages import parse_messages
from feedstats.operators.validation import TYPE_MISMATCH
from feedstats.schemas import FEED_FIELDS, NUMBER
from feedstats.session import literal_map

_NUMBER_KEYS = {
    feed: field.key
    for feed, fields in FEED_FIELDS.items()
    for field in fields
    if field.kind == NUMBER
}
# Matches a JSON string containing a plain decimal. The capture groups skip leading zeros, which JSON numbers forbid.
_QUOTED_DECIMAL = r'\A"(-?)0*([0-9]+(?:\.[0-9]+)?)"\z'


def repair_quoted_numbers(quarantined: DataFrame) -> DataFrame:
    """Unquote the numeric field of quarantined messages where possible, then revalidate them.

    Returns the messages that are now valid, in the usual parsed form. Messages with any other validation
    error are excluded.
    """
    candidates = quarantined.filter(col("reason") == TYPE_MISMATCH).drop("reason")
    quoted = (
        with_json_object(candidates, "msg_value", "members")
        .withColumn("key", literal_map(_NUMBER_KEYS)[col("feed")])
        .withColumn("sent", to_json(try_element_at("members", "key")))
        .filter(col("sent").rlike(_QUOTED_DECIMAL))
    )
    unquoted = append_json_member(
        "msg_value", col("key"), regexp_replace("sent", _QUOTED_DECIMAL, "$1$2")
    )
    repaired = quoted.withColumn("msg_value", unquoted).select(*candidates.columns)
    return parse_messages(repaired).filter(col("reason").isNull())
