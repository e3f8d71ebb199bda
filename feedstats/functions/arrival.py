"""Arrival ordering: by time, then by feed (rates, transactions, blocks), then by sequence number.

In a live job, all records in a micro-batch share one arrival time. Their ``seq`` is a struct whose ``sent`` field,
the broker timestamp, orders them across feeds and partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, expr, struct
from pyspark.sql.types import StructType

from feedstats.functions.clock import epoch_micros
from feedstats.schemas import RATE, TRANSACTION


def is_from_broker(messages: DataFrame) -> bool:
    return isinstance(messages.schema["seq"].dataType, StructType)


def seq_field(messages: DataFrame) -> str:
    """Return the DDL definition of the ``seq`` column."""
    return f"seq {messages.schema['seq'].dataType.simpleString()}"


def get_arrival_tie_columns(messages: DataFrame) -> list[str]:
    """Return the columns that define an arrival tie, which is then broken by feed and sequence number."""
    return (
        ["arrival_time", "seq.sent"] if is_from_broker(messages) else ["arrival_time"]
    )


def arrival_sort_key(
    time_col: str = "arrival_time", backwards: bool = False, from_broker: bool = False
) -> Column:
    """Build a struct sort key that orders messages across all feeds, using ``time_col`` as the arrival time."""
    feed_rank = expr(
        f"CASE feed WHEN '{RATE}' THEN 0 WHEN '{TRANSACTION}' THEN 1 ELSE 2 END"
    )
    sent_field = {"sent": col("seq.sent")} if from_broker else {}
    fields = {
        "micros": epoch_micros(time_col),
        **sent_field,
        "rank": feed_rank,
        "seq": col("seq"),
    }
    # Bitwise NOT reverses the order of integers, and unlike negation it cannot overflow.
    return struct(
        *(
            (bitwise_not(field) if backwards else field).alias(name)
            for name, field in fields.items()
        )
    )


def arrival_struct(*columns: str | Column) -> Column:
    """Build a struct of ``arrival_time``, ``seq`` and the given columns that sorts one feed's messages by arrival."""
    return struct("arrival_time", "seq", *columns)


def last_by_arrival(*columns: str | Column) -> Column:
    """Aggregate function: return the ``arrival_struct`` of the group's last message, including null values."""
    return F.max(arrival_struct(*columns))


def first_by_arrival(*columns: str | Column) -> Column:
    """Aggregate function: return the ``arrival_struct`` of the group's first message, including null values."""
    return F.min(arrival_struct(*columns))
