"""Timestamp arithmetic that does not depend on the session time zone.

All time columns are TIMESTAMP_NTZ in UTC. Spark's ``date_trunc`` and ``unix_micros`` would convert
them using the session time zone, so these helpers use the offset from the epoch instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    expr,
    inline,
    lit,
    struct,
    timestamp_micros,
    to_date,
    trunc,
)

MICROS_PER_SECOND = 1_000_000
FIVE_MINUTES = 300
HOUR = 3_600
DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_UTC_TIMESTAMP = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def _micros_sql(time_col: str) -> str:
    return f"(({time_col} - {_EPOCH}) DIV {_MICROSECOND})"


def _time_sql(micros: str) -> str:
    return f"({_EPOCH} + {_MICROSECOND} * {micros})"


def epoch_micros(time_col: str) -> Column:
    """Convert a timestamp column to microseconds since the epoch."""
    return expr(_micros_sql(time_col))


def epoch_seconds(time_col: str) -> Column:
    """Convert a timestamp column to whole seconds since the epoch."""
    return expr(f"({time_col} - {_EPOCH}) DIV INTERVAL 1 SECOND")


def from_epoch_seconds(seconds_col: str) -> Column:
    """Convert a column of epoch seconds to a timestamp."""
    return expr(f"{_EPOCH} + INTERVAL 1 SECOND * {seconds_col}")


def from_epoch_micros(micros: int) -> Column:
    """Build a constant timestamp from epoch microseconds. Comparisons with it support predicate pushdown."""
    return expr(_time_sql(f"{micros}L"))


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the microseconds between two timestamp columns; negative if ``end_col`` is earlier."""
    return expr(f"({end_col} - {start_col}) DIV {_MICROSECOND}")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds from ``start_col`` to ``end_col``, including the fractional part."""
    return micros_between(start_col, end_col) / MICROS_PER_SECOND


def duration(seconds: int) -> Column:
    """Build an interval literal to add to a timestamp or compare with a timestamp difference."""
    return expr(f"INTERVAL {seconds} SECONDS")


def floor_time(time_col: str, seconds: int, offset: int = 0) -> Column:
    """Round a timestamp down to the start of its ``seconds``-long period, aligned to the epoch plus ``offset``."""
    remainder = f"pmod({_micros_sql(time_col)} - {offset * MICROS_PER_SECOND}L, {seconds * MICROS_PER_SECOND}L)"
    return expr(f"{time_col} - {_MICROSECOND} * {remainder}")


def period_start(time_col: str, grain: str) -> Column:
    """Truncate a timestamp column to the UTC ``hour``, ``day`` or ``month``."""
    if grain == "month":
        return trunc(to_date(time_col), "month").cast("timestamp_ntz")
    return floor_time(time_col, {"hour": HOUR, "day": DAY}[grain])


def explode_periods(time_col: str, *grains: str) -> Column:
    """Generate one ``(grain, period_start)`` row per grain, for single-pass rollups."""
    return inline(
        array(
            *(
                struct(
                    lit(g).alias("grain"),
                    period_start(time_col, g).alias("period_start"),
                )
                for g in grains
            )
        )
    )


def to_instant(time_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to TIMESTAMP, the only type that a watermark accepts."""
    return timestamp_micros(epoch_micros(time_col))


def from_instant(timestamp_expr: str) -> Column:
    """Convert a TIMESTAMP column or SQL expression to TIMESTAMP_NTZ in UTC."""
    return expr(_time_sql(f"unix_micros({timestamp_expr})"))


def parse_utc_timestamp(text_col: str) -> Column:
    """The named text as a time if it is a real one written like ``2024-03-01T09:30:00Z``, else null."""
    return expr(
        f"IF({text_col} RLIKE r'{_UTC_TIMESTAMP}', try_cast(left({text_col}, 19) AS TIMESTAMP_NTZ), NULL)"
    )
