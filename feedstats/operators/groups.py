"""Null-safe and skew-resistant joins."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    xxhash64,
)

from feedstats.session import get_shuffle_partitions

MAX_BROADCAST_ROWS = 200_000
_NUM_SALTS = 1_024


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality, keeping one copy of the join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_,
        (col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()),
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def lookup_join(
    messages: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "seq",
) -> DataFrame:
    """Perform a skew-resistant inner, left or semi join of messages with a much smaller, narrow lookup table.

    Counts the table and broadcasts it if it has at most ``MAX_BROADCAST_ROWS`` rows. Otherwise uses a salted join.
    """
    if table.count() <= MAX_BROADCAST_ROWS:
        return messages.join(broadcast(table), list(keys), how)
    return salted_join(messages, table, keys, [spread_by], how)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left or semi join, salting on ``spread_by`` to distribute each key across all tasks.

    Rows of ``table`` are replicated only for the salts that occur with their key, so rare keys add no overhead.
    The key columns of ``df`` are scanned twice. Null keys never match.
    """
    salted = df.withColumn(
        "_salt",
        pmod(xxhash64(*spread_by), lit(get_shuffle_partitions(df.sparkSession))),
    )
    salts_per_key = salted.groupBy(*keys).agg(collect_set("_salt").alias("_salt"))
    replicated = table.join(salts_per_key, list(keys)).withColumn(
        "_salt", explode("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    totals: Mapping[str, tuple[Callable, Column]],
) -> DataFrame:
    """Add group-level aggregates to every row, like an unordered window but without the skew.

    ``totals`` maps each new column to a function that supports two-stage aggregation (sum, min or max) and
    its input. Groups are salted on the ``spread_by`` columns, so each task handles only a small part of a group.
    The input is scanned twice.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(*spread_by), lit(_NUM_SALTS)))
    partials = salted.groupBy(*keys, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items())
    )
    group_window = Window.partitionBy(*keys)
    group_totals = partials.withColumns(
        {name: agg_fn(name).over(group_window) for name, (agg_fn, _) in totals.items()}
    )
    return null_safe_join(salted, group_totals, [*keys, "_salt"]).drop("_salt")
