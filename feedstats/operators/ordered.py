"""Running aggregates over globally ordered rows, without moving all rows to a single partition.

A window with only an ``ORDER BY`` runs in a single task, and one partitioned by day or hour is skewed by
bursts. Instead, rows are range-partitioned at sampled boundaries into slices of roughly equal size. Each slice
is aggregated independently, then combined with the aggregate of all earlier slices, which needs one row per slice.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from feedstats.functions.arrival import arrival_sort_key, is_from_broker
from feedstats.session import literal_array, get_shuffle_partitions

POSITION = "_position"
SLICE = "_slice"

# Caps the size of the sample, the boundary arrays and every per-slice table, regardless of input size.
MAX_SLICES = 32_768
_ROWS_PER_SLICE = 1_000_000
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 8


@dataclass(frozen=True)
class Slicer:
    """Range-partitions rows into consecutive slices, ordered by the ``fields`` of the numeric struct ``position``.

    ``levels`` is a binary search tree: each level is an array of boundaries that bisect the previous level's
    slices. Boundaries are fixed once sampled, so a retried task assigns each row to the same slice. They affect
    only load balancing, never the result.
    """

    position: Column
    fields: Sequence[str]
    levels: Sequence[Column]

    @classmethod
    def fit(cls, df: DataFrame, position: Column) -> "Slicer":
        """Choose slice boundaries from a sample. Pass the cheapest DataFrame with the same position distribution."""
        row_count = df.count()
        target_slices = min(
            MAX_SLICES,
            max(
                row_count // _ROWS_PER_SLICE,
                _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession),
            ),
        )
        depth = math.ceil(math.log2(target_slices))
        fraction = min(1.0, 2**depth * _SAMPLES_PER_SLICE / max(row_count, 1))
        sample = (
            df.sample(fraction, seed=0)
            .select(position.alias(POSITION))
            .select(f"{POSITION}.*")
        )
        points = [
            point.asDict(recursive=True) for point in sorted(set(sample.collect()))
        ]
        point_type = sample.schema.simpleString()
        levels = [
            literal_array(_select_midpoints(points, 2**level), point_type)
            for level in range(depth if points else 0)
        ]
        return cls(position, sample.columns, levels)

    @classmethod
    def by_arrival(cls, messages: DataFrame) -> "Slicer":
        """Fit a slicer on arrival order. Accepts raw messages, which avoids the cost of parsing."""
        return cls.fit(messages, arrival_sort_key(from_broker=is_from_broker(messages)))

    @classmethod
    def at(cls, column: Column, boundaries: Sequence[int]) -> "Slicer":
        """Create a slicer on an integer column that starts a new slice at each of the sorted ``boundaries``."""
        depth = len(boundaries).bit_length()
        points = [
            {"number": bound}
            for bound in (
                None,
                *boundaries,
                *[2**63 - 1] * (2**depth - 1 - len(boundaries)),
            )
        ]
        levels = [
            literal_array(_select_midpoints(points, 2**level), "struct<number: bigint>")
            for level in range(depth)
        ]
        return cls(struct(column.alias("number")), ["number"], levels)

    @property
    def count(self) -> int:
        """The number of slices. Some may be empty."""
        return 2 ** len(self.levels)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add each row's position and assign its slice id by binary search.

        The search uses one projection per level to benefit from codegen. A loop in a lambda would be interpreted.
        """
        position, slice_id = col(POSITION), col(SLICE)
        sliced = df.withColumns({POSITION: self.position, SLICE: lit(0)})
        for boundaries in self.levels:
            sliced = sliced.withColumn(
                SLICE,
                2 * slice_id + when(boundaries[slice_id] <= position, 1).otherwise(0),
            )
        return sliced


def with_preceding_aggregates(
    df: DataFrame,
    slicer: Slicer,
    by: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    minima: Mapping[str, Column] | None = None,
    contributors: DataFrame | None = None,
) -> DataFrame:
    """Add running sums, maxima and minima over all preceding rows, excluding the current row.

    Sums start at 0, maxima and minima at null; null values are ignored. The maximum of a struct that starts with
    the sort columns gives the previous value. With ``by``, whose columns must not be null, each group is
    aggregated separately. ``df`` is scanned twice, unless ``contributors`` supplies the subset of rows with
    non-null values, which then replaces the first scan.
    """
    aggs = {name: (F.sum, value) for name, value in (sums or {}).items()}
    aggs |= {name: (F.max, value) for name, value in (maxima or {}).items()}
    aggs |= {name: (F.min, value) for name, value in (minima or {}).items()}
    sliced = slicer.apply(df)

    agg_input = sliced
    if contributors is not None:
        if by:
            raise ValueError("contributors cannot be combined with groups")
        all_slices = df.sparkSession.range(slicer.count, numPartitions=1).selectExpr(
            f"int(id) AS {SLICE}"
        )
        agg_input = slicer.apply(contributors).unionByName(
            all_slices, allowMissingColumns=True
        )
    slice_aggs = agg_input.groupBy(*by, SLICE).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    slice_window = _preceding_window(by, [SLICE])
    prefix_cols = {
        f"_carried_{name}": agg_fn(name).over(slice_window)
        for name, (agg_fn, _) in aggs.items()
    }
    prefix_aggs = slice_aggs.withColumns(prefix_cols).drop(*aggs)

    row_window = _preceding_window(
        [*by, SLICE], [f"{POSITION}.{field}" for field in slicer.fields]
    )
    local_aggs = sliced.withColumns(
        {name: agg_fn(value).over(row_window) for name, (agg_fn, value) in aggs.items()}
    )
    # Without groups, at most MAX_SLICES rows are broadcast. With groups, the join reuses the window's shuffle.
    joined = local_aggs.join(
        prefix_aggs if by else broadcast(prefix_aggs), [*by, SLICE], "left"
    )
    combined_cols = {
        name: expr(f"coalesce({name}, 0) + coalesce(_carried_{name}, 0)")
        for name in sums or ()
    }
    combined_cols |= {name: greatest(name, f"_carried_{name}") for name in maxima or ()}
    combined_cols |= {name: least(name, f"_carried_{name}") for name in minima or ()}
    return joined.withColumns(combined_cols).select(*df.columns, *aggs)


def _preceding_window(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _select_midpoints(points: Sequence[dict], num_ranges: int) -> list[dict]:
    """Split the sorted points into ``num_ranges`` equal-sized ranges and return the midpoint of each."""
    return [
        points[(2 * i + 1) * len(points) // (2 * num_ranges)] for i in range(num_ranges)
    ]
