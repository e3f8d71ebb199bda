"""Distributed exponential smoothing of a single time series."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, when

from feedstats.folders import materialize
from feedstats.operators.ordered import SLICE, Slicer
from feedstats.session import literal_array


def add_smoothed_rate(ticks: DataFrame, slicer: Slicer, alpha: float) -> DataFrame:
    """Add ``smoothed_rate``, the exponential moving average ``alpha * rate + (1 - alpha) * previous``.

    ``ticks`` must come from a single feed, and the average is initialised to the first rate. The recurrence is
    linear, so each slice is smoothed independently from a level of zero, then corrected by adding its true initial
    level with exponential decay. The initial levels are computed on the driver from one row per slice, so at
    most ``MAX_SLICES`` rows are collected.
    """
    if not 0 < alpha <= 1:
        raise ValueError("the weight must be above 0 and at most 1")
    smoothed_slices = materialize(
        _smooth_slices(slicer.apply(ticks), alpha), "smoothing"
    )
    slice_summaries = smoothed_slices.groupBy(SLICE).agg(
        min_by("rate", "step").alias("first"),
        max_by("own", "step").alias("own"),
        F.max("step").alias("steps"),
    )
    initial_levels, level = [0.0] * slicer.count, None
    for summary in sorted(slice_summaries.collect()):
        initial_levels[summary[SLICE]] = level = (
            summary.first if level is None else level
        )
        level = summary.own + level * (1 - alpha) ** summary.steps

    initial_level = literal_array(initial_levels, "double")[col(SLICE)]
    smoothed = col("own") + initial_level * F.pow(lit(1 - alpha), "step")
    # A first rate equal to the initial level smooths to itself; return it directly to avoid rounding error.
    is_unchanged = (col("step") == 1) & (col("rate") == initial_level)
    return smoothed_slices.select(
        "seq",
        "arrival_time",
        "rate",
        when(is_unchanged, col("rate")).otherwise(smoothed).alias("smoothed_rate"),
    )


def _smooth_slices(sliced: DataFrame, alpha: float) -> DataFrame:
    """Add ``step``, the row number within the slice, and ``own``, the slice's moving average starting from zero.

    Spark sorts the slices, so Python holds only one Arrow batch at a time, regardless of slice size.
    """

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state_by_slice: dict[int, tuple[float, int]] = {}
        for batch in batches:
            slice_ranges = np.unique(
                batch[SLICE].to_numpy(), return_index=True, return_counts=True
            )
            for slice_id, start, size in zip(*slice_ranges):
                chunk = batch.slice(start, size)
                level, rows_processed = state_by_slice.get(slice_id, (0.0, 0))
                series = pd.Series(np.append(level, chunk["rate"].to_numpy()))
                local_ema = series.ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]
                state_by_slice[slice_id] = local_ema[-1], rows_processed + size
                yield chunk.append_column("own", local_ema).append_column(
                    "step", rows_processed + 1 + np.arange(size)
                )

    ticks = sliced.select("seq", "arrival_time", "rate", SLICE)
    sorted_ticks = ticks.repartition(SLICE).sortWithinPartitions(
        SLICE, "arrival_time", "seq"
    )
    return sorted_ticks.mapInArrow(
        smooth_batches, f"{ticks.schema.toDDL()}, own double, step bigint"
    )
