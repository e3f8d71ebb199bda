"""Helpers for running NumPy code in Spark tasks, processing text in chunks to bound memory usage."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from feedstats.folders import Folder, new_work_dir

SLICE_BYTES = 1 << 20

# Per-worker cache, reused across tasks for as long as the Python worker runs the same function.
worker_cache: dict[object, object] = {}

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``slice_bytes`` bytes each. Individual texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    bounds = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, bounds, bounds[1:])


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of a non-null text column and any additional columns."""
    func = _wrap_for_workers(spark, func)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in slice_by_bytes(columns[0], slice_bytes)
            ]
        )

    # Mark the UDF nondeterministic so Spark does not inline it into a filter on its result and rerun it in another worker.
    return arrow_udf(apply, return_type).asNondeterministic()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of ``df`` with ``mapInArrow``. The ``text`` column must not contain nulls."""
    func = _wrap_for_workers(df.sparkSession, func)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                func(batch[chunk])
                for chunk in slice_by_bytes(batch["text"], slice_bytes)
            )

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group with ``applyInArrow``. The caller must ensure that group sizes are bounded."""
    func = _wrap_for_workers(df.sparkSession, func)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors when running from source. Archives must be passed via ``--py-files``."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir() or spark.sparkContext in _contexts_with_library:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    target = Folder(spark, new_work_dir(spark, package_dir.name) + ".zip")
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)
    _contexts_with_library.add(spark.sparkContext)


def _wrap_for_workers(spark: SparkSession, func: Callable) -> Callable:
    """Wrap ``func`` to first evict cache entries left by other functions, since Spark reuses Python workers."""
    ship_library(spark)
    owner_id = uuid.uuid4()

    def wrapper(*args: object) -> object:
        _claim_worker_cache(owner_id)
        return func(*args)

    return wrapper


def _claim_worker_cache(owner_id: uuid.UUID) -> None:
    if owner_id not in worker_cache:
        worker_cache.clear()
        worker_cache[owner_id] = None
        pa.default_memory_pool().release_unused()
