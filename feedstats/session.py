"""SparkSession setup and helpers for configuration, caching and literals."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType

# Streaming jobs also apply these settings to externally created sessions, unless they are already set there.
TUNING_CONFIG = {
    # With a class loader per session, every streaming query recompiles its generated code on each start.
    "spark.sql.artifact.isolation.enabled": "false",
    # Most tasks write only a few partitions (e.g. valid and invalid rows), so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression slows down plan building in each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **TUNING_CONFIG,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("feedstats").config(
        map={**_DEFAULT_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or the default parallelism if unset."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured) if configured else spark.sparkContext.defaultParallelism


def empty_frame(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame. Unlike ``createDataFrame([])``, it starts no Python workers and is optimized away."""
    null_struct = lit(None).cast(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return spark.range(1).limit(0).select(null_struct.alias("row")).select("row.*")


def literal_array(items: Iterable, element_type: str) -> Column:
    """Build an array literal from a bounded number of JSON-like values, avoiding ``F.lit``'s JVM call per element."""
    return from_json(lit(json.dumps(list(items))), f"array<{element_type}>")


def literal_map(mapping: Mapping[str, str]) -> Column:
    """Build a ``map<string, string>`` literal."""
    return from_json(lit(json.dumps(dict(mapping))), "map<string, string>")


def literal_frame(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a bounded number of rows, without the Python workers that ``createDataFrame`` starts."""
    row_type = StructType.fromDDL(schema).simpleString()
    return spark.range(1, numPartitions=1).select(inline(literal_array(rows, row_type)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context. Unpersist it on exit unless it was already cached."""
    was_cached = rows.is_cached
    try:
        yield rows if was_cached else rows.persist()
    finally:
        if not was_cached:
            rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
