"""A JSON Lines archive of the raw feeds, partitioned by feed and day, that can replace the broker as a source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from feedstats.schemas import RAW_MESSAGE_SCHEMA

# Spark's default format would truncate timestamps to milliseconds.
_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_archive(
    raw_messages: DataFrame, path: str, compression: str = "none"
) -> None:
    """Archive raw messages, including invalid ones, overwriting only the feed/day partitions present in the input.

    Rebalancing produces a few evenly sized files per day, regardless of input order. ``compression`` may be ``gzip``.
    """
    (
        raw_messages.withColumn("day", to_date("arrival_time"))
        .hint("rebalance", "feed", "day")
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", compression=compression, **_OPTIONS)
        .partitionBy("feed", "day")
        .json(path)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archived messages with their ``day``. Feed and day filters prune partitions; malformed lines fail the read."""
    return (
        spark.read.schema(f"{RAW_MESSAGE_SCHEMA}, day date")
        .options(mode="FAILFAST", **_OPTIONS)
        .json(path)
    )
