"""Kafka source for the live feeds. Requires Spark's Kafka connector on the classpath."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, unix_micros

from feedstats.folders import materialize
from feedstats.functions.clock import from_instant
from feedstats.operators.ordered import Slicer, with_preceding_aggregates
from feedstats.schemas import CLOCK, FEEDS
from feedstats.session import literal_map

# The connector's sentinel for the earliest available offset in a partition.
_EARLIEST_OFFSET = -2


@dataclass(frozen=True)
class Broker:
    """Kafka connection settings. ``topics`` maps each feed to its topic; ``options`` are passed to the connector."""

    servers: str
    topics: Mapping[str, str] = field(
        default_factory=lambda: {feed: feed for feed in FEEDS}
    )
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        """Build the reader options. One subscription covers all topics, so all feeds share the same batch boundaries."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.topics.values()),
            "startingOffsets": "earliest",
            **self.options,
        }

    def starting_at(self, offsets: DataFrame) -> "Broker":
        """Return a copy that starts reading at the given offsets. An existing stream checkpoint takes precedence."""
        return replace(
            self,
            options={
                **self.options,
                "startingOffsets": build_starting_offsets(offsets, self.topics),
            },
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topics as a stream. Offsets are tracked in the job's checkpoint."""
        return spark.readStream.format("kafka").options(**self.reader_options()).load()

    def retained(self, spark: SparkSession) -> DataFrame:
        """Batch-read all records retained by the broker and convert them with ``to_retained_messages``."""
        return to_retained_messages(
            spark.read.format("kafka").options(**self.reader_options()).load(),
            self.topics,
        )


def build_starting_offsets(offsets: DataFrame, topics: Mapping[str, str]) -> str:
    """Build the ``startingOffsets`` JSON from one ``next_offset`` row per ``feed`` and ``msg_partition``.

    The connector requires every partition to be listed, so pass null for partitions with no saved offset.
    """
    offsets_by_topic: dict[str, dict[int, int]] = {}
    for feed, partition, offset in offsets.select(
        "feed", "msg_partition", "next_offset"
    ).collect():
        offsets_by_topic.setdefault(topics[feed], {})[partition] = (
            _EARLIEST_OFFSET if offset is None or offset < 0 else offset
        )
    return json.dumps(offsets_by_topic, sort_keys=True)


def to_raw_messages(
    records: DataFrame, topics: Mapping[str, str], arrival_expr: str
) -> DataFrame:
    """Convert Kafka records to raw feed messages. ``arrival_expr`` is a TIMESTAMP column or SQL expression.

    Offsets are not comparable across partitions, so ``seq`` is a struct rather than a number. It holds the broker
    timestamp (``sent``), partition and offset, and is stable when a record is read again.
    """
    topic_to_feed = literal_map({topic: feed for feed, topic in topics.items()})
    partition = col("partition").cast("bigint")
    return records.select(
        struct(
            unix_micros("timestamp").alias("sent"),
            partition.alias("partition"),
            "offset",
        ).alias("seq"),
        from_instant(arrival_expr).alias("arrival_time"),
        partition.alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        topic_to_feed[col("topic")].alias("feed"),
    )


def to_retained_messages(records: DataFrame, topics: Mapping[str, str]) -> DataFrame:
    """Convert Kafka records to sequentially numbered retained messages, using broker timestamps as arrival times."""
    raw_messages = materialize(to_raw_messages(records, topics, "timestamp"), "records")
    numbered = with_preceding_aggregates(
        raw_messages, Slicer.by_arrival(raw_messages), sums={"earlier": lit(1)}
    )
    return numbered.withColumn("seq", col("earlier")).drop("earlier")


def wall_clock_ticks(spark: SparkSession) -> DataFrame:
    """Return a stream of one clock tick per second, each timestamped with its micro-batch's processing time."""
    ticks = (
        spark.readStream.format("rate").options(rowsPerSecond=1, numPartitions=1).load()
    )
    return ticks.select(
        from_instant("current_timestamp()").alias("arrival_time"),
        lit(CLOCK).alias("feed"),
    )
