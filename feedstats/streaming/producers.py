"""Tracks producer activity with session windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, session_window

from feedstats.functions.clock import HOUR, to_instant
from feedstats.schemas import CLOCK, FEEDS
from feedstats.settings import JobSettings
from feedstats.sinks.table import Table
from feedstats.streaming.intake import QUARANTINE, FeedStream
from feedstats.streaming.replay import FeedReplay


def track_producers(stream: FeedStream, gap: int = HOUR) -> Table:
    """Append each producer's session once it has sent no messages, valid or invalid, for over ``gap`` seconds.

    The row is emitted while the producer is still inactive, so it also signals that the producer is down.
    """
    sessions_df = (
        stream.log()
        .withColumn("time", to_instant("arrival_time"))
        .withWatermark("time", "0 seconds")
        .groupBy("msg_key", "feed", session_window("time", f"{gap} seconds"))
        .agg(
            F.min("arrival_time").alias("first_arrival"),
            F.max("arrival_time").alias("last_arrival"),
            count_if(col("status") != CLOCK).alias("received"),
            count_if(col("status") == QUARANTINE).alias("rejected"),
        )
        # A filter on feed would be pushed down below the watermark, which needs the clock ticks to advance.
        .filter(col("received") > 0)
        .select(
            "feed", "msg_key", "first_arrival", "last_arrival", "received", "rejected"
        )
    )
    return stream.append("sessions", sessions_df)


def stream_producer_sessions(
    spark: SparkSession, data_dir: str, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Replay the feeds and return each producer's sessions, using a one-hour inactivity gap."""
    return FeedReplay.of(spark, data_dir, FEEDS, settings).result_of(track_producers)
