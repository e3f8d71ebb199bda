"""The main job as a long-running stream from a broker to a document store, using processing-time windows."""

import time
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from feedstats.folders import Folder
from feedstats.operators.summaries import Windowing
from feedstats.schemas import FEEDS
from feedstats.settings import JobSettings
from feedstats.sinks.store import DocumentSink
from feedstats.sources.broker import to_raw_messages, wall_clock_ticks
from feedstats.streaming.indexing import index_feeds
from feedstats.streaming.intake import FeedStream


def build_live_job(
    records_df: DataFrame,
    topics: Mapping[str, str],
    sink: DocumentSink,
    settings: JobSettings,
) -> FeedStream:
    """Build the job over a stream of Kafka records. Call ``run_until`` on the result to run it.

    Arrival time is processing time, so messages are never late, even in a backlog. Within a batch, they are
    ordered by broker timestamp, then partition and offset. Windows close on time even when all feeds are idle.
    """
    spark = records_df.sparkSession
    windowing = get_live_window_spec(spark, settings)
    messages_df = to_raw_messages(records_df, topics, "current_timestamp()")
    raw_df = messages_df.unionByName(wall_clock_ticks(spark), allowMissingColumns=True)
    stream = FeedStream(raw_df, FEEDS, settings)
    index_feeds(stream, sink, replace(settings, windowing=windowing))
    return stream


def get_live_window_spec(spark: SparkSession, settings: JobSettings) -> Windowing:
    """Return the summary window spec aligned to the job's first start time, which is persisted as a file name."""
    if not settings.folder:
        raise ValueError("a live job needs a folder of its own to restart from")
    first_start_folder = Folder(spark, f"{settings.folder}/first_start")
    if not first_start_folder.names():
        (first_start_folder / str(int(time.time()))).touch()
    return replace(
        settings.windowing,
        offset=int(first_start_folder.names()[0]) % settings.windowing.seconds,
    )
