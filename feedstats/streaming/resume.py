"""Consumer group offsets: resuming the main job from them when it has no checkpoints, and committing new ones."""

import uuid
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from feedstats.folders import Folder, materialize
from feedstats.functions.arrival import arrival_struct
from feedstats.functions.clock import epoch_micros, from_epoch_micros, from_instant
from feedstats.operators.documents import build_document_report
from feedstats.operators.groups import lookup_join
from feedstats.operators.messages import filter_by_feed
from feedstats.operators.offsets import (
    PARTITION_KEYS,
    filter_from_offsets,
    is_unread,
    get_group_offsets,
    get_unread_deliveries,
)
from feedstats.operators.summaries import Windowing
from feedstats.schemas import CLOCK, COMMIT_SCHEMA, FEEDS, RATE, TRANSACTION
from feedstats.session import cached
from feedstats.settings import JobSettings
from feedstats.sinks.accepted import ACCEPTED
from feedstats.sinks.table import MAX_LOADS, Table
from feedstats.sources.broker import build_starting_offsets
from feedstats.sources.tables import InputTables
from feedstats.streaming.indexing import index_feeds
from feedstats.streaming.intake import LOG, FeedStream
from feedstats.streaming.replay import FeedReplay, compute_fingerprint

# A query needs three batches to fully process a log snapshot: the in-flight batch, one to read the remaining rows,
# and one to emit the windows they closed. The fourth allows for idle queries, which report their next batch ID.
_BATCHES_TO_CATCH_UP = 4


class GroupPositions:
    """One consumer group's offsets, stored in an append-only commit log."""

    def __init__(self, spark: SparkSession, path: str, group: str):
        self.commits = Table(spark, path, COMMIT_SCHEMA, max_loads=MAX_LOADS)
        self.group = group
        self._oldest_pending: int | None = None

    def save(self, log_df: DataFrame, windowing: Windowing) -> None:
        """Commit, for each partition, the first offset whose documents have not been written yet.

        ``log_df`` is a snapshot of a feed stream's log that all its queries have processed. The committed offset is
        the first one seen only in a window that is still open, or else the last offset plus one. Rewinding for a
        redelivered offset would make a restart overwrite closed windows with partial data.

        Only the first call scans the full log. Later calls start at the oldest message that was still pending.
        """
        if self._oldest_pending is not None:
            log_df = log_df.filter(
                col("arrival_time") >= from_epoch_micros(self._oldest_pending)
            )
        (latest_micros,) = log_df.agg(F.max(epoch_micros("arrival_time"))).first()
        if latest_micros is None:
            return
        commits_df = self.commits.read()
        offsets_df = (
            get_unread_deliveries(
                log_df.filter(col("feed") != CLOCK), commits_df, self.group
            )
            .withColumn("window", windowing.over("arrival_time"))
            .groupBy(*PARTITION_KEYS, "msg_offset")
            .agg(
                bool_and(
                    _is_window_input()
                    & (col("window.end") > from_epoch_micros(latest_micros))
                ).alias("waiting"),
                F.min(epoch_micros("arrival_time")).alias("arrived"),
            )
        )
        first_pending_offset = F.min(when(col("waiting"), col("msg_offset")))
        with cached(offsets_df):
            next_offset = coalesce(first_pending_offset, F.max("msg_offset") + 1).alias(
                "next_offset"
            )
            next_offsets_df = offsets_df.groupBy(*PARTITION_KEYS).agg(next_offset)
            pending_df = lookup_join(
                offsets_df, next_offsets_df, PARTITION_KEYS, spread_by="msg_offset"
            ).filter(is_unread())
            (oldest_micros,) = pending_df.agg(F.min("arrived")).first()
            self.commits.write(
                self._as_commits(next_offsets_df, commits_df),
                f"positions-{uuid.uuid4().int}",
            )
        self._oldest_pending = latest_micros if oldest_micros is None else oldest_micros

    def _as_commits(
        self, next_offsets_df: DataFrame, commits_df: DataFrame
    ) -> DataFrame:
        """Convert offsets to commit records that sort after all existing commits, regardless of clock skew."""
        last_id, last_time = (
            commits_df.agg(F.max(name)).scalar()
            for name in ("commit_id", "committed_at")
        )
        return next_offsets_df.withColumns(
            {
                "commit_id": coalesce(last_id, lit(0))
                + 1
                + monotonically_increasing_id(),
                "committed_at": greatest(
                    from_instant("current_timestamp()"), last_time
                ),
                "consumer_group": lit(self.group),
            }
        )


class OffsetCommitter:
    """Periodically commits the offsets of a long-running job. Pass it to ``run_until`` as the query monitor."""

    def __init__(
        self, stream: FeedStream, group_offsets: GroupPositions, windowing: Windowing
    ):
        self._stream = stream
        self._windowing = windowing
        self._positions = group_offsets
        self._log: DataFrame | None = None
        self._batches: list[int] = []

    def __call__(self, queries: list[StreamingQuery]) -> None:
        progress_reports = [query.lastProgress for query in queries]
        if not all(progress_reports):
            return
        batch_ids = [progress.batchId for progress in progress_reports]
        if self._log is None:
            self._log, self._batches = self._stream.logged(), [
                query.lastProgress.batchId for query in queries
            ]
        elif all(
            current_id >= baseline_id + _BATCHES_TO_CATCH_UP
            for current_id, baseline_id in zip(batch_ids, self._batches)
        ):
            self._positions.save(self._log, self._windowing)
            self._log = None


def resume_from_commits(
    spark: SparkSession,
    data_dir: str,
    settings: JobSettings = JobSettings(),
    group: str = "stats",
    commits_path: str | None = None,
) -> DataFrame:
    """Run the full job from the consumer group's committed offsets and return the stored documents.

    Skipped messages have no effect, so blocks that precede the first consumed rate are priced at 0. Exported commits
    are copied to the table at ``commits_path``, and new offsets are committed after each delivery is indexed. Keep
    that table and the store outside the job's folder so that recovering from another loss writes no duplicates.

    If the feeds have grown, a rerun reads only the new messages. It recovers the latest rate, and the earlier
    messages of any window that the new ones extend, from the logs of previous runs in the job's folder.
    """
    stream, _, _ = _prepare_resumed_run(
        spark, data_dir, settings.in_folder(spark, "resume"), group, commits_path
    )
    return build_document_report(stream.settings.document_store(spark).read())


def stream_reader_positions(
    spark: SparkSession,
    data_dir: str,
    settings: JobSettings = JobSettings(),
    group: str = "stats",
    commits_path: str | None = None,
) -> DataFrame:
    """Resume from the group's offsets and report each partition's start offset, message count and committed offset.

    A null ``start_offset`` means the earliest offset. The starting offsets are also written to
    ``startingOffsets.json`` in the run's folder, in the format the broker source expects.
    """
    stream, start_offsets_df, group_offsets = _prepare_resumed_run(
        spark, data_dir, settings.in_folder(spark, "positions"), group, commits_path
    )
    committed_df = get_group_offsets(
        start_offsets_df, group_offsets.commits.read(), group
    ).withColumnRenamed("next_offset", "saved_offset")
    return (
        start_offsets_df.join(
            stream.logged().groupBy(*PARTITION_KEYS).count(), PARTITION_KEYS, "left"
        )
        .join(committed_df, PARTITION_KEYS)
        .selectExpr(
            *PARTITION_KEYS,
            "next_offset AS start_offset",
            "coalesce(count, 0) AS deliveries",
            "saved_offset",
        )
    )


def _prepare_resumed_run(
    spark: SparkSession,
    data_dir: str,
    settings: JobSettings,
    group: str,
    commits_path: str | None,
) -> tuple[FeedReplay, DataFrame, GroupPositions]:
    """Run the job in a folder keyed by the input's fingerprint, which also stores the run's starting offsets."""
    group_offsets = GroupPositions(
        spark, commits_path or f"{settings.folder}/commits", group
    )
    if "export" not in group_offsets.commits.labels():
        group_offsets.commits.write(
            InputTables(spark, data_dir).offset_commits(), "export"
        )
    raw_df = settings.inputs(spark, data_dir).raw()
    runs_folder = Folder(spark, f"{settings.folder}/runs")
    run_id = compute_fingerprint(raw_df.select(*PARTITION_KEYS, "msg_offset", "seq"))
    run_path = f"{runs_folder.path}/{run_id}"
    run_settings = replace(
        settings, folder=run_path, store=settings.document_store(spark).table.path
    )

    start_offsets_table = Table(
        spark,
        f"{run_path}/starts",
        "feed string, msg_partition bigint, next_offset bigint",
    )
    if not start_offsets_table.labels():
        with cached(
            get_group_offsets(raw_df, group_offsets.commits.read(), group)
        ) as start_offsets_df:
            offsets_json = build_starting_offsets(
                start_offsets_df, {feed: feed for feed in FEEDS}
            )
            Folder(spark, f"{run_path}/startingOffsets.json").write_bytes(
                offsets_json.encode()
            )
            start_offsets_table.write(start_offsets_df, "start")

    stream = FeedReplay(
        filter_from_offsets(raw_df, start_offsets_table.read()), FEEDS, run_settings
    )
    previous_log_folders = (
        runs_folder / other_id / LOG
        for other_id in runs_folder.names()
        if other_id != run_id
    )
    log_dfs = [
        stream.logged(log_folder.path)
        for log_folder in previous_log_folders
        if log_folder.exists()
    ]
    recovery_df = (
        _get_recovery_messages(
            reduce(DataFrame.union, log_dfs),
            raw_df,
            start_offsets_table.read(),
            run_settings.windowing,
        )
        if log_dfs
        else None
    )
    index_feeds(stream, run_settings.sink(spark), run_settings, recovery_df)
    stream.replay.run(
        stream,
        after_each=lambda: group_offsets.save(stream.logged(), run_settings.windowing),
    )
    return stream, start_offsets_table.read(), group_offsets


def _get_recovery_messages(
    log_df: DataFrame,
    raw_df: DataFrame,
    start_offsets_df: DataFrame,
    windowing: Windowing,
) -> DataFrame | None:
    """Return already consumed transactions and rates from the first unread window on, plus the latest prior rate."""
    unread_windows_df = filter_from_offsets(raw_df, start_offsets_df).select(
        windowing.start("arrival_time")
    )
    (first_window_micros,) = unread_windows_df.agg(
        F.min(epoch_micros("window_start"))
    ).first()
    if first_window_micros is None:
        return None
    consumed_df = lookup_join(
        log_df.filter(_is_window_input()), start_offsets_df, PARTITION_KEYS
    ).filter(~is_unread())
    consumed_df = consumed_df.select(
        "feed", "seq", "arrival_time", "number", "time_text", "hash_text"
    )
    is_recent = col("arrival_time") >= from_epoch_micros(first_window_micros)
    last_rate_df = (
        filter_by_feed(consumed_df, RATE)
        .filter(~is_recent)
        .orderBy(arrival_struct().desc())
        .limit(1)
    )
    # Deduplicate, because messages that a run read but did not commit also appear in the next run's log.
    return materialize(
        consumed_df.filter(is_recent).distinct().union(last_rate_df), "earlier-messages"
    )


def _is_window_input() -> Column:
    return (col("status") == ACCEPTED) & col("feed").isin(TRANSACTION, RATE)
