"""A group of streaming queries that share a folder and are started and stopped together."""

import logging
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, replace
from threading import Event, Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from feedstats.folders import Folder
from feedstats.functions.clock import epoch_micros
from feedstats.session import (
    TUNING_CONFIG,
    empty_frame,
    literal_frame,
    session_settings,
    get_shuffle_partitions,
)
from feedstats.sinks.table import MAX_LOADS, Table

QueryMonitor = Callable[[list[StreamingQuery]], None]

_log = logging.getLogger(__name__)

# Applied unless already set on the session. RocksDB keeps state off-heap and checkpoints it incrementally.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions before the shuffle so a hot key does not send all its messages to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    **TUNING_CONFIG,
}
# Windows are emitted one batch after they close, so that batch must run even without new input.
_REQUIRED = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}
# On local file systems, Spark's default checkpoint file manager spawns several processes per file rename.
_LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_POLL_SECONDS = 0.1


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a query, with access to the state carried between batches.

    Carried rows hold global state that every task needs, such as the latest rate, which a keyed state store
    could only provide by shuffling all rows to one key. Batches alternate between two state folders. Spark
    retries only the last batch after a failure, so the previous batch's state is still intact.

    ``label`` is stable across retries of a batch but differs between checkpoints, so a job that lost its
    checkpoint does not overwrite its earlier output.
    """

    rows: DataFrame
    number: int
    label: str
    carry_folder: str

    def carried(self, schema: str) -> DataFrame:
        """Read the state the previous batch saved with ``carry``. The result is empty for the first batch."""
        spark = self.rows.sparkSession
        if self.number == 0:
            return empty_frame(spark, schema)
        return spark.read.schema(schema).parquet(
            f"{self.carry_folder}/{(self.number - 1) % 2}"
        )

    def carry(self, state_df: DataFrame) -> None:
        """Save state for the next batch. A query that carries state must call this in every batch."""
        state_df.write.mode("overwrite").parquet(
            f"{self.carry_folder}/{self.number % 2}"
        )

    def advance_clock(self) -> tuple[int | None, int | None]:
        """Update the saved ``arrival_time`` high-water mark and return its old and new values in epoch microseconds."""
        clock = replace(self, carry_folder=f"{self.carry_folder}-clock")
        previous_df = clock.carried("micros bigint").withColumn("before", col("micros"))
        times_df = self.rows.select(epoch_micros("arrival_time").alias("micros"))
        previous_micros, current_micros = (
            times_df.unionByName(previous_df, allowMissingColumns=True)
            .agg(F.max("before"), F.max("micros"))
            .first()
        )
        clock.carry(
            literal_frame(
                self.rows.sparkSession, [{"micros": current_micros}], "micros bigint"
            )
        )
        return previous_micros, current_micros


class _BatchHandler:
    """A ``foreachBatch`` callback that passes batches to a function and rejects them while the query is stopping."""

    def __init__(
        self, name: str, process_batch: Callable[[MicroBatch], None], carry_folder: str
    ):
        self._name = name
        self._handle = process_batch
        self._carry_folder = carry_folder
        self._turn = Lock()

    def __call__(self, batch_df: DataFrame, number: int) -> None:
        # Blocking here would deadlock with stop(), and returning would commit the unprocessed batch.
        if not self._turn.acquire(blocking=False):
            raise InterruptedError(
                f"{self._name} is stopping and leaves batch {number} to its next start"
            )
        try:
            start_time = time.monotonic()
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self._handle(
                MicroBatch(
                    batch_df,
                    number,
                    f"{self._name}-{query_id}-{number}",
                    self._carry_folder,
                )
            )
            _log.info(
                "%s wrote batch %d in %.1f s",
                self._name,
                number,
                time.monotonic() - start_time,
            )
        finally:
            self._turn.release()

    def stop(self, query: StreamingQuery) -> None:
        """Wait for the in-flight batch to finish, then stop the query."""
        with self._turn:
            query.stop()


def _stop_after_batch(query: StreamingQuery) -> None:
    def get_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress and progress.timestamp

    if query.isActive:
        initial_timestamp = get_progress_timestamp()
        while (
            query.isActive
            and query.status["isTriggerActive"]
            and get_progress_timestamp() == initial_timestamp
        ):
            time.sleep(_POLL_SECONDS)
        query.stop()


@dataclass(frozen=True)
class _Query:
    name: str
    writer: DataStreamWriter
    stop: Callable[[StreamingQuery], None] = _stop_after_batch


class StreamJob:
    """Registers and runs streaming queries. All progress is persisted in ``folder``, not in this object."""

    def __init__(
        self, spark: SparkSession, folder: str, parallelism: int | None = None
    ):
        self.spark = spark
        self.folder = folder
        self._parallelism = parallelism
        self._producers: list[_Query] = []
        self._consumers: list[_Query] = []

    def produce(self, name: str, writer: DataStreamWriter) -> None:
        """Register an upstream query whose output the other queries read."""
        self._add(self._producers, _Query(name, writer))

    def consume(
        self,
        name: str,
        df: DataFrame,
        process_batch: Callable[[MicroBatch], None],
        mode: str = "append",
    ) -> None:
        """Register a query that passes each batch of ``df`` to ``process_batch``, which must be idempotent."""
        handler = _BatchHandler(name, process_batch, f"{self.folder}/carried/{name}")
        self._add(
            self._consumers,
            _Query(
                name,
                df.writeStream.outputMode(mode).foreachBatch(handler),
                handler.stop,
            ),
        )

    def table(
        self, name: str, schema: str | StructType, **table_options: Sequence[str]
    ) -> Table:
        """Return a single-writer output table in the job's folder. ``table_options`` are passed to ``Table``."""
        return Table(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            max_loads=MAX_LOADS,
            **table_options,
        )

    def append(
        self, name: str, df: DataFrame, mode: str = "append", key: Sequence[str] = ()
    ) -> Table:
        """Register a query that writes ``df`` to a table of the same name, and return that table."""
        table = self.table(name, df.schema, key=key)
        self.consume(name, df, lambda batch: table.write(batch.rows, batch.label), mode)
        return table

    def run_available(self) -> None:
        """Resume from the checkpoints, process all available input, and stop."""
        for stage in (self._producers, self._consumers):
            with self._started(stage, availableNow=True) as queries:
                for query in queries:
                    query.awaitTermination()

    def run_in_steps(self, steps: Iterable[None]) -> Iterator[None]:
        """After each step, process all available input and yield. Queries start at the first step and stay running."""
        with ExitStack() as stack:
            queries = []
            for _ in steps:
                queries = queries or stack.enter_context(self.running("0 seconds"))
                for query in queries:
                    query.processAllAvailable()
                yield

    def running(self, interval: str) -> AbstractContextManager[list[StreamingQuery]]:
        """Return a context manager that runs all queries with a processing-time trigger of ``interval``."""
        return self._started(self._producers + self._consumers, processingTime=interval)

    def run_until(
        self, stop_event: Event, interval: str, monitor: QueryMonitor | None = None
    ) -> None:
        """Run until ``stop_event`` is set, calling ``monitor`` with the queries several times a second.

        If any query terminates early, stop the others and raise its error.
        """
        with self.running(interval) as queries:
            while not stop_event.is_set() and all(query.isActive for query in queries):
                if monitor:
                    monitor(queries)
                time.sleep(_POLL_SECONDS)
            for query in queries:
                if not query.isActive:
                    query.awaitTermination()

    def _add(self, stage: list[_Query], query: _Query) -> None:
        if any(
            query.name == existing.name
            for existing in self._producers + self._consumers
        ):
            raise ValueError(
                f"two queries named {query.name!r} would share one checkpoint"
            )
        stage.append(query)

    @contextmanager
    def _started(
        self, queries: Sequence[_Query], **trigger_options: str | bool
    ) -> Iterator[list[StreamingQuery]]:
        with ExitStack() as stack:
            active_queries = []
            # Each query copies the session config when it starts.
            with session_settings(self.spark, self._settings()):
                for query in queries:
                    checkpoint_path = f"{self.folder}/checkpoints/{query.name}"
                    active_queries.append(
                        query.writer.trigger(**trigger_options).start(
                            checkpointLocation=checkpoint_path
                        )
                    )
                    stack.callback(query.stop, active_queries[-1])
            yield active_queries

    def _settings(self) -> dict[str, str]:
        defaults = _STREAM_DEFAULTS | (
            _LOCAL_DEFAULTS if Folder(self.spark, self.folder).is_local() else {}
        )
        unset_defaults = {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }
        shuffle_partitions = self._parallelism or get_shuffle_partitions(self.spark)
        return {
            **unset_defaults,
            **_REQUIRED,
            "spark.sql.shuffle.partitions": str(shuffle_partitions),
        }
