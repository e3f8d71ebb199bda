"""Replays retained rows as a stream in their original arrival order."""

import math
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timedelta
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lpad, percentile_approx, pmod, xxhash64

from feedstats.folders import Folder
from feedstats.functions.clock import epoch_micros
from feedstats.operators.ordered import SLICE, Slicer
from feedstats.schemas import CLOCK
from feedstats.session import literal_array
from feedstats.settings import JobSettings
from feedstats.sinks.table import Table
from feedstats.streaming.intake import FeedStream
from feedstats.streaming.job import StreamJob

_DELIVERY = "delivery"
_END_OF_TIME = "TIMESTAMP_NTZ '9999-01-01 00:00:00'"


class Replay:
    """Partitions rows by ``time`` into deliveries and moves them, one at a time, into a stream's source folder.

    Spark's file source orders files by modification time, which is unrelated to their contents. Each delivery
    therefore covers a time range in any number of files, and rows with equal timestamps stay together. Rows in
    ``sentinel_df`` go into the last delivery. A replay recreated in the same job folder resumes where it stopped.
    It raises ``ValueError`` if the input has changed, since the affected windows may already have closed.
    """

    def __init__(
        self,
        df: DataFrame,
        time: str,
        settings: JobSettings,
        sentinel_df: DataFrame | None = None,
    ):
        self._spark = df.sparkSession
        self._schema = df.schema
        self._ending = sentinel_df
        self._waiting = Folder(self._spark, f"{settings.folder}/replay/waiting")
        self._inbox = Folder(self._spark, f"{settings.folder}/replay/inbox").make()
        replay_df = (
            df
            if sentinel_df is None
            else df.unionByName(sentinel_df, allowMissingColumns=True)
        )
        if not (self._waiting / "_CUT").exists():
            deliveries_df = _assign_deliveries(
                replay_df, time, _compute_delivery_boundaries(df, time, settings)
            )
            deliveries_df.write.mode("overwrite").partitionBy(_DELIVERY).parquet(
                self._waiting.path
            )
            (self._waiting / "_CUT").touch()
        elif compute_fingerprint(replay_df) != compute_fingerprint(
            self._all_deliveries()
        ):
            raise ValueError(
                f"the input has changed since the replay in {settings.folder} began; use a new folder"
            )

    def stream(self) -> DataFrame:
        """Return a stream of the rows in past and future deliveries."""
        return self._spark.readStream.schema(self._schema).parquet(
            self._inbox.path, recursiveFileLookup=True
        )

    def run(
        self, job: StreamJob, after_each: Callable[[], None] = lambda: None
    ) -> None:
        """Run the job on each delivery in order, stopping it once midway and restarting it from its checkpoints."""
        steps = self.steps()
        for phase in (islice(steps, len(self._undelivered()) // 2), steps):
            for _ in job.run_in_steps(phase):
                after_each()

    def steps(self) -> Iterator[None]:
        """Release one delivery per step. If none are pending, yield steps that let an interrupted run finish."""
        pending_deliveries = self._undelivered()
        for name in pending_deliveries:
            (self._waiting / name).move_to(
                self._inbox / name.removeprefix(f"{_DELIVERY}=")
            )
            yield
        if not pending_deliveries:
            yield
            yield from self._end_again()

    def _undelivered(self) -> list[str]:
        return [
            name for name in self._waiting.names() if name.startswith(f"{_DELIVERY}=")
        ]

    def _all_deliveries(self) -> DataFrame:
        paths = self._waiting.glob(f"{_DELIVERY}=*") + self._inbox.glob("[0-9]*")
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _end_again(self) -> Iterator[None]:
        """Redeliver the sentinel rows, at most once.

        A restarted query runs no batch without new input, even if it still has closed windows to emit.
        """
        staging_folder = self._waiting / "ending"
        target_folder = self._inbox / "ending"
        if self._ending is not None and not target_folder.exists():
            self._ending.write.parquet(staging_folder.path, mode="overwrite")
            staging_folder.move_to(target_folder)
            yield


class FeedReplay(FeedStream):
    """A feed job that replays retained rows. A final clock tick far in the future closes all windows."""

    def __init__(self, raw_df: DataFrame, feeds: Sequence[str], settings: JobSettings):
        sentinel_df = raw_df.sparkSession.sql(
            f"SELECT '{CLOCK}' AS feed, 0L AS seq, {_END_OF_TIME} AS arrival_time"
        )
        self.replay = Replay(raw_df, "arrival_time", settings, sentinel_df)
        super().__init__(self.replay.stream(), feeds, settings)

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        data_dir: str,
        feeds: Sequence[str],
        settings: JobSettings,
    ) -> "FeedReplay":
        """Create a full replay of the given feeds from ``data_dir``."""
        settings = settings.in_folder(spark, "-".join(("stream", *feeds)))
        return cls(settings.inputs(spark, data_dir).raw(*feeds), feeds, settings)

    def run(self) -> None:
        """Process all remaining deliveries."""
        self.replay.run(self)

    def result_of(
        self, add_queries: Callable[..., Table], **options: object
    ) -> DataFrame:
        """Register a job's queries, run the replay to completion and read the job's output table."""
        table = add_queries(self, **options)
        self.run()
        return table.read()


def compute_fingerprint(df: DataFrame) -> str:
    """Return an order-independent checksum of the rows as a hex string."""
    hash_sum = df.agg(F.sum(xxhash64(*df.columns).cast("decimal(38, 0)"))).first()[0]
    return f"{int(hash_sum or 0) % 2**64:016x}"


def _compute_delivery_boundaries(
    df: DataFrame, time: str, settings: JobSettings
) -> list[int]:
    """Return the start time of each delivery after the first, in epoch microseconds."""
    if isinstance(settings.deliveries, Sequence):
        return sorted(
            (boundary - datetime(1970, 1, 1)) // timedelta(microseconds=1)
            for boundary in settings.deliveries
        )
    # The midway restart needs at least two deliveries.
    num_deliveries = settings.deliveries or max(
        math.ceil(df.count() / settings.rows_per_delivery), 2
    )
    probabilities = literal_array(
        (i / num_deliveries for i in range(1, num_deliveries + 1)), "double"
    )
    (upper_bounds,) = df.agg(
        percentile_approx(epoch_micros(time), probabilities, 100 * num_deliveries)
    ).first()
    return [bound + 1 for bound in (upper_bounds or [])[:-1]]


def _assign_deliveries(
    df: DataFrame, time: str, boundaries: Sequence[int]
) -> DataFrame:
    """Assign rows to deliveries and rebalance each delivery to about one file per core, regardless of input order."""
    delivery_id = lpad(col(SLICE).cast("string"), len(str(len(boundaries))), "0").alias(
        _DELIVERY
    )
    salt = pmod(
        F.hash(*df.columns), lit(df.sparkSession.sparkContext.defaultParallelism)
    )
    salted_df = (
        Slicer.at(epoch_micros(time), boundaries)
        .apply(df)
        .select(*df.columns, delivery_id, salt.alias("_lane"))
    )
    return salted_df.hint("rebalance", _DELIVERY, "_lane").drop("_lane")
