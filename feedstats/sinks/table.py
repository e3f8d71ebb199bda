"""A Parquet table with idempotent writes."""

import hashlib
import re
import uuid
from collections import defaultdict
from collections.abc import Sequence
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    lit,
    max_by,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from feedstats.folders import Folder
from feedstats.operators.groups import MAX_BROADCAST_ROWS, null_safe_join
from feedstats.session import empty_frame, literal_array

# Every read lists and merges all active loads, so streaming sinks should stay within this limit.
MAX_LOADS = 30

_COMMIT = "commit"
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")

# Locks are keyed by table path, because a job's queries access the same table from multiple threads.
_commit_locks: defaultdict[str, Lock] = defaultdict(Lock)
_compaction_locks: defaultdict[str, Lock] = defaultdict(Lock)


class _Load(NamedTuple):
    """A committed write covering ``span`` commit log positions, ending at ``place``. Compactions have an empty label."""

    place: int
    span: int
    attempt: int
    folder: str
    label: str

    @classmethod
    def of(cls, marker: str) -> "_Load":
        *numeric_fields, folder, label = marker.split("-", 4)
        return cls(*map(int, numeric_fields), folder, label)

    @property
    def marker(self) -> str:
        return "-".join(map(str, self))


class Table:
    """A table written in labelled loads, such as a daily import or a streaming micro-batch.

    Each write goes to a new folder and becomes visible once its marker is created in ``_commits``. Reusing a label
    replaces the earlier write at the same commit log position, so retries never duplicate rows and failures never
    lose data. With a ``key``, loads are upserts: readers see the row from the latest load containing each key. Keys
    must be unique within a load. Files are sorted by ``order_by`` so filters on those columns can skip most pages.

    With ``max_loads``, recent loads are compacted whenever the limit is exceeded. Only one process may compact a
    table, and a label should then only be reused with identical rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        max_loads: int | None = None,
        order_by: Sequence[str] = (),
    ):
        self.path = path
        self._spark = spark
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._key = list(key)
        self._partition_by = list(partition_by)
        self._max_loads = max_loads
        self._order_by = list(order_by)
        self._root = Folder(spark, path)
        self._markers = self._root / "_commits"
        self._retired = self._root / "_superseded"

    def write(self, df: DataFrame, label: str, replace: bool = False) -> None:
        """Append or upsert rows, or overwrite the entire table if ``replace`` is set."""
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        folder = self._write_files(df)
        with _commit_locks[self.path]:
            loads = _list_loads(self._markers)
            if existing_load := _find_load(loads, label):
                load = existing_load._replace(
                    attempt=existing_load.attempt + 1, folder=folder
                )
            else:
                position = loads[-1].place + 1 if loads else 1
                load = _Load(position, position if replace else 1, 0, folder, label)
            (self._markers / load.marker).touch()
        if (
            self._max_loads
            and len(_get_active_loads(sorted([*loads, load]))) > self._max_loads
        ):
            self.compact(self._max_loads)

    def labels(self) -> list[str]:
        """Return the labels of all loads ever committed, oldest first."""
        return list(
            dict.fromkeys(
                load.label
                for load in _list_loads(self._markers, self._retired)
                if load.label
            )
        )

    def next_label(self, prefix: str) -> str:
        """Return the next sequential label for ``prefix``. The result is stable until that load is committed."""
        committed_count = sum(
            label.rpartition("-")[0] == prefix for label in self.labels()
        )
        return f"{prefix}-{committed_count}"

    def read(
        self,
        before: str | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Read the current snapshot of the table.

        A job that derives a load from this table should pass that load's label as ``before``. It then reads the
        snapshot preceding that load, on both the first attempt and any retries.

        The other arguments are applied before loads are merged. ``matching`` filters rows with a semi join on all
        of its columns and should contain distinct rows. ``where`` is pushed down to the scan; on a keyed table, if it
        matches a row it must also match that row's later versions. ``columns`` selects columns in addition to the key.
        Without ``matching``, reading multiple loads eagerly scans their keys to find those that need merging.
        """
        column_names = [
            name
            for name in self._schema.names
            if not columns or name in (*self._key, *columns)
        ]
        return self._merged(
            _get_active_loads(_list_loads(self._markers), before),
            column_names,
            matching,
            where,
        )

    def compact(self, max_loads: int = 1) -> None:
        """Merge loads until at most ``max_loads`` remain.

        Unless needed to meet the limit, a load is only rewritten once the combined span of later loads reaches its
        own. Write amplification therefore grows logarithmically with the length of the table's history.
        """
        with _compaction_locks[self.path]:
            with _commit_locks[self.path]:
                loads = _list_loads(self._markers)
            active = _get_active_loads(loads)
            if len(active) <= max_loads:
                return
            eligible_indices = (
                index
                for index, load in enumerate(active)
                if load.span <= active[-1].place - load.place
            )
            to_merge = active[min(next(eligible_indices, len(active)), max_loads - 1) :]
            folder = self._write_files(self._merged(to_merge, self._schema.names))
            (
                self._markers
                / _Load(
                    active[-1].place, sum(load.span for load in to_merge), 0, folder, ""
                ).marker
            ).touch()
            # Archive superseded markers to keep the directory listing small for every read and write.
            for load in set(loads) - set(active):
                (self._markers / load.marker).move_to(
                    self._retired.make() / load.marker
                )

    def superseded(self) -> list[str]:
        """Return the names of ``commit=`` folders that readers no longer need. Deletion is left to the table owner.

        Folders replaced by the latest load are excluded, since a retry of that load would read them.
        """
        loads = _list_loads(self._markers, self._retired)
        needed = {
            *_get_active_loads(loads),
            *(
                load
                for label in self.labels()[-1:]
                for load in _get_active_loads(loads, label)
            ),
        }
        return [
            load.folder
            for load in loads
            if load not in needed and load.place < loads[-1].place
        ]

    def _write_files(self, df: DataFrame) -> str:
        folder = uuid.uuid4().hex
        df = df.select(*self._schema.names)
        if self._order_by:
            df = df.sortWithinPartitions(*self._partition_by, *self._order_by)
        if self._partition_by:
            writer = df.withColumn(_COMMIT, lit(folder)).write.partitionBy(
                *self._partition_by, _COMMIT
            )
            # Nothing is overwritten. Unlike append, dynamic overwrite gives each concurrent writer its own staging directory.
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, mode="overwrite"
            )
        else:
            df.write.parquet(f"{self.path}/{_COMMIT}={folder}")
        return folder

    def _merged(
        self,
        loads: Sequence[_Load],
        columns: list[str],
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        # Use explicit paths to avoid listing superseded folders.
        partition_glob = "".join(f"{column}=*/" for column in self._partition_by)
        paths = [
            path
            for load in loads
            for path in self._root.glob(f"{partition_glob}{_COMMIT}={load.folder}")
        ]
        if not paths:
            return empty_frame(self._spark, self._schema).select(*columns)
        reader = self._spark.read.schema(
            StructType(list(self._schema)).add(_COMMIT, "string")
        )
        df = reader.option("basePath", self.path).parquet(*paths)
        if where is not None:
            df = df.filter(where)
        if matching is not None:
            df = null_safe_join(df, matching, matching.columns, "left_semi")
        if not self._key or len(loads) == 1:
            return df.select(*columns)
        return (
            self._latest(df, loads, columns)
            if matching is not None
            else self._latest_of_all(df, loads, columns)
        )

    def _latest_of_all(
        self, df: DataFrame, loads: Sequence[_Load], columns: list[str]
    ) -> DataFrame:
        """Deduplicate by key. Most keys are unique, so shuffle only the duplicates if their hashes fit in a broadcast."""
        df = df.withColumn("_hash", xxhash64(*self._key))
        hash_counts = df.groupBy("_hash").count()
        duplicate_hashes = (
            hash_counts.filter("count > 1")
            .select("_hash")
            .limit(MAX_BROADCAST_ROWS + 1)
            .toArrow()
        )
        if len(duplicate_hashes) == 0:
            return df.select(*columns)
        if len(duplicate_hashes) > MAX_BROADCAST_ROWS:
            return self._latest(df, loads, columns)
        broadcast_hashes = broadcast(self._spark.createDataFrame(duplicate_hashes))
        deduplicated = self._latest(
            df.join(broadcast_hashes, "_hash", "left_semi"), loads, columns
        )
        return (
            df.join(broadcast_hashes, "_hash", "left_anti")
            .select(*columns)
            .union(deduplicated)
        )

    def _latest(
        self, df: DataFrame, loads: Sequence[_Load], columns: list[str]
    ) -> DataFrame:
        values = struct(*(name for name in columns if name not in self._key))
        commit_order = array_position(
            literal_array((load.folder for load in loads), "string"), col(_COMMIT)
        )
        # The hash does not change the grouping, but it short-circuits most comparisons in the sort-based aggregation.
        grouped = df.groupBy(xxhash64(*self._key), *self._key)
        return (
            grouped.agg(max_by(values, commit_order).alias("_row"))
            .select(*self._key, "_row.*")
            .select(*columns)
        )


def job_label(name: str, folder: str) -> str:
    """Build a load label for tables shared by multiple jobs. Only runs in the same job folder get the same label."""
    return f"{name}-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"


def _list_loads(*marker_folders: Folder) -> list[_Load]:
    return sorted(
        {_Load.of(name) for folder in marker_folders for name in folder.names()}
    )


def _find_load(loads: Sequence[_Load], label: str | None) -> _Load | None:
    return next((load for load in reversed(loads) if load.label == label), None)


def _get_active_loads(loads: Sequence[_Load], before: str | None = None) -> list[_Load]:
    """Return non-superseded loads, oldest first, considering only those preceding the load labelled ``before``."""
    cutoff, active = _find_load(loads, before), []
    for load in reversed(loads):
        if (not cutoff or load.place < cutoff.place) and (
            not active or load.place <= active[-1].place - active[-1].span
        ):
            active.append(load)
    return active[::-1]
