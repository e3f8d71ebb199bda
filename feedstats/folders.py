"""Job working directories and basic file operations on the cluster's shared file system."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A path on any Hadoop-compatible file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority, for non-Spark readers."""
        return self._files.makeQualified(self._hadoop_path).toUri().toString()

    def is_local(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def make(self) -> "Folder":
        self._files.mkdirs(self._hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            path.rpartition("/")[2]
            for path in self._paths(self._files.listStatus(self._hadoop_path))
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match the glob pattern."""
        return self._paths(self._files.globStatus((self / pattern)._hadoop_path))

    def touch(self) -> None:
        """Create an empty file at the path."""
        self._files.create(self._hadoop_path).close()

    def write_bytes(self, content: bytes) -> None:
        stream = self._files.create(self._hadoop_path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _paths(self, statuses: object) -> list[str]:
        if statuses is None:
            return []
        # Concatenate in the JVM: one Py4J call per entry would make a long-running stream slower with every batch.
        jvm = self._spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        return jvm.scala.Predef.genericWrapArray(paths).mkString("\n").splitlines()


def get_shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may do without one. It gets a temporary folder that lasts as long as the process.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{_get_local_root().name}"


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Return a unique working directory path under the shared root."""
    return f"{get_shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write the DataFrame to the shared directory as Parquet and read it back, so it is computed only once.

    Unlike a cache, the copy survives executor loss and does not need to be unpersisted.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="feedstats-", ignore_cleanup_errors=True)
