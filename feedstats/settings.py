"""Settings shared by the backfill and the streaming jobs."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import SparkSession

from feedstats.folders import new_work_dir
from feedstats.operators.documents import Ids
from feedstats.operators.summaries import Windowing
from feedstats.sinks.store import ConsoleEchoSink, DocumentSink, DocumentStore
from feedstats.sources.tables import ArchivedFeeds, InputTables


@dataclass(frozen=True)
class JobSettings:
    """Storage locations and runtime options for a job.

    ``folder`` is the working directory for checkpoints, the quarantine and output tables. Rerunning a job with the
    same directory resumes it. By default, each run uses a new directory under ``spark.checkpoint.dir``. ``store`` is
    the document store path, by default inside ``folder``. Set ``from_archive`` to read the data directory as a JSON
    Lines archive instead of tables.

    ``parallelism`` is the number of shuffle and state partitions of a stream; it cannot change after the first run.
    A replay is split into micro-batches of about ``rows_per_delivery`` rows, unless ``deliveries`` specifies the batch
    count or the boundary timestamps. ``echo`` prints a few documents from each batch.
    """

    folder: str | None = None
    store: str | None = None
    from_archive: bool = False
    windowing: Windowing = Windowing()
    ids: Ids = Ids.SOURCE
    parallelism: int | None = None
    rows_per_delivery: int = 50_000_000
    deliveries: int | tuple[datetime, ...] | None = None
    echo: bool = False

    def in_folder(self, spark: SparkSession, job_name: str) -> "JobSettings":
        """Return these settings, with a new working directory for the job if ``folder`` is unset."""
        return (
            self if self.folder else replace(self, folder=new_work_dir(spark, job_name))
        )

    def inputs(self, spark: SparkSession, data_dir: str) -> InputTables:
        return (ArchivedFeeds if self.from_archive else InputTables)(spark, data_dir)

    def document_store(self, spark: SparkSession) -> DocumentStore:
        return DocumentStore(spark, self.store or f"{self.folder}/store")

    def sink(
        self, spark: SparkSession, destination: DocumentSink | None = None
    ) -> DocumentSink:
        """Return ``destination`` (default: the document store), wrapped with console output if ``echo`` is set."""
        destination = destination or self.document_store(spark)
        return ConsoleEchoSink(destination) if self.echo else destination
