"""Base classes for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfscout.sources.files import KEEP_OLD_FILES
from shelfscout.sources.table_folder import TableFolder
from shelfscout.sources.tables import SCHEMAS


class StreamJob(ABC):
    """A job that watches a landing folder and stores its checkpoint under ``folder``.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID, so ``apply`` must
    be idempotent. State is kept in stored tables rather than bounded by a watermark, because these jobs
    must stay correct however late a row arrives.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def source(self, landing_dir: str) -> DataFrame:
        """Return a streaming DataFrame over the landing folder."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its results."""

    def start(self, landing_dir: str, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (such as '1 minute'), or by default with ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.source(landing_dir)
            .writeStream.foreachBatch(self.apply)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, landing_dir: str) -> None:
        """Process everything that has landed since the last run, then stop."""
        self.start(landing_dir).awaitTermination()


class FeedJob(StreamJob):
    """A job that streams listing snapshots from Parquet files and stores its tables next to its checkpoint."""

    def source(self, landing_dir: str) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS["listing_snapshots"]).options(
            **KEEP_OLD_FILES
        )
        return reader.parquet(landing_dir, recursiveFileLookup=True)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def table(self, name: str) -> TableFolder:
        return TableFolder(self.spark, f"{self.folder}/{name}")
