"""Base classes for streaming jobs: output location, checkpointing and query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerloom.session import temporary_defaults
from tickerloom.sources.keyed_table import KeyedTable, TableSpec

# Use RocksDB for state that grows with the number of tickers, to keep it on disk and off the heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoints under ``folder``.

    After a crash, Spark replays the uncommitted micro-batch. All jobs write by upsert, so a replay
    neither loses nor duplicates rows.
    """

    output_mode: ClassVar[str] = "update"

    # Default Spark settings for this job's query; values set on the session take precedence.
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        self.spark = spark
        self.progress_folder = f"{folder}/_progress/{name}"

    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch produced by :meth:`plan`."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query from its checkpoint, with a trigger ``interval`` such as ``1 minute``.

        Without an interval, the query processes all available input and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.plan(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.progress_folder)
            .trigger(**trigger)
            .foreachBatch(self.save)
        )
        # A query copies the session settings at startup, so they can be restored afterwards.
        with temporary_defaults(stream_df.sparkSession, self.settings):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all input available since the last checkpoint, then stop."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()


class TableJob(StreamJob):
    """A job that maintains a single output table defined by ``spec``."""

    spec: ClassVar[TableSpec]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, self.spec.name)
        self.table = KeyedTable(spark, folder, self.spec).create()

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the rows updated in this micro-batch. A stateful plan emits each key once."""
        self.table.upsert(batch_df, keys_are_distinct=True)
