"""Streaming price ingestion. These jobs are stateless, as each stored bar records its revision."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.plans.ingest import ExportLoader
from tickerloom.plans.refresh import merge_feed
from tickerloom.sources.store import Store
from tickerloom.streaming.job import StreamJob


class PriceUpserts(StreamJob):
    """Merges a stream of feed rows into the store at ``folder``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, "price_upserts")
        self.store = Store(spark, folder).create()

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the micro-batch's bars and quarantine its invalid rows."""
        merge_feed(self.store, batch_df)


class FileIngest(StreamJob):
    """Ingests lines from ``export_files.stream_export_text`` as new files arrive."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, "file_ingest")
        self.tables = ExportLoader(spark, folder)

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        """Load the micro-batch's files into the price, quarantine and load log tables."""
        self.tables.load(batch_df)
