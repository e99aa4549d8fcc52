"""Ingest the provider's export files into a price table, a quarantine table and a load log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.cluster import cached, run_in_parallel
from tickerloom.sources import export_files
from tickerloom.sources.keyed_table import KeyedTable, TableSpec
from tickerloom.sources.schemas import (
    BAR_KEY,
    BIGINT,
    DATE,
    INPUT_SCHEMAS,
    INT,
    STRING,
    schema,
)

EXPORTED_PRICES = TableSpec(
    "exported_prices",
    INPUT_SCHEMAS["prices"],
    key=BAR_KEY,
    revision=schema(file_id=BIGINT, line_no=INT),
    series="ticker",
)
QUARANTINE = TableSpec(
    "quarantine",
    schema(file_id=BIGINT, line_no=INT, reason=STRING, line_text=STRING),
    key=export_files.LINE_KEY,
)
LOAD_LOG = TableSpec(
    "load_log",
    schema(
        file_id=BIGINT,
        n_lines=BIGINT,
        n_skipped=BIGINT,
        n_good=BIGINT,
        n_rejected=BIGINT,
        first_date=DATE,
        last_date=DATE,
    ),
    key=("file_id",),
)


class ExportLoader:
    """Loads export files into the price, quarantine and load log tables under ``folder``.

    Each bar records its source file and line number, so loads are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.prices = KeyedTable(spark, folder, EXPORTED_PRICES).create()
        self.quarantine = KeyedTable(spark, folder, QUARANTINE).create()
        self.load_log = KeyedTable(spark, folder, LOAD_LOG).create()

    def load_folder(self, landing_dir: str) -> ExportLoader:
        """Load every export file under ``landing_dir``."""
        return self.load(export_files.read_export_text(self.spark, landing_dir))

    def load(self, text: DataFrame) -> ExportLoader:
        """Load complete export files from their raw lines, exactly as read."""
        with cached(export_files.parse_lines(export_files.number_lines(text))) as lines:
            run_in_parallel(
                self.spark,
                lambda: self.prices.upsert(export_files.exported_bars(lines)),
                lambda: self.quarantine.upsert(export_files.rejected_lines(lines)),
            )
            self.load_log.upsert(export_files.load_log(lines))
        return self
