"""Shared settings for the built-in queries."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from tickerloom.cluster import new_scratch_path
from tickerloom.sources.store import Store
from tickerloom.sources.tables import read_table

BENCHMARK = "BENCH"
NOW = datetime(2025, 6, 30, 18)
TODAY = NOW.date()

# Pooled models train on data before this date; the final year is held out.
HOLDOUT_START = date(2024, 7, 1)


def create_scratch_store(spark: SparkSession, data_dir: str, *tables: str) -> Store:
    """Create a store in the scratch directory and load the given input tables into it."""
    store = Store(spark, new_scratch_path(spark, "store")).create()
    return store.load(**{table: read_table(spark, data_dir, table) for table in tables})
