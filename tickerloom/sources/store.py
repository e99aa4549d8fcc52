"""Persistent storage for cached prices and each run's metrics and backtest results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.cluster import run_in_parallel
from tickerloom.functions.aggregates import alias_columns
from tickerloom.sources.keyed_table import KeyedTable, TableSpec
from tickerloom.sources.schemas import (
    BAR_KEY,
    BIGINT,
    INPUT_SCHEMAS,
    TIMESTAMP_NTZ,
    schema,
)

PRICES = TableSpec(
    "prices",
    INPUT_SCHEMAS["prices"],
    key=BAR_KEY,
    revision=schema(fetched_at=TIMESTAMP_NTZ, feed_id=BIGINT),
    series="ticker",
)
METRIC_SNAPSHOTS = TableSpec(
    "metric_snapshots",
    INPUT_SCHEMAS["metric_snapshots"],
    key=("ticker", "run_date"),
    series="ticker",
)
BACKTEST_RESULTS = TableSpec(
    "backtest_results",
    INPUT_SCHEMAS["backtest_results"],
    key=("run_date", "ticker", "strategy_name"),
)
REJECTED_DELIVERIES = TableSpec(
    "rejected_deliveries", INPUT_SCHEMAS["price_feed"], ("feed_id",)
)

HISTORY_TABLES = (PRICES.name, METRIC_SNAPSHOTS.name, BACKTEST_RESULTS.name)


class Store:
    """The three history tables and the rejected feed rows stored under ``folder``.

    Only raw provider prices are persisted. Returns and growth are derived at read time,
    so they can't go stale when a bar is corrected.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.prices = KeyedTable(spark, folder, PRICES)
        self.metric_snapshots = KeyedTable(spark, folder, METRIC_SNAPSHOTS)
        self.backtest_results = KeyedTable(spark, folder, BACKTEST_RESULTS)
        self.rejected_deliveries = KeyedTable(spark, folder, REJECTED_DELIVERIES)
        self.tables = {
            table.spec.name: table
            for table in (self.prices, self.metric_snapshots, self.backtest_results)
        }

    def create(self) -> Store:
        """Create any missing history tables. Idempotent, so every job can call it at startup."""
        for table in self.tables.values():
            table.create()
        return self

    def load(self, **dfs_by_table: DataFrame) -> Store:
        """Bulk-load the named tables from sources that use the same primary keys.

        Keys aren't checked for duplicates. Use a regular upsert if the input may contain any.
        """
        load_tasks = [
            partial(self.tables[name].upsert, df, keys_are_distinct=True)
            for name, df in dfs_by_table.items()
        ]
        run_in_parallel(self.spark, *load_tasks)
        return self

    def profile(self) -> DataFrame:
        """Return one row per stored column, with its null count and its table's row count."""
        prices, metrics, results = map(_profile_table, self.tables.values())
        return prices.unionByName(metrics).unionByName(results)


def _profile_table(table: KeyedTable) -> DataFrame:
    column_stats = [
        F.struct(
            *alias_columns(
                table_name=F.lit(table.spec.name),
                column_name=F.lit(name),
                is_key=F.lit(name in table.spec.key),
                n_rows=F.count("*"),
                n_nulls=F.count("*") - F.count(name),
            )
        )
        for name in table.spec.schema.names
    ]
    return (
        table.read()
        .agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
    )
