"""Upsert daily snapshots of metrics and backtest results into the history tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.metrics import month_end_metrics
from tickerloom.sources.store import Store


def snapshot_metrics(store: Store, metrics: DataFrame, run_date: date) -> None:
    """Upsert each ticker's metrics for ``run_date``. The mean daily return is not stored."""
    store.metric_snapshots.upsert(metrics.withColumn("run_date", F.lit(run_date)))


def snapshot_results(store: Store, results: DataFrame, run_date: date) -> None:
    """Upsert strategy results for ``run_date``, leaving that date's other strategies unchanged."""
    store.backtest_results.upsert(results.withColumn("run_date", F.lit(run_date)))


def backfill_metrics(store: Store, prices: DataFrame) -> None:
    """Backfill metric snapshots as of each historical month end."""
    store.metric_snapshots.upsert(month_end_metrics(prices))
