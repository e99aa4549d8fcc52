"""Streaming aggregations that use Spark's built-in partial aggregation and state store."""

from datetime import datetime

from pyspark.sql import DataFrame

from tickerloom.cluster import INPUT_BYTES_PER_TASK
from tickerloom.operators.freshness import FreshnessRule, summarize_deliveries
from tickerloom.operators.run_history import averages_per_run
from tickerloom.sources.keyed_table import TableSpec
from tickerloom.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    STRING,
    TIMESTAMP_NTZ,
    schema,
)
from tickerloom.streaming.job import LARGE_STATE_SETTINGS, TableJob


class LiveFreshness(TableJob):
    """Tracks each ticker's distinct date count and data freshness from a stream of feed rows."""

    # Limit partition size: Spark sorts a task's entire input to collect dates for many tickers.
    settings = {
        **LARGE_STATE_SETTINGS,
        "spark.sql.files.maxPartitionBytes": str(INPUT_BYTES_PER_TASK),
    }
    spec = TableSpec(
        "delivery_status",
        schema(
            ticker=STRING,
            n_rows=BIGINT,
            latest_date=DATE,
            last_fetched_at=TIMESTAMP_NTZ,
        ),
        key=("ticker",),
    )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate the feed rows per ticker."""
        return summarize_deliveries(stream_df)

    def status(self, now: datetime, rule: FreshnessRule = FreshnessRule()) -> DataFrame:
        """Add ``is_fresh`` at read time, since a ticker can go stale without any new input."""
        return self.table.read().withColumn("is_fresh", rule.is_met(now))


class LiveStrategyAverages(TableJob):
    """Maintains each run's strategy averages from a stream of backtest results."""

    spec = TableSpec(
        "strategy_averages",
        schema(
            run_date=DATE,
            strategy_name=STRING,
            avg_return=DOUBLE,
            avg_exposure=DOUBLE,
            n_tickers=BIGINT,
        ),
        key=("run_date", "strategy_name"),
    )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate the results per run and strategy."""
        return averages_per_run(stream_df)
