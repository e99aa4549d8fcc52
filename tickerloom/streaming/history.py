"""Streaming jobs that process the full history of the tickers in each micro-batch.

Drawdown can't be updated incrementally when a past close is corrected; it needs the full series.
Each job therefore stores bars in its own keyed table, bucketed by ticker. A micro-batch appends
only its own rows and reads back only the affected tickers.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.cluster import cached
from tickerloom.operators.features import indicator_inputs
from tickerloom.sources.feed import DELIVERY_ORDER, latest_deliveries
from tickerloom.sources.keyed_table import KeyedTable, TableSpec
from tickerloom.sources.schemas import (
    BAR_KEY,
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    STRING,
    schema,
)
from tickerloom.sources.store import PRICES
from tickerloom.streaming.job import TableJob

BARS = TableSpec(
    "bars",
    schema(
        ticker=STRING,
        trade_date=DATE,
        close_price=DOUBLE,
        volume=BIGINT,
        has_all_prices=BOOLEAN,
    ),
    key=BAR_KEY,
    revision=PRICES.revision,
    series="ticker",
)

# Up to this many tickers are pushed down as an IN filter, which prunes buckets and row groups.
MAX_NAMED_TICKERS = 200


class BatchTickers:
    """The distinct tickers in a micro-batch."""

    def __init__(self, deliveries: DataFrame) -> None:
        self.rows = deliveries.select("ticker").distinct()
        self.names = [row.ticker for row in self.rows.take(MAX_NAMED_TICKERS + 1)]

    def of(self, table: KeyedTable) -> DataFrame:
        """Read ``table`` filtered to these tickers, including its revision columns."""
        df = table.read(with_revision=True)
        if len(self.names) <= MAX_NAMED_TICKERS:
            return df.filter(F.col("ticker").isin(self.names))
        return df.join(self.rows, "ticker", "left_semi")


class HistoryJob(TableJob):
    """A job that stores the latest version of each bar and derives its output from that history."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.state_folder = f"{folder}/{self.spec.name}_state"
        self.bars = KeyedTable(spark, self.state_folder, BARS).create()

    @abstractmethod
    def update(self, tickers: BatchTickers) -> None:
        """Update the output table from the given tickers' bars. Must be idempotent."""

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the micro-batch into the bar history, then update the affected tickers."""
        bars = latest_deliveries(batch_df).select(
            *BAR_KEY, *indicator_inputs(), *DELIVERY_ORDER
        )
        with cached(bars) as deliveries:
            tickers = BatchTickers(deliveries)
            if tickers.names:
                self.bars.upsert(deliveries, keys_are_distinct=True)
                self.update(tickers)
