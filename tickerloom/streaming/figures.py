"""Per-ticker summaries updated from the feed using the same operators as the batch jobs."""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.models.pooled import load_logistic, score_logistic
from tickerloom.operators.crossover import SLOW_BARS, fresh_crosses
from tickerloom.operators.features import (
    LOOKBACK_BARS,
    is_forecast_row,
    with_indicators,
)
from tickerloom.operators.metrics import METRICS, performance_metrics
from tickerloom.operators.returns import filter_usable_bars
from tickerloom.sources.keyed_table import TableSpec
from tickerloom.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    STRING,
    schema,
)
from tickerloom.sources.versions import latest_first_window
from tickerloom.streaming.history import BatchTickers, HistoryJob


class TickerSummaryJob(HistoryJob):
    """Maintains one summary row per ticker, recomputed for the tickers in each micro-batch.

    If a correction leaves a ticker without a summary, its row is deleted.
    """

    # Lookback length in bars per ticker; None uses the full history.
    newest_bars: ClassVar[int | None] = None

    @abstractmethod
    def figures(self, bars: DataFrame) -> DataFrame:
        """Compute at most one summary row per ticker from ``bars``."""

    def update(self, tickers: BatchTickers) -> None:
        """Recompute and upsert the summary rows for the given tickers."""
        bars = filter_usable_bars(tickers.of(self.bars))
        if self.newest_bars:
            row_num = F.row_number().over(
                latest_first_window(["ticker"], ["trade_date"])
            )
            bars = bars.withColumn("age", row_num).filter(
                F.col("age") <= self.newest_bars
            )
        summaries = tickers.rows.join(self.figures(bars), "ticker", "left")
        self.table.upsert(summaries, keys_are_distinct=True)


class LiveMetrics(TickerSummaryJob):
    """Maintains each ticker's return and risk metrics over all bars received so far."""

    spec = TableSpec(
        "live_metrics",
        schema(ticker=STRING, n_bars=BIGINT, **dict.fromkeys(METRICS, DOUBLE)),
        key=("ticker",),
        required="n_bars",
    )

    def figures(self, bars: DataFrame) -> DataFrame:
        """Compute performance metrics over each ticker's full history."""
        return performance_metrics(bars)


class LiveCrossover(TickerSummaryJob):
    """Maintains each ticker's latest close, moving averages, signal and crossover flag."""

    newest_bars = SLOW_BARS + 1
    spec = TableSpec(
        "live_crossover",
        schema(
            ticker=STRING,
            trade_date=DATE,
            close_price=DOUBLE,
            ma_fast=DOUBLE,
            ma_slow=DOUBLE,
            signal=INT,
            crossed=BOOLEAN,
        ),
        key=("ticker",),
        required="trade_date",
    )

    def figures(self, bars: DataFrame) -> DataFrame:
        """Detect crossovers by comparing the signals of the two latest bars."""
        return fresh_crosses(bars)


class LiveDirection(TickerSummaryJob):
    """Predicts each ticker's next-day direction with the logistic model at ``model_path``."""

    newest_bars = LOOKBACK_BARS
    spec = TableSpec(
        "live_direction",
        schema(ticker=STRING, trade_date=DATE, up_probability=DOUBLE, lr_signal=INT),
        key=("ticker",),
        required="trade_date",
    )

    def __init__(self, spark: SparkSession, folder: str, model_path: str) -> None:
        super().__init__(spark, folder)
        self.model = load_logistic(spark, model_path)

    def figures(self, bars: DataFrame) -> DataFrame:
        """Score each ticker's latest bar if all its features are present."""
        return score_logistic(
            with_indicators(bars).filter(is_forecast_row()), self.model
        )
