"""Tests for returns, metrics and benchmark comparisons, using manually verifiable cases."""

import statistics
from datetime import date
from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_by_key,
    column,
    prices,
    random_walk,
    table,
    weekdays,
)
from tickerloom.functions.timeline import BY_TICKER
from tickerloom.operators import benchmark, metrics
from tickerloom.operators.crossover import crossover_backtest
from tickerloom.operators.drawdowns import drawdown_episodes, drawdown_series
from tickerloom.operators.features import technical_indicators
from tickerloom.operators.returns import price_history
from tickerloom.sources.periods import period_start


@pytest.fixture(scope="module")
def five_tickers(spark):
    return prices(
        spark,
        ZIG=[100, 110, 99, 118.8],
        GAP=[100, 50, 60],
        FLAT=[10, 10, 10],
        ONE=[7],
        BENCH=[100, 101, 103, 104],
    )


def test_performance_metrics_match_known_values(five_tickers):
    assert_same_rows(
        metrics.performance_metrics(five_tickers),
        [
            ("ZIG", 4, 18.8, 6.666667, 15.275252, 6.928203, -10.0),
            ("GAP", 3, -40.0, -15.0, 49.497475, -4.810702, 0.0),
            ("FLAT", 3, 0.0, 0.0, 0.0, None, 0.0),
            ("ONE", 1, 0.0, None, None, None, None),
            ("BENCH", 4, 4.0, 1.317024, 0.574510, 36.391184, 0.0),
        ],
        tolerance=1e-6,
    )


def test_null_metric_never_beats_benchmark(five_tickers):
    comparison_df = benchmark.compare_to_benchmark(five_tickers, "BENCH")
    assert_same_rows(
        comparison_df.select("ticker", "beats_return", "beats_sharpe"),
        [
            ("ZIG", True, False),
            *((ticker, False, False) for ticker in ("GAP", "FLAT", "ONE")),
        ],
    )


@pytest.mark.parametrize(
    "compare", [benchmark.compare_to_benchmark, benchmark.compare_on_shared_dates]
)
def test_benchmark_without_valid_close_raises(spark, compare):
    with pytest.raises(benchmark.MissingBenchmarkError):
        compare(prices(spark, A=[1, 2], BENCH=[None, nan]), "BENCH")


def test_returns_skip_bars_without_valid_close(spark):
    history_df = price_history(prices(spark, A=[10, None, nan, inf, 12, 0, 3, 6]))
    assert column(history_df, "daily_return") == pytest.approx([None, 0.2, -1, None, 1])
    assert column(history_df, "growth") == pytest.approx([None, 1.2, 0, None, 0])


def test_returns_reset_at_start_date(spark):
    start_dates_df = table(spark, "start_dates", [("A", weekdays(3)[1])])
    history_df = price_history(
        prices(spark, A=[10, 12, 15], B=[1]), start_dates_df, tickers=["A"]
    )
    assert column(history_df, "daily_return") == [None, 0.25]


def test_drawdown_episodes_match_known_values(spark):
    dates = weekdays(9)
    assert_same_rows(
        drawdown_episodes(prices(spark, A=[500, 100, 100, 80, 80, 100, 120, 0, 90])),
        [
            ("A", dates[2], dates[3], dates[5], -20.0, 2),
            ("A", dates[6], dates[8], None, -25.0, 1),
        ],
    )


def test_rolling_sharpe_ratio_is_null_for_constant_returns(spark):
    rolling_df = metrics.rolling_metrics(
        prices(spark, A=[1.05**day for day in range(255)])
    )
    assert column(rolling_df, "sharpe_ratio") == [None] * 3


@pytest.mark.parametrize("rows", [2, 24, 25, 26, 75, 113])
def test_blockwise_window_frames_match_pandas_rolling(spark, rows):
    closes = random_walk(400, rows)
    closes[130], closes[140] = None, 1e15
    df = BY_TICKER.with_trailing_means(
        prices(spark, A=closes), "close_price", {"avg": rows}
    )
    df = BY_TICKER.with_trailing_moments(df, "close_price", rows)
    actual = df.orderBy("trade_date").toPandas()
    windows = pd.Series(closes, dtype=float).rolling(rows)
    np.testing.assert_allclose(actual["avg"], windows.apply(np.mean), rtol=1e-13)
    np.testing.assert_allclose(actual["mean"], windows.apply(np.mean), rtol=1e-13)
    np.testing.assert_allclose(
        actual["deviation"], windows.apply(pd.Series.std), rtol=1e-9
    )


def test_short_window_stddev_matches_pandas_rolling(spark):
    closes = (
        random_walk(60, 1) + [1e9 + 0.1] * 15 + [None] + random_walk(20, 2, start=1e-6)
    )
    df = BY_TICKER.with_short_deviation(
        prices(spark, A=closes), "close_price", 10, "spread"
    )
    expected = pd.Series(closes, dtype=float).rolling(10).apply(statistics.stdev)
    np.testing.assert_allclose(
        np.array(column(df, "spread"), float), expected, rtol=1e-12
    )


@pytest.mark.parametrize(
    "operator",
    [
        drawdown_series,
        metrics.rolling_metrics,
        crossover_backtest,
        technical_indicators,
    ],
)
def test_operators_have_no_lookahead_bias(spark, operator):
    prices_df = prices(spark, A=random_walk(400, 1))
    before_cutoff = F.col("trade_date") < weekdays(400)[330]
    assert_same_rows(
        operator(prices_df).where(before_cutoff),
        operator(prices_df.where(before_cutoff)),
        0,
    )


def test_final_growth_and_deepest_drawdown_match_performance_metrics(spark):
    prices_df = prices(spark, A=random_walk(300, 2))
    summary = collect_by_key(metrics.performance_metrics(prices_df), "ticker")["A"]
    final_growth = column(price_history(prices_df), "growth")[-1]
    assert 100 * (final_growth - 1) == pytest.approx(summary.total_return)
    assert column(drawdown_episodes(prices_df), "depth", "depth")[0] == pytest.approx(
        summary.max_drawdown
    )


@pytest.mark.parametrize(
    ("period", "start"),
    [
        ("5d", date(2024, 3, 26)),
        ("2wk", date(2024, 3, 17)),
        ("1mo", date(2024, 2, 29)),
        ("6mo", date(2023, 9, 30)),
        ("5y", date(2019, 3, 31)),
        ("ytd", date(2024, 1, 1)),
        ("max", None),
    ],
)
def test_period_start(period, start):
    assert period_start(period, date(2024, 3, 31)) == start


def test_invalid_period_raises():
    with pytest.raises(ValueError, match="not a period"):
        period_start("5 years", date(2024, 3, 31))
