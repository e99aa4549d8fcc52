"""Tests for the crossover strategy, imported signals and reporting, using hand-checkable cases."""

from datetime import date
from itertools import pairwise, repeat
from pathlib import Path

import numpy as np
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
from tickerloom.operators import crossover, report, strategies
from tickerloom.operators.run_history import window_consistency
from tickerloom.operators.signals import bars_with_signals, is_scored
from tickerloom.queries import runs

DAYS = weekdays(8)
SHORT = {"fast": 2, "slow": 3}


@pytest.fixture(scope="module")
def swings(spark):
    return prices(spark, A=[10, 10, 12, 15, 12, 9, 12, 15])


def test_signal_applies_to_next_bar_return(swings):
    backtest_df = crossover.crossover_backtest(swings, **SHORT)
    assert column(backtest_df, "signal") == [0, 0, 1, 1, 1, 0, 0, 1]
    assert column(backtest_df, "equity") == pytest.approx(
        [None, 1, 1, 1.25, 1, 0.75, 0.75, 0.75]
    )


@pytest.mark.parametrize(
    ("start", "expected"),
    [
        (None, [("A", 1.5, 0.75, 4 / 6, 6, DAYS[2], False)]),
        (DAYS[3], [("A", 1.25, 0.75, 0.6, 5, DAYS[3], False)]),
        (date(2030, 1, 1), []),
    ],
)
def test_start_date_trims_window_without_changing_signal(
    spark, swings, start, expected
):
    start_dates_df = table(spark, "start_dates", [("A", start)])
    assert_same_rows(
        crossover.crossover_summary(swings, start_dates_df, **SHORT), expected
    )


def test_crossover_trades_and_current_signal(swings):
    assert_same_rows(
        crossover.crossover_trades(swings, **SHORT),
        [("A", DAYS[2], DAYS[5], 3, 0.75), ("A", DAYS[7], None, 0, 1.0)],
    )
    assert_same_rows(
        crossover.current_signals(swings, **SHORT),
        [("A", DAYS[7], 13.5, 12.0, 1, DAYS[7], 1)],
    )
    assert_same_rows(
        crossover.fresh_crosses(swings, **SHORT),
        [("A", DAYS[7], 15.0, 13.5, 12.0, 1, True)],
    )


def test_constant_price_produces_no_signal(spark):
    flat_prices_df = prices(
        spark, **{f"T{cents}": [cents / 100] * 230 for cents in (7, 1999, 3333, 987654)}
    )
    assert set(column(crossover.crossover_backtest(flat_prices_df), "signal")) == {0}


def test_fast_window_must_be_shorter_than_slow_window(swings):
    with pytest.raises(ValueError, match="shorter"):
        crossover.crossover_backtest(swings, fast=3, slow=3)


def test_only_common_window_gives_equal_backtest_lengths(spark):
    prices_df = prices(spark, A=random_walk(1255, 1))
    signals_df = table(
        spark, "imported_signals", [("A", day, 1, 0) for day in weekdays(1255)[699:]]
    )
    aligned_df = strategies.strategy_results(
        strategies.strategy_summary(prices_df, signals_df)
    )
    common_window_df = strategies.common_window_results(
        strategies.common_window_returns(prices_df, signals_df)
    )
    assert column(aligned_df, "n_days", "strategy_name") == [556, 554, 556, 554]
    assert column(common_window_df, "n_days", "strategy_name") == [554] * 4
    for results_df, expected in ((aligned_df, False), (common_window_df, True)):
        consistency_df = window_consistency(
            results_df.withColumn("run_date", F.current_date())
        )
        assert consistency_df.head().same_window is expected


def test_timing_skill_distinguishes_perfect_from_random_signals(spark):
    closes = random_walk(700, seed=5)
    perfect_signals = [
        int(next_close > close) for close, next_close in pairwise(closes)
    ]
    random_signals = (
        np.random.default_rng(6).integers(2, size=len(perfect_signals)).tolist()
    )
    signals_df = table(
        spark,
        "imported_signals",
        list(zip(repeat("A"), weekdays(700), perfect_signals, random_signals)),
    )
    returns_df = strategies.common_window_returns(prices(spark, A=closes), signals_df)
    skill = collect_by_key(strategies.timing_skill(returns_df), "strategy_name")
    assert skill["logistic_regression"].t_statistic > 20
    assert abs(skill["random_forest"].t_statistic) < 3


def test_trimming_early_history_preserves_indicators_on_scored_rows(spark):
    prices_df = prices(
        spark, A=random_walk(500, seed=7), UNCALLED=random_walk(300, seed=8)
    )
    signals_df = table(
        spark, "imported_signals", [("A", day, 1, 0) for day in weekdays(50)]
    )
    full_df, trimmed_df = (
        strategies.with_strategies(
            bars_with_signals(prices_df, signals_df, whole_history)
        )
        for whole_history in (True, False)
    )
    assert trimmed_df.count() == 200 + 50
    assert_same_rows(
        trimmed_df.filter(is_scored()), full_df.filter(is_scored()), tolerance=0
    )


def expected_lines(record):
    def format_number(name, scale=1, decimals=2):
        return "nan" if record[name] is None else f"{record[name] * scale:.{decimals}f}"

    def format_strategy(prefix):
        multiple = format_number(f"{prefix}_multiple")
        exposure = format_number(f"{prefix}_exposure", 100, 1)
        return f"{multiple}x  (in market {exposure}%)"

    fields = [
        ("Total Return (5y):", format_number("total_return") + "%"),
        ("Avg Daily Return:", format_number("avg_daily_return") + "%"),
        ("Daily Volatility:", format_number("daily_volatility") + "%"),
        ("Sharpe Ratio (ann.):", format_number("sharpe_ratio")),
        ("Max Drawdown:", format_number("max_drawdown") + "%"),
        ("Beats benchmark return:", record.beats_return),
        ("Beats benchmark Sharpe:", record.beats_sharpe),
        ("  Buy and hold:", format_number("buy_hold_multiple") + "x"),
        ("  MA crossover:", format_strategy("crossover")),
        ("  Random forest:", format_strategy("rf")),
        ("  Logistic regression:", format_strategy("lr")),
        ("  Actual up days:", format_number("base_rate", 100, 1) + "%"),
    ]
    lines = [f"{label:24}{value}" for label, value in fields]
    lines[7:7] = [
        "",
        f"Backtest window: {record.n_days} days from {record.window_start}",
    ]
    return lines[:11] if record.base_rate is None else lines


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_report_lines_match_formatted_ticker_report(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        (record.ticker, line_no, text)
        for record in runs.ticker_report(spark, data_dir).collect()
        for line_no, text in enumerate(expected_lines(record), start=1)
    ]
    assert_same_rows(runs.report_lines(spark, data_dir), expected)


def test_written_report_groups_lines_by_ticker(spark, small_dir, tmp_path):
    report_df = runs.ticker_report(spark, small_dir)
    report.report_text(report_df).write.text(f"{tmp_path}/report")
    text = "".join(map(Path.read_text, sorted(tmp_path.glob("report/part-*"))))
    blocks = (
        "\n".join([row.ticker, *expected_lines(row)])
        for row in sorted(report_df.collect())
    )
    assert text == "".join(f"{block}\n\n" for block in blocks)
