"""Small test cases with hand-calculated results, independent of the SQL statements."""

import math
from datetime import date

import pytest

from tests.support import (
    LAST_DAY,
    assert_same_rows,
    bars,
    collect_by_key,
    column,
    days_ago,
    make_feed_rows,
    prices,
    table,
    weekdays,
)
from tickerloom.models import logistic
from tickerloom.models.folds import Schedule, standardize_by_fold
from tickerloom.models.pooled import train_logistic
from tickerloom.models.walk_forward import LOGISTIC_LEARNERS, walk_forward
from tickerloom.operators import (
    crossover_tuning,
    market,
    metrics,
    quality,
    run_history,
    strategies,
)
from tickerloom.operators.benchmark import compare_on_shared_dates
from tickerloom.operators.crossover import window_curves
from tickerloom.operators.features import FEATURES, label_correlations
from tickerloom.operators.signals import signal_accuracy

ANNUALISATION_FACTOR = math.sqrt(252)


def make_features_df(spark, values, labels):
    """Build features for one ticker: the first takes ``values`` and the rest are constant."""
    rows = [
        ("A", day, float(value), *[7.0] * 5, label)
        for day, value, label in zip(weekdays(len(values)), values, labels)
    ]
    return spark.createDataFrame(rows, ["ticker", "trade_date", *FEATURES, "label"])


def make_backtest_results_df(spark, rows):
    return table(spark, "backtest_results", [(*row, 10, LAST_DAY) for row in rows])


@pytest.fixture(scope="module")
def timed_days(spark):
    """Daily returns of a strategy: long for +10% and -20%, flat for +25% and -50%, long for +10%."""
    days = zip(weekdays(5), [0.1, -0.2, 0.25, -0.5, 0.1], [1, 1, 0, 0, 1])
    rows = [
        ("A", "rule", day, change, held, change * held) for day, change, held in days
    ]
    columns = [
        "ticker",
        "strategy_name",
        "trade_date",
        "daily_return",
        "held",
        "strategy_return",
    ]
    return spark.createDataFrame(rows, columns)


def test_each_fold_is_standardized_on_its_own_training_rows(spark):
    # Values 1 and 3 have mean 2 and stddev 1; adding 5 and 7 gives mean 4 and stddev sqrt(5).
    scaled_df = standardize_by_fold(
        make_features_df(spark, [1, 3, 5, 7, 9], [0] * 5), Schedule(2, 2)
    )
    assert column(scaled_df, FEATURES[0]) == pytest.approx([3, 5, math.sqrt(5)])
    assert column(scaled_df, FEATURES[1]) == [0, 0, 0]
    assert column(scaled_df, "cut") == [2, 2, 4]


def test_feature_and_label_correlation(spark):
    rows = collect_by_key(
        label_correlations(make_features_df(spark, [1, 3, 5, 7], [0, 0, 1, 1])),
        "feature",
    )
    assert rows[FEATURES[0]][2:] == pytest.approx((4, 0.5, 6, 2, 2 / math.sqrt(5)))
    assert rows[FEATURES[1]].correlation is None


def test_fit_is_flagged_as_not_converged_at_iteration_limit(spark, monkeypatch):
    df = make_features_df(spark, range(12), [0, 1, 0, 0, 1, 0, 1, 1, 0, 1, 1, 1])
    assert (
        column(walk_forward(df, LOGISTIC_LEARNERS, Schedule(10, 5)), "lr_converged")
        == [True] * 2
    )
    monkeypatch.setattr(logistic, "MAX_PASSES", 1)
    assert (
        column(walk_forward(df, LOGISTIC_LEARNERS, Schedule(10, 5)), "lr_converged")
        == [False] * 2
    )
    with pytest.warns(UserWarning, match="did not converge"):
        assert not train_logistic(df).converged


def test_trailing_period_metrics_ignore_earlier_bars(spark):
    days = [
        date(2025, 3, 28),
        date(2025, 5, 29),
        date(2025, 5, 30),
        date(2025, 6, 2),
        LAST_DAY,
    ]
    prices_df = table(spark, "prices", bars("A", [1, 50, 100, 200, 150], days=days))
    rows = collect_by_key(
        metrics.trailing_period_metrics(prices_df, LAST_DAY, [1, 3]), "months"
    )
    assert (rows[1].n_bars, rows[1].first_date, rows[1].total_return) == (
        3,
        days[2],
        50,
    )
    assert (rows[1].avg_daily_return, rows[1].max_drawdown) == (37.5, -25)
    assert (rows[3].n_bars, rows[3].first_date, rows[3].total_return) == (
        4,
        days[1],
        200,
    )


def test_month_end_snapshots_have_no_lookahead(spark):
    days = [date(2025, 1, 2), date(2025, 1, 30), date(2025, 3, 3)]
    df = metrics.month_end_metrics(
        table(spark, "prices", bars("A", [100, 120, 96], days=days))
    )
    expected = [
        ("A", date(2025, 1, 31), 20.0, 20.0, None, None, 0.0),
        ("A", date(2025, 3, 31), -4.0, 0.0, 20 * math.sqrt(2), 0.0, -20.0),
    ]
    assert_same_rows(df, expected)


def test_yearly_sharpe_ranking_breaks_ties_by_ticker(spark):
    # For returns of 10% and 30%, the mean is sqrt(2) times the standard deviation.
    steady, volatile = [100, 110, 143], [100, 90, 117]
    prices_df = prices(
        spark, B=steady, A=steady, C=volatile, FLAT=[1, 1, 1], SHORT=[1, 9]
    )
    sharpe = math.sqrt(2) * ANNUALISATION_FACTOR
    expected = [(2025, 1, "A", sharpe, 2), (2025, 2, "B", sharpe, 2)]
    assert_same_rows(
        metrics.top_sharpe_by_year(prices_df, places=2, min_returns=2), expected
    )


def test_benchmark_comparison_skips_unmatched_dates(spark):
    prices_df = prices(spark, M=[1, 100, 999, 110, 99], A=[50, None, 60, 48])
    (row,) = compare_on_shared_dates(prices_df, "M").collect()
    actual = (
        row.n_days,
        row.total_return,
        row.benchmark_return,
        row.beta,
        row.correlation,
    )
    assert actual == pytest.approx((3, -4, -1, 2, 1))


def test_window_curves_use_signal_from_before_window_start(spark):
    start_dates_df = table(spark, "start_dates", [("A", weekdays(3)[0])])
    curves_df = window_curves(
        prices(spark, A=[8, 10, 20, 15, 30]), start_dates_df, fast=1, slow=2
    )
    assert column(curves_df, "signal") == [1, 0, 1]
    assert column(curves_df, "crossover_equity") == [2, 1.5, 1.5]
    assert column(curves_df, "buy_hold_equity") == [2, 1.5, 3]


def test_parameter_sweep_evaluates_all_pairs_after_longest_warm_up(spark):
    # At the close of 18, the 2-day moving average is 19 but the 3-day average is only 16.
    df = crossover_tuning.parameter_sweep(
        prices(spark, A=[8, 10, 20, 18, 36]), [(1, 2), (1, 3)]
    )
    assert_same_rows(
        df, [("A", 1, 2, 1.8, 3.6, 2 / 3, 3), ("A", 1, 3, 1.8, 3.6, 1.0, 3)]
    )


def test_tuning_selects_prior_year_best_pair_even_if_it_underperforms(spark):
    days = weekdays(4, date(2024, 12, 31)) + [date(2025, 1, 2)]
    prices_df = table(spark, "prices", bars("A", [8, 10, 20, 18, 36], days=days))
    result_df = crossover_tuning.walk_forward_tuning(
        prices_df, [(1, 2), (1, 3)], min_past_days=2
    )
    assert_same_rows(result_df, [("A", 2025, 1, 2, 1.8, 1.0, 2.0, 1)])


def test_results_by_market_regime(spark):
    days = weekdays(200, date(2024, 12, 31)) + [date(2025, 3, 3), date(2025, 6, 2)]
    ticker_rows = bars("A", [100] * 199 + [200, 300, 150], days=days)
    prices_df = table(
        spark, "prices", ticker_rows + bars("M", [100, 106, 103], days=days[-3:])
    )
    expected = [
        ("A", "unknown", 1, 1.0, 2.0, 1.0),
        ("A", "rising", 1, 1.5, 1.5, 1.0),
        ("A", "sideways", 1, 0.5, 0.5, 1.0),
    ]
    assert_same_rows(market.crossover_by_regime(prices_df, "M"), expected)


def test_breadth_excludes_benchmark_and_rates_only_tickers_with_enough_history(spark):
    flat = [10] * 199
    prices_df = prices(
        spark, UP=[*flat, 15], DOWN=[*flat, 8], SAME=[3, 3], NEW=[1], M=[1, 9]
    )
    latest_row = collect_by_key(market.market_breadth(prices_df, "M"), "trade_date")[
        LAST_DAY
    ]
    assert latest_row[1:] == pytest.approx((4, 1, 1, 0.1, 2, 0.5))


def test_confusion_matrix_counts(spark):
    predictions_and_labels = [(1, 1), (1, 1), (1, 0), (0, 0), (0, 1)]
    rows = [("A", prediction, 0, label) for prediction, label in predictions_and_labels]
    scored_df = spark.createDataFrame(
        rows, ["ticker", "lr_signal", "rf_signal", "label"]
    )
    expected = [
        ("A", "logistic_regression", 2, 1, 1, 1, 0.6, 2 / 3, 0.6),
        ("A", "random_forest", 0, 0, 2, 3, 0.4, None, 0.6),
    ]
    assert_same_rows(signal_accuracy(scored_df), expected)


def test_strategy_risk_uses_zero_returns_when_out_of_market(timed_days):
    # The strategy returns are 0.1, -0.2, 0, 0 and 0.1, with mean 0 and variance 0.06 / 4.
    expected = [("A", "rule", 5, 100 * math.sqrt(0.015), 0.0, -20.0)]
    assert_same_rows(strategies.strategy_risk(timed_days), expected)


def test_every_position_change_incurs_transaction_cost(timed_days):
    expected = [("A", "rule", 100, 3, 0.968, 0.968 * 0.99**3)]
    assert_same_rows(strategies.results_after_costs(timed_days, [100]), expected)


def test_days_out_of_market(timed_days):
    assert_same_rows(
        strategies.days_out_of_market(timed_days), [("A", "rule", 2, 1, 1, 1.25, 0.5)]
    )


def test_latest_metrics_include_change_from_previous_snapshot(spark):
    snapshots = [
        ("A", days_ago(9), 1.0, 1.0, 1.0, 0.0),
        ("A", days_ago(2), 10.0, 2.0, math.nan, -5.0),
        ("A", LAST_DAY, 12.5, 3.0, 0.7, -6.0),
        ("B", days_ago(9), 4.0, None, 0.1, 0.0),
    ]
    expected = [
        (*snapshots[2], days_ago(2), 2.5, None),
        (*snapshots[3], None, None, None),
    ]
    latest_df = run_history.latest_metrics(table(spark, "metric_snapshots", snapshots))
    assert_same_rows(latest_df, expected)


def test_win_rates_count_only_comparable_tickers(spark):
    multiples = {"A": (1.0, 1.5), "B": (2.0, 2.0), "C": (3.0, 1.0), "D": (None, 9.0)}
    rows = [
        (ticker, LAST_DAY, name, multiple, 1.0)
        for ticker, pair in multiples.items()
        for name, multiple in zip(("buy_and_hold", "rule"), pair)
    ]
    expected = [(LAST_DAY, "rule", 3, 1, 1, 1 / 3, -0.5)]
    assert_same_rows(
        run_history.win_rates(make_backtest_results_df(spark, rows)), expected
    )


def test_exposure_return_relation_with_perfect_correlation(spark):
    rows = [
        ("A", days_ago(1), "rule", 99.0, 0.0),
        ("A", days_ago(1), "buy_and_hold", 1.0, 1.0),
    ]
    for ticker, exposure in {"A": 0.2, "B": 0.4, "C": 0.9}.items():
        rows += [(ticker, LAST_DAY, "buy_and_hold", 2.0, 1.0)]
        rows += [(ticker, LAST_DAY, "rule", 1 + exposure, exposure)]
    relation_df = run_history.exposure_return_relation(
        make_backtest_results_df(spark, rows)
    )
    assert_same_rows(relation_df, [("rule", 3, 0.5, 0.75, 0.5, 1.0)])


def test_feed_audit_counts_duplicate_invalid_rows_once(spark):
    # The rows are deliberately invalid.
    rows = bars("A", [5, -1, math.nan], [0, None, 3])
    rows += [
        ("A", None, 5.0, 4.0, 6.0, 5.0, 1),
        ("A", LAST_DAY, 5.0, 6.0, 4.0, 5.0, -2),
    ]
    feed_rows = make_feed_rows(rows, LAST_DAY, 1)
    audit_df = quality.audit_feed(table(spark, "price_feed", feed_rows + feed_rows[:2]))
    assert_same_rows(audit_df, [("A", 7, 2, 3, 1, 2, 1, 2, 1)])


def test_missing_bar_gap_spans_weekends_and_holidays(spark):
    days = weekdays(8)
    df = prices(
        spark, M=[1, 1, None, 1, 1, 1, 1, 1], A=[1, None, None, None, 1, None, None, 1]
    )
    expected = [("A", days[1], days[3], 2), ("A", days[5], days[6], 2)]
    assert_same_rows(
        quality.missing_bar_gaps(df.union(prices(spark, LATE=[1])), "M"), expected
    )
