"""Tests for the physical plan properties that determine performance at scale."""

import math
import re
from datetime import date

import pytest

from tests.support import assert_same_rows, bars, random_walk, write_tables
from tickerloom import cluster
from tickerloom.operators.freshness import price_freshness
from tickerloom.operators.metrics import performance_metrics
from tickerloom.operators.ranked_portfolio import ranked_portfolio
from tickerloom.operators.returns import price_history
from tickerloom.plans import refresh
from tickerloom.plans.analysis import run_analysis
from tickerloom.queries.catalog import all_queries
from tickerloom.queries.common import NOW, TODAY, create_scratch_store
from tickerloom.session import temporary_settings
from tickerloom.sources.buckets import BucketSpec
from tickerloom.sources.tables import read_table

QUERIES = all_queries()

SINGLE_SHUFFLE_QUERIES = """
    performance_metrics benchmark_comparison drawdown_series drawdown_episodes
    trailing_period_metrics rolling_year_metrics crossover_backtest crossover_summary
    current_crossover_signals crossover_trades crossover_parameter_sweep
    crossover_walk_forward_tuning technical_indicators build_features walk_forward_folds
    standardize_features signal_backtest signal_summary signal_accuracy strategy_results
    common_window_results strategy_risk_metrics transaction_cost_results
    missed_gains_avoided_losses ticker_report strategy_leaderboard latest_metrics
""".split()

JOIN_QUERIES = """
    load_prices price_freshness price_restatements repair_price_basis aligned_crossover_summary
    model_history_gate window_consistency strategy_win_rates growth_comparison risk_comparison
    watchlist_portfolio_metrics watchlist_correlations near_twin_search
""".split()

FITS_WITHOUT_RETURNS = """
    walk_forward_calibration walk_forward_coefficients walk_forward_logistic walk_forward_forest
""".split()


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SINGLE_SHUFFLE_QUERIES)
def test_query_has_single_shuffle_and_no_python_udfs(large, small_dir, plan_of, name):
    plan = plan_of(QUERIES[name](large, small_dir))
    assert re.findall(r"Exchange (\w+)\((\w+)", plan) == [
        ("hashpartitioning", "ticker")
    ]
    assert not re.search("Python|Pandas|Arrow|SinglePartition", plan)


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_joins_avoid_broadcast_cartesian_and_single_partition(
    large, small_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](large, small_dir))
    assert not re.search("Broadcast|Cartesian|SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["watchlist_correlations", "watchlist_portfolio_metrics"]
)
def test_watchlist_plans_have_bounded_shuffles_and_scans(
    large, small_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](large, small_dir))
    assert plan.count("Exchange") <= 8 and plan.count("FileScan") <= 3


def test_single_start_date_is_pushed_down_to_scan(large, small_dir, plan_of):
    history_df = price_history(read_table(large, small_dir, "prices"), date(2024, 1, 2))
    pushed_filters = plan_of(history_df).partition("PushedFilters")[2]
    assert "GreaterThanOrEqual(trade_date,2024-01-02)" in pushed_filters
    assert history_df.where(
        "trade_date = '2024-01-02' AND daily_return IS NOT NULL"
    ).isEmpty()


def test_metrics_use_column_pruning_and_predicate_pushdown(large, small_dir, plan_of):
    plan = plan_of(QUERIES["performance_metrics"](large, small_dir))
    assert (
        "ReadSchema: struct<ticker:string,trade_date:date,close_price:double>" in plan
    )
    assert "PushedFilters: [IsNotNull(close_price)" in plan


def test_feed_is_partially_deduplicated_before_first_shuffle(large, small_dir, plan_of):
    plan = plan_of(QUERIES["read_prices"](large, small_dir))
    assert re.search(r"WindowGroupLimit .* 1, Partial", plan[plan.rindex("Exchange") :])


def test_yearly_ranking_applies_group_limit_before_shuffle(large, small_dir, plan_of):
    plan = plan_of(QUERIES["top_sharpe_by_year"](large, small_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_merge_on_read_shares_shuffle_with_analysis(large, small_dir, plan_of):
    prices_table = create_scratch_store(large, small_dir, "prices").prices
    prices_table.upsert(read_table(large, small_dir, "prices"))
    assert plan_of(performance_metrics(prices_table.read())).count("Exchange") == 1
    assert "EqualTo(ticker,BENCH)" in plan_of(
        price_history(prices_table.read(), tickers=["BENCH"])
    )


@pytest.mark.parametrize("compacts", [False, True])
def test_bucketed_store_is_analysed_without_shuffle(
    large, small_dir, plan_of, compacts
):
    store = create_scratch_store(large, small_dir, "prices")
    prices_df = read_table(large, small_dir, "prices")
    if compacts:
        store.prices.compact()
    assert "Exchange" not in plan_of(performance_metrics(store.prices.read()))
    single_ticker_df = price_history(store.prices.read(), tickers=["BENCH"])
    assert "SelectedBucketsCount: 1 out of" in plan_of(single_ticker_df)

    store.prices.upsert(prices_df.where("trade_date >= '2025-06-01'"))
    metrics_df = performance_metrics(store.prices.read())
    assert re.findall("Exchange|Bucketed: true", plan_of(metrics_df)) == [
        "Bucketed: true",
        "Exchange",
    ]
    assert_same_rows(metrics_df, performance_metrics(prices_df))


def test_refresh_preserves_store_bucketing(large, sample_dir, plan_of):
    store = create_scratch_store(large, sample_dir, "prices")
    store.prices.compact()
    feed_df, watchlists_df = (
        read_table(large, sample_dir, name) for name in ("price_feed", "watchlists")
    )
    history_df = price_history(
        refresh.refresh_prices(store, feed_df, watchlists_df, NOW)
    )
    assert plan_of(history_df).index("Bucketed: true") < plan_of(history_df).index(
        "Exchange"
    )
    assert_same_rows(history_df, QUERIES["refresh_prices"](large, sample_dir))


def test_run_with_explicit_tickers_prunes_buckets(large, small_dir, plan_of, tmp_path):
    store = create_scratch_store(large, small_dir, "prices")
    feed_df = read_table(large, small_dir, "price_feed")
    store.prices.compact()
    run = run_analysis(
        store,
        feed_df,
        ["BENCH"],
        str(tmp_path),
        benchmark="BENCH",
        run_at=NOW,
        stop_after="prices",
    )
    assert "SelectedBucketsCount: 1 out of" in plan_of(run.served_bars())


def test_stale_tickers_are_broadcast_only_below_threshold(
    large, small_dir, plan_of, monkeypatch
):
    feed_df, prices_df = (
        read_table(large, small_dir, name) for name in ("price_feed", "prices")
    )
    freshness_df = price_freshness(feed_df, prices_df, NOW)
    broadcast_df = refresh.stale_downloads(feed_df, freshness_df, "5y", TODAY)
    monkeypatch.setattr(refresh, "MAX_BROADCAST_BYTES", 10)
    shuffled_df = refresh.stale_downloads(feed_df, freshness_df, "5y", TODAY)
    assert "Broadcast" in plan_of(broadcast_df)
    assert "Broadcast" not in plan_of(shuffled_df)
    assert plan_of(shuffled_df).index("Join") < plan_of(shuffled_df).index(
        "WindowGroupLimit"
    )
    assert_same_rows(broadcast_df, shuffled_df)


def test_basis_repair_shuffles_bars_by_ticker_only_once(
    large, small_dir, plan_of, monkeypatch
):
    plans, original_write = [], BucketSpec.write

    def capture_plan_and_write(bucket_spec, df, *args):
        plans.append(plan_of(bucket_spec.align(df)))
        original_write(bucket_spec, df, *args)

    monkeypatch.setattr(BucketSpec, "write", capture_plan_and_write)
    repair_plan = plan_of(QUERIES["repair_price_basis"](large, small_dir))
    (versions_plan,) = plans
    assert versions_plan.count("Exchange") == 2 and versions_plan.count("FileScan") == 3
    assert repair_plan.count("Bucketed: true") == 3


@pytest.fixture
def one_ticker_dir(tmp_path):
    return write_tables(tmp_path, prices=bars("A", random_walk(720, 1)))


def test_repartitions_explicitly_when_shuffle_partition_count_is_high(
    large, one_ticker_dir, plan_of, monkeypatch
):
    num_tasks = 3 * large.sparkContext.defaultParallelism
    monkeypatch.setattr(cluster, "tasks_for_input", lambda df: num_tasks)
    with temporary_settings(
        large, {"spark.sql.shuffle.partitions": str(10 * num_tasks)}
    ):
        plan = plan_of(QUERIES["build_features"](large, one_ticker_dir))
    assert re.findall(r"Exchange .* (\d+)\), (\w+)", plan) == [
        (str(num_tasks), "REPARTITION_BY_NUM")
    ]


def test_candidates_and_holdings_are_sorted_in_bounded_partitions(
    large, one_ticker_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(cluster, "tasks_for_input", lambda df: 77)
    prices_df = read_table(large, one_ticker_dir, "prices")
    forecasts_df = prices_df.selectExpr("*", "volume / 2000 AS chance", "0.01D AS gain")
    plan = re.sub(r"#\d+L?", "", plan_of(ranked_portfolio(forecasts_df, "chance")))
    assert re.findall(r"hashpartitioning\((.*), 77\), REP", plan) == [
        "ticker",
        "trade_date, band",
    ]


@pytest.mark.parametrize("name", FITS_WITHOUT_RETURNS)
def test_unused_returns_are_pruned_before_model_fitting(
    large, one_ticker_dir, plan_of, name
):
    (fit_node,) = re.findall(
        "FlatMapGroupsInArrow.*", plan_of(QUERIES[name](large, one_ticker_dir))
    )
    assert "volume_change" in fit_node and "daily_return" not in fit_node
