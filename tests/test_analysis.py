"""End-to-end tests for the analysis run: metrics, outputs and resume behaviour."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LAST_DAY,
    assert_same_rows,
    bars,
    collect_by_key,
    make_feed_rows,
    random_walk,
    collect_rows,
    table,
)
from tickerloom.models.walk_forward import walk_forward
from tickerloom.operators.benchmark import MissingBenchmarkError, compare_to_benchmark
from tickerloom.operators.crossover import crossover_summary
from tickerloom.operators.features import FEATURES, build_features
from tickerloom.operators.freshness import FreshnessRule
from tickerloom.operators.metrics import performance_metrics
from tickerloom.operators.signals import backtest_signals, summarize_signals
from tickerloom.operators.strategies import (
    aligned_metrics,
    common_window_returns,
    common_window_results,
)
from tickerloom.plans import analysis, refresh, snapshots
from tickerloom.plans.analysis import run_analysis
from tickerloom.queries import prices, runs
from tickerloom.sources.schemas import BAR_COLUMNS
from tickerloom.sources.store import Store

STALE = bars("STALE", random_walk(900, 1))
FRESH = bars("FRESH", random_walk(720, 2))
MARKET = bars("MARKET", random_walk(300, 3))


class AnalysisHarness:
    """Runs analyses on a test store with one stale ticker and history beyond the run's period."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, Path(folder)
        self.store().load(prices=table(spark, "prices", STALE[:-30] + FRESH))

    def store(self):
        return Store(self.spark, f"{self.folder}/store")

    def run(
        self,
        delivered=STALE + MARKET,
        tickers=("STALE", "FRESH", "UNKNOWN"),
        **overrides,
    ):
        defaults = {"benchmark": "MARKET", "period": "1y", "use_models": False}
        return run_analysis(
            self.store(),
            table(self.spark, "price_feed", make_feed_rows(delivered, LAST_DAY, 1)),
            tickers,
            f"{self.folder}/output",
            run_at=datetime(2025, 6, 30, 18),
            **(defaults | overrides),
        )

    def contents(self):
        return [
            sorted(collect_rows(stored_table.read()))
            for stored_table in self.store().tables.values()
        ]

    def files(self):
        return sorted(self.folder.rglob("*"))


@pytest.fixture
def workplace(spark, tmp_path):
    return AnalysisHarness(spark, tmp_path)


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory):
    harness = AnalysisHarness(spark, tmp_path_factory.mktemp("unbroken"))
    harness.run()
    return harness


def test_failed_run_resumes_without_repeating_refresh(workplace, unbroken, monkeypatch):
    def snapshot_then_fail(*args):
        original_snapshot(*args)
        raise ConnectionError

    original_snapshot = snapshots.snapshot_metrics
    workplace.run(stop_after="prices")
    monkeypatch.setattr(refresh, "stale_downloads", None)
    monkeypatch.setattr(snapshots, "snapshot_metrics", snapshot_then_fail)
    with pytest.raises(ConnectionError):
        workplace.run()
    assert workplace.store().backtest_results.read().isEmpty()

    monkeypatch.setattr(snapshots, "snapshot_metrics", original_snapshot)
    summary = collect_by_key(workplace.run().summary, "ticker")
    assert workplace.contents() == unbroken.contents()
    assert summary["STALE"].n_days == 261 - 199


def test_run_does_not_reread_newly_written_prices(workplace):
    run = workplace.run(stop_after="prices")
    written_files = {
        path for path in run.store.prices.read().inputFiles() if "/batch=1/" in path
    }
    assert written_files and written_files.isdisjoint(run.served_bars().inputFiles())


def test_resuming_completed_run_writes_no_files(unbroken):
    files_before = unbroken.files()
    unbroken.run()
    assert unbroken.files() == files_before


@pytest.mark.parametrize(
    "change",
    [
        {"period": "2y"},
        {"tickers": ["STALE", "FRESH", "OTHER"]},
        {"freshness_rule": FreshnessRule(min_rows=1)},
        {"start": LAST_DAY},
        {"align": "common"},
    ],
)
def test_resume_rejects_changed_settings(unbroken, change):
    with pytest.raises(ValueError, match="was set up as"):
        unbroken.run(**change)


def test_downstream_stages_use_materialized_bars_without_store_reads_or_shuffle(
    workplace, capsys
):
    run = workplace.run(use_models=True, stop_after="prices")
    performance_metrics(run.bars).explain()
    assert "Exchange" not in capsys.readouterr().out

    detached_run = replace(run, stored_prices=None, feed=None)
    for stage in (
        detached_run.store_metrics,
        detached_run.store_results,
        detached_run.publish,
    ):
        stage()
    assert detached_run.stored_results().count() == 6


def test_missing_benchmark_leaves_store_unchanged(workplace):
    contents_before = workplace.contents()
    with pytest.raises(MissingBenchmarkError):
        workplace.run(benchmark="NOWHERE")
    assert workplace.contents() == contents_before


def test_run_resumes_after_missing_benchmark_arrives(workplace, unbroken):
    with pytest.raises(MissingBenchmarkError):
        workplace.run(delivered=STALE)
    workplace.run()
    assert workplace.contents() == unbroken.contents()


def test_run_with_models_stores_and_publishes_results(spark, workplace):
    run = workplace.run(use_models=True)
    fresh, stale = (
        collect_by_key(run.summary, "ticker")[ticker] for ticker in ("FRESH", "STALE")
    )
    assert (fresh.n_days, fresh.model_days, stale.model_days) == (21, 19, None)
    assert_same_rows(
        run.stored_results().select(
            "ticker", "strategy_name", "cumulative_return", "total_return"
        ),
        [
            ("FRESH", "buy_and_hold", fresh.buy_hold_multiple, fresh.total_return),
            ("FRESH", "ma_crossover", fresh.crossover_multiple, fresh.total_return),
            ("FRESH", "logistic_regression", fresh.lr_multiple, fresh.total_return),
            ("FRESH", "random_forest", fresh.rf_multiple, fresh.total_return),
            ("STALE", "buy_and_hold", stale.buy_hold_multiple, stale.total_return),
            ("STALE", "ma_crossover", stale.crossover_multiple, stale.total_return),
        ],
    )
    row_counts = {
        "growth_chart": 720 + 261,
        "risk_chart": 4,
        "leaderboard": 6,
        "strategy_averages": 4,
        "window_check": 3,
    }
    assert {
        name: spark.read.parquet(run.folder.finished(name)).count()
        for name in row_counts
    } == row_counts
    report_lines = [
        row.value for row in spark.read.text(run.folder.finished("report")).collect()
    ]
    assert len(report_lines) == (14 + 2) + (11 + 2)
    assert report_lines[1].startswith("Total Return (1y):")


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_full_run_matches_individual_operators(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    bars_df = prices.refresh_prices(spark, data_dir).select(*BAR_COLUMNS).checkpoint()
    signal_summary_df = summarize_signals(
        walk_forward(build_features(bars_df))
    ).checkpoint()
    start_dates_df = signal_summary_df.withColumnRenamed("window_start", "start_date")
    model_metrics_df = signal_summary_df.withColumnRenamed("n_days", "model_days")
    flags_df = compare_to_benchmark(bars_df, "BENCH").select(
        "ticker", "beats_return", "beats_sharpe"
    )
    expected_df = (
        performance_metrics(bars_df)
        .join(prices.price_freshness(spark, data_dir), "ticker", "left_semi")
        .join(flags_df, "ticker", "left")
        .fillna(False)
        .join(crossover_summary(bars_df, start_dates_df), "ticker", "left")
        .join(
            model_metrics_df.drop("buy_hold_multiple", "window_start"), "ticker", "left"
        )
    )
    actual_df = runs.full_analysis_run(spark, data_dir)
    assert_same_rows(actual_df, expected_df.select(*actual_df.columns))


def test_common_window_passes_window_check(workplace):
    run = workplace.run(use_models=True, align="common", start=FRESH[5][1])
    rows = collect_by_key(run.stored_comparison(), "ticker")
    assert rows["FRESH"][1:4] == (FRESH[705][1], 14, True) and rows["FRESH"].rf_multiple
    assert rows["STALE"][2:4] == (261 - 199, True) and rows["STALE"].rf_multiple is None


def test_single_scored_bar_yields_no_common_window(workplace):
    run = workplace.run(use_models=True, align="common", start=FRESH[19][1])
    fresh = collect_by_key(run.stored_comparison(), "ticker")["FRESH"]
    assert (fresh.n_days, fresh.lr_exposure, fresh.same_window) == (
        701 - 199,
        None,
        True,
    )


def test_common_window_run_matches_individual_operators(spark, small_dir):
    bars_df = prices.refresh_prices(spark, small_dir).select(*BAR_COLUMNS)
    bars_df = bars_df.filter(F.col("trade_date") >= date(2020, 6, 30)).checkpoint()
    predictions_df = walk_forward(build_features(bars_df))
    common_results = collect_by_key(
        common_window_results(common_window_returns(bars_df, predictions_df)),
        "ticker",
        "strategy_name",
    )
    crossover_by_ticker = collect_by_key(crossover_summary(bars_df), "ticker")
    rows = runs.analysis_run_common_window(spark, small_dir).collect()
    assert any(row.lr_multiple for row in rows)
    for row in rows:
        if (row.ticker, "buy_and_hold") in common_results:
            strategies = (
                "buy_and_hold",
                "ma_crossover",
                "logistic_regression",
                "random_forest",
            )
            buy_hold, crossover, lr, rf = (
                common_results[row.ticker, name] for name in strategies
            )
            expected = (
                buy_hold[5],
                buy_hold[4],
                buy_hold[2],
                *crossover[2:4],
                lr[2],
                rf[2],
                lr[3],
                rf[3],
            )
        else:
            fallback = crossover_by_ticker[row.ticker]
            expected = (
                fallback.window_start,
                fallback.n_days,
                *fallback[1:4],
                *[None] * 4,
            )
        assert_same_rows([row[1:-1]], [expected])


def test_model_evaluation_aggregates_daily_backtest(spark, odd_dir):
    daily_df = backtest_signals(
        walk_forward(build_features(prices.read_prices(spark, odd_dir)))
    )
    expected_df = daily_df.groupBy("ticker").agg(
        F.min("trade_date"),
        F.count("lr_return"),
        *(
            F.max_by(f"{name}_equity", "trade_date")
            for name in ("buy_hold", "lr", "rf")
        ),
        *map(F.avg, ("lr_signal", "rf_signal", "label")),
    )
    assert expected_df.count() == 2
    assert_same_rows(runs.model_evaluation_run(spark, odd_dir), expected_df)


def test_aligned_start_run_excludes_crossover_columns_from_walk_forward(
    spark, tmp_path, monkeypatch
):
    input_columns = []

    def walk_forward_spy(df, **kwargs):
        input_columns.extend(df.columns)
        return walk_forward(df, **kwargs)

    monkeypatch.setattr(analysis, "walk_forward", walk_forward_spy)
    run = AnalysisHarness(spark, tmp_path).run(use_models=True, stop_after="prices")
    assert collect_rows(run.models.select("ticker", "model_days")) == [("FRESH", 19)]
    assert input_columns == ["ticker", "trade_date", *FEATURES, "label", "daily_return"]


def test_ticker_with_common_window_is_not_backtested_twice(spark, tmp_path):
    run = AnalysisHarness(spark, tmp_path).run(
        use_models=True, align="common", stop_after="prices"
    )
    raise_on_fresh = F.when(
        F.col("ticker") == "FRESH", F.raise_error("backtested again")
    )
    guarded_df = run.bars.withColumn(
        "mean_close_50", raise_on_fresh.otherwise(F.col("mean_close_50"))
    )
    metrics = collect_by_key(
        aligned_metrics(guarded_df, run.models, "common"), "ticker"
    )
    model_days = {ticker: row.model_days for ticker, row in metrics.items()}
    assert model_days == {"FRESH": 19, "STALE": None, "MARKET": None}
    assert metrics["FRESH"].n_days == 19
    assert "beats_buy_hold" not in metrics["STALE"]
    expected = collect_by_key(
        crossover_summary(run.bars).drop("beats_buy_hold"), "ticker"
    )["STALE"].asDict()
    assert {name: metrics["STALE"][name] for name in expected} == expected
