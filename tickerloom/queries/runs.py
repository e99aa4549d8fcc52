"""Queries for end-to-end analysis runs and their reports."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom.cluster import checkpoint, new_scratch_path
from tickerloom.operators import report
from tickerloom.plans.analysis import AnalysisRun, run_analysis
from tickerloom.plans.evaluation import evaluate_models
from tickerloom.queries import sql_parts as sql
from tickerloom.queries.common import BENCHMARK, NOW, TODAY, create_scratch_store
from tickerloom.sources.feed import DEFAULT_PERIOD
from tickerloom.sources.periods import period_start
from tickerloom.sources.store import HISTORY_TABLES
from tickerloom.sources.tables import read_table

_WITH_RUN = f"""
WITH {sql.REFRESHED_QUOTES}, {sql.BARS}, {sql.METRICS}, {sql.CROSSOVER},
rules AS (
  SELECT ticker, {sql.CROSSOVER_AGGREGATES} FROM crossover SEMI JOIN watchlists USING (ticker)
  WHERE bar_no >= 200 GROUP BY ticker
), results AS ({sql.RULE_RESULTS}), {sql.UPSERTED_RESULTS}"""


def _make_analysis_runner(
    spark: SparkSession, data_dir: str
) -> Callable[..., AnalysisRun]:
    """Bind ``run_analysis`` to the input tables, a store copy and a new output directory."""
    return partial(
        run_analysis,
        create_scratch_store(spark, data_dir, *HISTORY_TABLES),
        read_table(spark, data_dir, "price_feed"),
        read_table(spark, data_dir, "watchlists"),
        new_scratch_path(spark, "analysis"),
        benchmark=BENCHMARK,
        run_at=NOW,
    )


def full_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run today's full analysis with both models and return a summary per watchlist ticker."""
    return _make_analysis_runner(spark, data_dir)(use_models=True).summary


def analysis_run_common_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run today's analysis on the last five years, with a common window for all four strategies."""
    run = _make_analysis_runner(spark, data_dir)(
        start=period_start(DEFAULT_PERIOD, TODAY), align="common"
    )
    return run.stored_comparison().select(
        *("ticker", "window_start", "n_days", "buy_hold_multiple"),
        *("crossover_multiple", "crossover_exposure"),
        *("lr_multiple", "rf_multiple", "lr_exposure", "rf_exposure", "same_window"),
    )


def analysis_run_without_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis without the expensive models and return today's stored results."""
    return _make_analysis_runner(spark, data_dir)(use_models=False).stored_results()


ANALYSIS_RUN_WITHOUT_MODELS_SQL = f"""{_WITH_RUN},
snapshots AS (
  SELECT *, DATE '2025-06-30' AS run_date FROM metrics SEMI JOIN watchlists USING (ticker)
), {sql.UPSERTED_METRICS}
SELECT ticker, strategy_name, cumulative_return, pct_days_in_market, n_days, window_start,
       total_return, sharpe_ratio,
       count(DISTINCT n_days) OVER w < 2 AND count(DISTINCT window_start) OVER w < 2 AS same_window
FROM stored_results LEFT JOIN stored_metrics USING (ticker, run_date)
WHERE run_date = DATE '2025-06-30' WINDOW w AS (PARTITION BY ticker)"""


def analysis_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after its metrics are stored, resume it and return the result history."""
    runner = _make_analysis_runner(spark, data_dir)
    runner(use_models=False, stop_after="metrics")
    return runner(use_models=False).store.backtest_results.read()


ANALYSIS_RUN_RESTART_SQL = f"{_WITH_RUN} SELECT * FROM stored_results"


def model_evaluation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both walk-forward models on five years of provider bars, bypassing the store."""
    return evaluate_models(read_table(spark, data_dir, "price_feed"), TODAY)


def ticker_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one report record per stored ticker."""
    signals = read_table(spark, data_dir, "imported_signals")
    return report.ticker_report(
        read_table(spark, data_dir, "prices"), signals, BENCHMARK
    )


TICKER_REPORT_SQL = f"""
WITH {sql.STORED_QUOTES}, {sql.BARS}, {sql.METRICS}, {sql.BENCHMARK_COMPARISON}, {sql.RESULTS}
SELECT verdicts.* EXCLUDE (n_bars, benchmark_return, benchmark_sharpe), rules.* EXCLUDE ticker,
       lr_multiple, rf_multiple, lr_exposure, rf_exposure, base_rate
FROM verdicts JOIN rules USING (ticker) LEFT JOIN models USING (ticker)"""


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report as human-readable text and return it as numbered lines."""
    records = checkpoint(ticker_report(spark, data_dir))
    report.report_text(records).write.text(new_scratch_path(spark, "report"))
    return report.report_lines(records)
