"""Queries for updating and reading the run history."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import run_history
from tickerloom.plans import snapshots
from tickerloom.queries import sql_parts as sql
from tickerloom.queries.common import TODAY, create_scratch_store
from tickerloom.queries.performance import performance_metrics
from tickerloom.queries.strategies import strategy_results
from tickerloom.sources.tables import read_table

_WITH_NEWEST = f"""WITH {sql.FINITE_RESULTS},
newest AS (
  SELECT * FROM finite_results QUALIFY run_date = max(run_date) OVER (PARTITION BY ticker)
)"""

_IS_PAIR = """own.strategy_name <> 'buy_and_hold' AND base.strategy_name = 'buy_and_hold'
  AND own.cumulative_return IS NOT NULL AND base.cumulative_return IS NOT NULL"""


def snapshot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert today's snapshot for each stored ticker and return the metric history."""
    store = create_scratch_store(spark, data_dir, "metric_snapshots")
    snapshots.snapshot_metrics(store, performance_metrics(spark, data_dir), TODAY)
    return store.metric_snapshots.read()


SNAPSHOT_METRICS_SQL = f"""
WITH {sql.STORED_QUOTES}, {sql.BARS}, {sql.METRICS}, {sql.TODAYS_SNAPSHOTS}, {sql.UPSERTED_METRICS}
SELECT * FROM stored_metrics"""


def backfill_metric_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a snapshot for each historical month end and return the metric history."""
    store = create_scratch_store(spark, data_dir, "metric_snapshots")
    snapshots.backfill_metrics(store, read_table(spark, data_dir, "prices"))
    return store.metric_snapshots.read()


BACKFILL_METRIC_SNAPSHOTS_SQL = f"""
WITH {sql.STORED_QUOTES}, {sql.BARS}, {sql.DRAWDOWNS}, snapshots AS (
  SELECT ticker, run_date, {sql.METRIC_AGGREGATES}
  FROM (SELECT DISTINCT ticker, last_day(trade_date) AS run_date FROM bars)
  JOIN drawdowns USING (ticker) WHERE trade_date <= run_date GROUP BY 1, 2
), {sql.UPSERTED_METRICS}
SELECT * FROM stored_metrics"""


def snapshot_backtest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert today's results for all four strategies and return the result history."""
    store = create_scratch_store(spark, data_dir, "backtest_results")
    snapshots.snapshot_results(store, strategy_results(spark, data_dir), TODAY)
    return store.backtest_results.read()


SNAPSHOT_BACKTEST_RESULTS_SQL = f"""
WITH {sql.STORED_QUOTES}, {sql.BARS}, {sql.RESULTS}, {sql.UPSERTED_RESULTS}
SELECT * FROM stored_results"""


def strategy_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank strategies by cumulative return within each ticker's latest run."""
    return run_history.leaderboard(read_table(spark, data_dir, "backtest_results"))


STRATEGY_LEADERBOARD_SQL = f"""{_WITH_NEWEST}
SELECT ticker, run_date, (row_number() OVER best_first)::INT AS place,
       strategy_name, cumulative_return, pct_days_in_market, n_days, window_start
FROM newest WINDOW best_first AS (
  PARTITION BY ticker ORDER BY cumulative_return DESC NULLS LAST, strategy_name)"""


def strategy_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank strategies by average return across tickers in the latest run."""
    return run_history.strategy_averages(
        read_table(spark, data_dir, "backtest_results")
    )


STRATEGY_AVERAGES_SQL = f"""WITH {sql.FINITE_RESULTS}
SELECT strategy_name, run_date, (row_number() OVER best_first)::INT AS place,
       avg(cumulative_return) AS avg_return, avg(pct_days_in_market) AS avg_exposure,
       count(*) AS n_tickers
FROM finite_results WHERE run_date >= ALL (SELECT run_date FROM backtest_results) GROUP BY 1, 2
WINDOW best_first AS (ORDER BY avg(cumulative_return) DESC NULLS LAST, strategy_name)"""


def window_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each ticker's leaderboard results share the same evaluation window."""
    results = read_table(spark, data_dir, "backtest_results")
    return run_history.window_consistency(
        results, read_table(spark, data_dir, "watchlists")
    )


WINDOW_CONSISTENCY_SQL = f"""{_WITH_NEWEST}
SELECT ticker, max(run_date) AS run_date, count(strategy_name) AS n_strategies,
       count(DISTINCT n_days) AS n_lengths, count(DISTINCT window_start) AS n_starts,
       n_lengths < 2 AND n_starts < 2 AS same_window
FROM (SELECT ticker FROM watchlists WHERE ticker IS NOT NULL UNION SELECT ticker FROM newest)
LEFT JOIN newest USING (ticker) GROUP BY ticker"""


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest stored metrics and the changes since its previous snapshot."""
    return run_history.latest_metrics(read_table(spark, data_dir, "metric_snapshots"))


LATEST_METRICS_SQL = """
WITH runs AS (
  SELECT ticker, run_date, if(isfinite(total_return), total_return, NULL) AS total_return,
         if(isfinite(daily_volatility), daily_volatility, NULL) AS daily_volatility,
         if(isfinite(sharpe_ratio), sharpe_ratio, NULL) AS sharpe_ratio,
         if(isfinite(max_drawdown), max_drawdown, NULL) AS max_drawdown,
         row_number() OVER (PARTITION BY ticker ORDER BY run_date DESC) AS age
  FROM metric_snapshots
)
SELECT this.* EXCLUDE age, earlier.run_date AS previous_run_date,
       this.total_return - earlier.total_return AS return_change,
       this.sharpe_ratio - earlier.sharpe_ratio AS sharpe_change
FROM runs this LEFT JOIN runs earlier ON earlier.ticker = this.ticker AND earlier.age = 2
WHERE this.age = 1"""


def strategy_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of tickers on which each strategy beat buy-and-hold, per run."""
    return run_history.win_rates(read_table(spark, data_dir, "backtest_results"))


STRATEGY_WIN_RATES_SQL = f"""WITH {sql.FINITE_RESULTS}
SELECT run_date, own.strategy_name, count(*) AS n_tickers,
       count(*) FILTER (own.cumulative_return > base.cumulative_return) AS n_wins,
       count(*) FILTER (own.cumulative_return = base.cumulative_return) AS n_ties,
       n_wins / n_tickers AS win_rate,
       avg(own.cumulative_return - base.cumulative_return) AS mean_excess
FROM finite_results own JOIN finite_results base USING (ticker, run_date)
WHERE {_IS_PAIR} GROUP BY 1, 2"""


def exposure_return_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each strategy's return relative to buy-and-hold on its market exposure."""
    return run_history.exposure_return_relation(
        read_table(spark, data_dir, "backtest_results")
    )


EXPOSURE_RETURN_RELATION_SQL = f"""{_WITH_NEWEST}, points AS (
  SELECT own.strategy_name, own.pct_days_in_market AS x,
         own.cumulative_return / base.cumulative_return AS y
  FROM newest own JOIN newest base USING (ticker)
  WHERE {_IS_PAIR} AND base.cumulative_return > 0 AND own.pct_days_in_market IS NOT NULL
)
SELECT strategy_name, count(*) AS n_tickers, avg(x) AS avg_exposure, avg(y) AS avg_relative_return,
       if(stddev_pop(x) >= 1e-12, regr_slope(y, x), NULL) AS slope,
       if(least(stddev_pop(x), stddev_pop(y)) >= 1e-12, corr(y, x), NULL) AS correlation
FROM points GROUP BY 1"""
