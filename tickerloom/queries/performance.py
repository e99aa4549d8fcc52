"""Queries for per-ticker return and risk metrics."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import benchmark, drawdowns, market, metrics
from tickerloom.operators.risk_profiles import risk_profiles
from tickerloom.queries import sql_parts as sql
from tickerloom.queries.common import BENCHMARK, TODAY
from tickerloom.sources.tables import read_table


def performance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return and risk metrics over each ticker's stored history."""
    return metrics.performance_metrics(read_table(spark, data_dir, "prices"))


PERFORMANCE_METRICS_SQL = (
    f"WITH {sql.STORED_QUOTES}, {sql.BARS}, {sql.METRICS} SELECT * FROM metrics"
)


def benchmark_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ticker with the benchmark on total return and Sharpe ratio."""
    return benchmark.compare_to_benchmark(
        read_table(spark, data_dir, "prices"), BENCHMARK
    )


BENCHMARK_COMPARISON_SQL = f"""
WITH {sql.STORED_QUOTES}, {sql.BARS}, {sql.METRICS}, {sql.BENCHMARK_COMPARISON}
SELECT ticker, total_return, sharpe_ratio, benchmark_return, benchmark_sharpe,
       beats_return, beats_sharpe
FROM verdicts"""


def benchmark_comparison_shared_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare with the benchmark on shared dates, to avoid bias from short or stale histories."""
    return benchmark.compare_on_shared_dates(
        read_table(spark, data_dir, "prices"), BENCHMARK
    )


BENCHMARK_COMPARISON_SHARED_DATES_SQL = f"""
WITH shared AS (
  SELECT own.ticker, trade_date, own.close_price, market.close_price AS market_close
  FROM prices own JOIN prices market USING (trade_date)
  WHERE own.ticker <> 'BENCH' AND market.ticker = 'BENCH'
    AND isfinite(own.close_price) AND isfinite(market.close_price)
), days AS (
  SELECT *, close_price / nullif(lag(close_price) OVER w, 0) - 1 AS daily_return,
         market_close / nullif(lag(market_close) OVER w, 0) - 1 AS market_return
  FROM shared {sql.TICKER_WINDOW}
), own AS (
  SELECT ticker, count(*) AS n_days, {sql.TOTAL_RETURN} AS total_return,
         {sql.SHARPE} AS sharpe_ratio
  FROM days GROUP BY ticker
), market AS (
  SELECT ticker, {sql.TOTAL_RETURN} AS benchmark_return, {sql.SHARPE} AS benchmark_sharpe
  FROM (SELECT * REPLACE (market_close AS close_price, market_return AS daily_return) FROM days)
  GROUP BY ticker
), fit AS (
  SELECT ticker,
    if(stddev_samp(market_return) >= 1e-12, regr_slope(daily_return, market_return), NULL) AS beta,
    if(stddev_samp(market_return) >= 1e-12 AND stddev_samp(daily_return) >= 1e-12,
       corr(daily_return, market_return), NULL) AS correlation
  FROM days WHERE daily_return + market_return IS NOT NULL GROUP BY ticker
)
SELECT * FROM own JOIN market USING (ticker) LEFT JOIN fit USING (ticker)"""


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily drawdown from its running peak."""
    return drawdowns.drawdown_series(read_table(spark, data_dir, "prices"))


DRAWDOWN_SERIES_SQL = f"""
WITH {sql.STORED_QUOTES}, {sql.BARS}, {sql.DRAWDOWNS}
SELECT ticker, trade_date, daily_return, growth, peak, drawdown FROM drawdowns"""


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every drawdown episode with its depth and its peak, trough and recovery dates."""
    return drawdowns.drawdown_episodes(read_table(spark, data_dir, "prices"))


DRAWDOWN_EPISODES_SQL = f"""
WITH quotes AS (SELECT * FROM prices WHERE close_price > 0), {sql.BARS},
under_water AS (
  SELECT * FROM bars WHERE bar_no > 1 {sql.TICKER_WINDOW}
  QUALIFY close_price < max(close_price) OVER {sql.CUMULATIVE_FRAME}
), spells AS (
  SELECT ticker, min(bar_no) - 1 AS peak_no, max(bar_no) + 1 AS recovery_no, count(*) AS n_days,
         min(close_price) AS trough, first(trade_date ORDER BY close_price, bar_no) AS trough_date
  FROM (SELECT *, bar_no - row_number() OVER w AS spell FROM under_water {sql.TICKER_WINDOW})
  GROUP BY ticker, spell
)
SELECT spells.ticker, peak.trade_date AS peak_date, trough_date,
       recovery.trade_date AS recovery_date, 100 * (trough / peak.close_price - 1) AS depth, n_days
FROM spells JOIN bars peak ON peak.ticker = spells.ticker AND peak.bar_no = peak_no
LEFT JOIN bars recovery ON recovery.ticker = spells.ticker AND recovery.bar_no = recovery_no"""


def trailing_period_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's metrics over the trailing 1, 3, 6, 12, 24 and 60 months."""
    return metrics.trailing_period_metrics(read_table(spark, data_dir, "prices"), TODAY)


TRAILING_PERIOD_METRICS_SQL = f"""
WITH quotes AS (
  SELECT struct_pack(name := ticker, months) AS ticker, trade_date, close_price
  FROM (SELECT *, unnest([1, 3, 6, 12, 24, 60]) AS months FROM prices)
  WHERE trade_date BETWEEN DATE '2025-06-30' - to_months(months) AND DATE '2025-06-30'
), {sql.BARS}, {sql.DRAWDOWNS}
SELECT ticker.name AS ticker, ticker.months AS months, count(*) AS n_bars,
       min(trade_date) AS first_date, {sql.METRIC_AGGREGATES}
FROM drawdowns GROUP BY 1, 2"""


def rolling_year_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return, volatility and Sharpe ratio over a rolling window of one trading year."""
    return metrics.rolling_metrics(read_table(spark, data_dir, "prices"))


ROLLING_YEAR_METRICS_SQL = f"""
WITH {sql.STORED_QUOTES}, {sql.BARS}, years AS (
  SELECT ticker, trade_date, 100 * (close_price / lag(close_price, 252) OVER w - 1) AS total_return,
         avg(daily_return) OVER (w ROWS 251 PRECEDING) AS mean,
         stddev_samp(daily_return) OVER (w ROWS 251 PRECEDING) AS deviation
  FROM bars {sql.TICKER_WINDOW} QUALIFY count(daily_return) OVER (w ROWS 251 PRECEDING) = 252
)
SELECT ticker, trade_date, total_return, 100 * deviation AS daily_volatility,
       if(deviation >= 1e-12, mean / deviation * sqrt(252), NULL) AS sharpe_ratio
FROM years"""


def top_sharpe_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tickers by Sharpe ratio for each calendar year."""
    return metrics.top_sharpe_by_year(read_table(spark, data_dir, "prices"))


TOP_SHARPE_BY_YEAR_SQL = f"""
WITH {sql.STORED_QUOTES}, {sql.BARS}, yearly AS (
  SELECT ticker, year(trade_date)::INT AS year, {sql.SHARPE} AS sharpe_ratio,
         count(daily_return) AS n_returns
  FROM bars GROUP BY 1, 2
)
SELECT year,
       (row_number() OVER (PARTITION BY year ORDER BY sharpe_ratio DESC, ticker))::INT AS place,
       ticker, sharpe_ratio, n_returns
FROM yearly WHERE n_returns >= 200 AND sharpe_ratio IS NOT NULL QUALIFY place <= 10"""


def risk_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into five risk profiles, for universes too large to chart per ticker."""
    return risk_profiles(performance_metrics(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cross-sectional return quantiles for each trading day."""
    return market.return_quantiles(read_table(spark, data_dir, "prices"))
