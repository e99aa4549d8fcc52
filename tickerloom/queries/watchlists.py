"""Queries for watchlist charts, portfolio metrics and ticker correlations."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import correlations, watchlists
from tickerloom.operators.metrics import performance_metrics
from tickerloom.operators.twins import find_correlated_pairs
from tickerloom.queries import sql_parts as sql
from tickerloom.queries.common import BENCHMARK
from tickerloom.sources.tables import read_table

_MEMBERS = f"""{sql.STORED_QUOTES}, {sql.BARS},
members AS (SELECT DISTINCT list_id, ticker FROM watchlists SEMI JOIN bars USING (ticker))"""

_CORRELATIONS = f"""{_MEMBERS},
pairs AS (
  SELECT DISTINCT a.ticker AS ticker_a, b.ticker AS ticker_b
  FROM members a JOIN members b USING (list_id) WHERE a.ticker < b.ticker
), correlations AS (
  SELECT ticker_a, ticker_b, count(*) AS n_days,
         if(least(stddev_samp(a.daily_return), stddev_samp(b.daily_return)) >= 1e-12,
            corr(a.daily_return, b.daily_return), NULL) AS correlation
  FROM pairs JOIN bars a ON a.ticker = ticker_a
  JOIN bars b ON b.ticker = ticker_b AND b.trade_date = a.trade_date
  WHERE a.daily_return IS NOT NULL AND b.daily_return IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) >= 200
)"""


def _read_watchlists_and_prices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "watchlists"), read_table(
        spark, data_dir, "prices"
    )


def growth_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return growth chart data for each watchlist, with one series per member."""
    return watchlists.growth_chart(*_read_watchlists_and_prices(spark, data_dir))


GROWTH_COMPARISON_SQL = f"""WITH {_MEMBERS}, {sql.DRAWDOWNS}
SELECT list_id, trade_date, ticker, growth FROM members JOIN grown USING (ticker)"""


def risk_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volatility and drawdown chart data for each watchlist."""
    members, prices = _read_watchlists_and_prices(spark, data_dir)
    return watchlists.risk_chart(
        members, performance_metrics(watchlists.filter_watched_tickers(members, prices))
    )


RISK_COMPARISON_SQL = f"""WITH {_MEMBERS}, {sql.METRICS}
SELECT list_id, unnest(['Volatility', 'Max Drawdown']) AS metric, ticker,
       unnest([daily_volatility, max_drawdown]) AS value
FROM members JOIN metrics USING (ticker)"""


def watchlist_portfolio_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return and risk metrics for each watchlist as an equal-weight portfolio."""
    return watchlists.portfolio_metrics(*_read_watchlists_and_prices(spark, data_dir))


WATCHLIST_PORTFOLIO_METRICS_SQL = f"""WITH {_MEMBERS}, days AS (
  SELECT list_id, trade_date, avg(daily_return) AS daily_return
  FROM members JOIN bars USING (ticker) WHERE daily_return IS NOT NULL GROUP BY 1, 2
), curves AS (
  SELECT *, product(1 + daily_return) OVER (PARTITION BY list_id ORDER BY trade_date) AS growth
  FROM days
), peaks AS (
  SELECT *, max(growth) OVER (PARTITION BY list_id ORDER BY trade_date) AS peak FROM curves
)
SELECT list_id, n_members, count(*) AS n_days,
       100 * (product(1 + daily_return) - 1) AS total_return,
       100 * avg(daily_return) AS avg_daily_return, {sql.RISK_AGGREGATES}
FROM (SELECT *, (growth - peak) / nullif(peak, 0) AS drawdown FROM peaks)
JOIN (SELECT list_id, count(*) AS n_members FROM members GROUP BY 1) USING (list_id)
GROUP BY 1, 2"""


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise return correlations within watchlists to assess diversification."""
    return correlations.watchlist_correlations(
        *_read_watchlists_and_prices(spark, data_dir)
    )


WATCHLIST_CORRELATIONS_SQL = f"WITH {_CORRELATIONS} SELECT * FROM correlations"


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster highly correlated watchlist tickers to count independent exposures."""
    return correlations.correlation_groups(
        *_read_watchlists_and_prices(spark, data_dir)
    )


CORRELATION_GROUPS_SQL = f"""WITH RECURSIVE {_CORRELATIONS},
links AS MATERIALIZED (
  SELECT unnest([ticker_a, ticker_b]) AS here, unnest([ticker_b, ticker_a]) AS there
  FROM correlations WHERE correlation >= 0.8
), reach AS (
  SELECT ticker, ticker AS here FROM members
  UNION SELECT ticker, there FROM reach JOIN links USING (here)
)
SELECT ticker, min(here) AS group_ticker, count(*) AS group_size FROM reach GROUP BY ticker"""


def near_twin_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored ticker pairs with near-perfect correlation in a year, such as share classes."""
    return find_correlated_pairs(read_table(spark, data_dir, "prices"), BENCHMARK)
