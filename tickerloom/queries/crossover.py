"""Queries for the 50/200-bar moving-average crossover strategy."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import crossover, crossover_tuning, market
from tickerloom.queries import sql_parts as sql
from tickerloom.queries.common import BENCHMARK
from tickerloom.sources.tables import read_table

_WITH_CROSSOVER = f"WITH {sql.STORED_QUOTES}, {sql.BARS}, {sql.CROSSOVER}"

_FROM_START_DATES = """FROM crossover LEFT JOIN start_dates USING (ticker)
WHERE bar_no >= 200 AND trade_date >= coalesce(start_date, trade_date)"""

_SUMMARY = f"""ticker, {sql.CROSSOVER_AGGREGATES},
  coalesce(crossover_multiple - buy_hold_multiple > 1e-9, false) AS beats_buy_hold"""

_WITH_PAIRS = f"""
WITH {sql.STORED_QUOTES}, {sql.BARS}, means AS (
  SELECT *, avg(close_price) OVER (
    PARTITION BY ticker, span ORDER BY trade_date ROWS span - 1 PRECEDING) AS mean
  FROM (SELECT *, unnest([5, 10, 20, 50, 100, 150, 200]) AS span FROM bars)
), signalled AS (
  SELECT ticker, trade_date, f.bar_no, f.daily_return, f.span AS fast, s.span AS slow,
         if(f.bar_no >= s.span AND f.mean - s.mean > 1e-12 * abs(s.mean), 1, 0) AS signal
  FROM means f JOIN means s USING (ticker, trade_date) WHERE f.span <= 50 AND s.span >= 100
), pairs AS (
  SELECT *, daily_return * lag(signal) OVER (
    PARTITION BY ticker, fast, slow ORDER BY trade_date) AS strategy_return
  FROM signalled QUALIFY bar_no >= 200
)"""


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both moving averages, the signal, strategy return and equity for each bar."""
    return crossover.crossover_backtest(read_table(spark, data_dir, "prices"))


CROSSOVER_BACKTEST_SQL = f"""{_WITH_CROSSOVER}
SELECT ticker, trade_date, ma_fast, ma_slow, signal, daily_return, strategy_return,
       if(strategy_return IS NULL, NULL, product(1 + strategy_return) OVER {sql.CUMULATIVE_FRAME}) AS equity
FROM crossover {sql.TICKER_WINDOW}"""


def crossover_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the strategy with buy-and-hold for each ticker, excluding the warm-up period."""
    return crossover.crossover_summary(read_table(spark, data_dir, "prices"))


CROSSOVER_SUMMARY_SQL = f"""{_WITH_CROSSOVER}
SELECT {_SUMMARY} FROM crossover WHERE bar_no >= 200 GROUP BY ticker"""


def aligned_crossover_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the backtest from each ticker's start date, to match another strategy's window."""
    start_dates = read_table(spark, data_dir, "start_dates")
    return crossover.crossover_summary(
        read_table(spark, data_dir, "prices"), start_dates
    )


ALIGNED_CROSSOVER_SUMMARY_SQL = f"""{_WITH_CROSSOVER}
SELECT {_SUMMARY} {_FROM_START_DATES} GROUP BY ticker"""


def crossover_window_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crossover and buy-and-hold equity curves for the aligned summary."""
    start_dates = read_table(spark, data_dir, "start_dates")
    return crossover.window_curves(read_table(spark, data_dir, "prices"), start_dates)


CROSSOVER_WINDOW_CURVES_SQL = f"""{_WITH_CROSSOVER}
SELECT ticker, trade_date, signal,
  if(strategy_return IS NULL, NULL, product(1 + strategy_return) OVER {sql.CUMULATIVE_FRAME})
    AS crossover_equity,
  if(daily_return IS NULL, NULL, product(1 + daily_return) OVER {sql.CUMULATIVE_FRAME}) AS buy_hold_equity
{_FROM_START_DATES} {sql.TICKER_WINDOW}"""


def current_crossover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest signal and how long it has been in effect."""
    return crossover.current_signals(read_table(spark, data_dir, "prices"))


CURRENT_CROSSOVER_SIGNALS_SQL = f"""{_WITH_CROSSOVER},
newest AS (
  SELECT * FROM crossover WHERE bar_no >= 200
  QUALIFY bar_no = max(bar_no) OVER (PARTITION BY ticker)
), turns AS (
  SELECT ticker, max(trade_date) AS since_date, max(bar_no) AS since_no
  FROM crossover WHERE bar_no = 200 OR signal <> held GROUP BY ticker
)
SELECT ticker, trade_date, ma_fast, ma_slow, signal, since_date, bar_no - since_no + 1 AS n_days
FROM newest JOIN turns USING (ticker)"""


def crossover_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the strategy's trades with entry date, exit date and return multiple."""
    return crossover.crossover_trades(read_table(spark, data_dir, "prices"))


CROSSOVER_TRADES_SQL = f"""{_WITH_CROSSOVER},
spells AS (
  SELECT ticker, min(trade_date) AS entry_date, min(bar_no) AS entry_no, max(bar_no) + 1 AS exit_no
  FROM (SELECT *, bar_no - row_number() OVER w AS spell FROM crossover WHERE signal = 1
        {sql.TICKER_WINDOW})
  GROUP BY ticker, spell
)
SELECT spells.ticker, entry_date, max(trade_date) FILTER (bar_no = exit_no) AS exit_date,
       count(bar_no) AS n_days, coalesce(product(1 + daily_return), 1) AS multiple
FROM spells LEFT JOIN bars
  ON bars.ticker = spells.ticker AND bar_no > entry_no AND bar_no <= exit_no
GROUP BY 1, 2"""


def crossover_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest twelve fast/slow window pairs per ticker to measure parameter sensitivity."""
    return crossover_tuning.parameter_sweep(read_table(spark, data_dir, "prices"))


CROSSOVER_PARAMETER_SWEEP_SQL = f"""{_WITH_PAIRS}
SELECT ticker, fast, slow, product(1 + strategy_return) AS crossover_multiple,
       product(1 + daily_return) AS buy_hold_multiple, avg(signal) AS crossover_exposure,
       count(*) AS n_days
FROM pairs GROUP BY ticker, fast, slow"""


def crossover_walk_forward_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each ticker's best window pair on prior years and evaluate it on the next year."""
    return crossover_tuning.walk_forward_tuning(read_table(spark, data_dir, "prices"))


CROSSOVER_WALK_FORWARD_TUNING_SQL = f"""{_WITH_PAIRS},
yearly AS (
  SELECT ticker, year(trade_date)::INT AS year, fast, slow,
         coalesce(product(1 + strategy_return), 1) AS crossover_multiple,
         coalesce(product(1 + daily_return), 1) AS buy_hold_multiple, count(*) AS n_days
  FROM pairs GROUP BY 1, 2, 3, 4
), past AS (
  SELECT ticker, this.year, fast, slow, product(earlier.crossover_multiple) AS past_multiple
  FROM yearly this JOIN yearly earlier USING (ticker, fast, slow) WHERE earlier.year < this.year
  GROUP BY 1, 2, 3, 4 HAVING sum(earlier.n_days) >= 252
), leading_pairs AS (
  SELECT * FROM past
  QUALIFY max(past_multiple) OVER (PARTITION BY ticker, year) - past_multiple <= 1e-9
)
SELECT * FROM leading_pairs JOIN yearly USING (ticker, year, fast, slow)
QUALIFY row_number() OVER (PARTITION BY ticker, year ORDER BY fast, slow) = 1"""


def crossover_by_market_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the strategy with buy-and-hold by quarterly regime: rising, sideways or falling."""
    return market.crossover_by_regime(read_table(spark, data_dir, "prices"), BENCHMARK)


CROSSOVER_BY_MARKET_REGIME_SQL = f"""{_WITH_CROSSOVER},
moves AS (
  SELECT date_trunc('quarter', trade_date) AS quarter, product(1 + daily_return) AS move
  FROM bars WHERE ticker = 'BENCH' GROUP BY 1
)
SELECT ticker, CASE WHEN move IS NULL THEN 'unknown' WHEN move > 1.05 THEN 'rising'
                    WHEN move < 0.95 THEN 'falling' ELSE 'sideways' END AS regime,
       count(*) AS n_days, product(1 + strategy_return) AS crossover_multiple,
       product(1 + daily_return) AS buy_hold_multiple, avg(signal) AS crossover_exposure
FROM crossover LEFT JOIN moves ON quarter = date_trunc('quarter', trade_date)
WHERE bar_no >= 200 GROUP BY 1, 2"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily advance/decline counts and the share of tickers with a long signal."""
    return market.market_breadth(read_table(spark, data_dir, "prices"), BENCHMARK)


MARKET_BREADTH_SQL = f"""{_WITH_CROSSOVER}
SELECT trade_date, count(*) AS n_tickers, count(*) FILTER (daily_return > 0) AS n_up,
       count(*) FILTER (daily_return < 0) AS n_down, avg(daily_return) AS mean_return,
       count(*) FILTER (bar_no >= 200) AS n_rated,
       avg(signal) FILTER (bar_no >= 200) AS share_in_market
FROM crossover WHERE ticker <> 'BENCH' GROUP BY trade_date"""
