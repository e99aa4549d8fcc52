"""Queries that backtest imported signals and compare all four strategies."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import signals, strategies
from tickerloom.queries import sql_parts as sql
from tickerloom.sources.tables import read_table

_WITH_SCORED = f"WITH {sql.STORED_QUOTES}, {sql.BARS}, {sql.SCORED}"

_WITH_COMMON_DAYS = f"""{_WITH_SCORED}, {sql.CROSSOVER},
common_days AS (
  SELECT ticker, trade_date, scored.daily_return AS price_return,
    unnest(['buy_and_hold', 'ma_crossover', 'logistic_regression', 'random_forest'])
      AS strategy_name,
    unnest([1, crossover.signal, lr_signal, rf_signal]) AS signal,
    unnest([1, crossover.held, lr_held, rf_held]) AS held
  FROM scored JOIN crossover USING (ticker, trade_date) WHERE lr_held IS NOT NULL
)"""

_BY_STRATEGY = "WINDOW w AS (PARTITION BY ticker, strategy_name ORDER BY trade_date)"


def _read_prices_and_signals(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "prices"), read_table(
        spark, data_dir, "imported_signals"
    )


def _load_scored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.build_scored_bars(*_read_prices_and_signals(spark, data_dir))


def _load_common_window_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return strategies.common_window_returns(*_read_prices_and_signals(spark, data_dir))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and equity curves for both imported models and buy-and-hold."""
    return signals.backtest_signals(_load_scored_bars(spark, data_dir))


SIGNAL_BACKTEST_SQL = f"""{_WITH_SCORED}
SELECT ticker, trade_date, daily_return, label, lr_signal, rf_signal,
       daily_return * lr_held AS lr_return, daily_return * rf_held AS rf_return,
       product(1 + daily_return * lr_held) OVER {sql.CUMULATIVE_FRAME} AS lr_equity,
       product(1 + daily_return * rf_held) OVER {sql.CUMULATIVE_FRAME} AS rf_equity,
       product(1 + daily_return) OVER {sql.CUMULATIVE_FRAME} AS buy_hold_equity
FROM scored {sql.TICKER_WINDOW}"""


def signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each imported model's return multiple and market exposure per ticker."""
    return signals.summarize_signals(_load_scored_bars(spark, data_dir))


SIGNAL_SUMMARY_SQL = f"{_WITH_SCORED} SELECT * FROM models"


def signal_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each imported model's accuracy with a baseline that always predicts a rise."""
    return signals.signal_accuracy(_load_scored_bars(spark, data_dir))


SIGNAL_ACCURACY_SQL = f"""{_WITH_SCORED}
SELECT ticker, strategy_name,
       count(*) FILTER (signal = 1 AND label = 1) AS true_up,
       count(*) FILTER (signal = 1 AND label = 0) AS false_up,
       count(*) FILTER (signal = 0 AND label = 0) AS true_down,
       count(*) FILTER (signal = 0 AND label = 1) AS false_down,
       (true_up + true_down) / count(*) AS accuracy,
       avg(label) FILTER (signal = 1) AS up_precision, avg(label) AS base_rate
FROM (SELECT *, unnest(['logistic_regression', 'random_forest']) AS strategy_name,
             unnest([lr_signal, rf_signal]) AS signal FROM scored)
GROUP BY 1, 2"""


def strategy_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one result per ticker and strategy, measured from the models' first scored day."""
    summary = strategies.strategy_summary(*_read_prices_and_signals(spark, data_dir))
    return strategies.strategy_results(summary)


STRATEGY_RESULTS_SQL = (
    f"WITH {sql.STORED_QUOTES}, {sql.BARS}, {sql.RESULTS} SELECT * FROM results"
)


def common_window_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all four strategies over the same days so their return multiples are comparable."""
    return strategies.common_window_results(
        _load_common_window_returns(spark, data_dir)
    )


COMMON_WINDOW_RESULTS_SQL = f"""{_WITH_COMMON_DAYS}
SELECT ticker, strategy_name, product(1 + price_return * held) AS cumulative_return,
       avg(signal) AS pct_days_in_market, count(*) AS n_days, min(trade_date) AS window_start
FROM common_days GROUP BY 1, 2"""


def strategy_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's volatility, Sharpe ratio and max drawdown over the common window."""
    return strategies.strategy_risk(_load_common_window_returns(spark, data_dir))


STRATEGY_RISK_METRICS_SQL = f"""{_WITH_COMMON_DAYS},
curves AS (
  SELECT *, price_return * held AS daily_return,
         product(1 + price_return * held) OVER {sql.CUMULATIVE_FRAME} AS equity
  FROM common_days {_BY_STRATEGY}
), peaks AS (SELECT *, max(equity) OVER {sql.CUMULATIVE_FRAME} AS peak FROM curves {_BY_STRATEGY})
SELECT ticker, strategy_name, count(*) AS n_days, {sql.RISK_AGGREGATES}
FROM (SELECT *, (equity - peak) / nullif(peak, 0) AS drawdown FROM peaks) GROUP BY 1, 2"""


def transaction_cost_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's net multiple at costs of 0, 5 and 25 basis points per trade."""
    return strategies.results_after_costs(_load_common_window_returns(spark, data_dir))


TRANSACTION_COST_RESULTS_SQL = f"""{_WITH_COMMON_DAYS}
SELECT ticker, strategy_name, cost_bps, count(*) FILTER (held <> was_held) AS n_switches,
       coalesce(product(1 + price_return) FILTER (held = 1), 1) AS gross_multiple,
       gross_multiple * pow(1 - cost_bps / 10000, n_switches) AS net_multiple
FROM (SELECT *, lag(held, 1, 0) OVER w AS was_held, unnest([0, 5, 25]) AS cost_bps
      FROM common_days {_BY_STRATEGY})
GROUP BY 1, 2, 3"""


def missed_gains_avoided_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each strategy's gap to buy-and-hold into missed gains and avoided losses."""
    return strategies.days_out_of_market(_load_common_window_returns(spark, data_dir))


MISSED_GAINS_AVOIDED_LOSSES_SQL = f"""{_WITH_COMMON_DAYS}
SELECT ticker, strategy_name, count(*) FILTER (held = 0) AS n_days_out,
  count(*) FILTER (forgone > 0) AS n_up_missed, count(*) FILTER (forgone < 0) AS n_down_avoided,
  product(1 + greatest(forgone, 0)) AS missed_multiple,
  product(1 + least(forgone, 0)) AS avoided_multiple
FROM (SELECT *, price_return * (1 - held) AS forgone FROM common_days)
WHERE strategy_name <> 'buy_and_hold' GROUP BY 1, 2"""


def strategy_timing_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure timing skill as Welch's t-statistic of in-market versus out-of-market returns."""
    return strategies.timing_skill(_load_common_window_returns(spark, data_dir))


STRATEGY_TIMING_SKILL_SQL = f"""{_WITH_COMMON_DAYS},
sides AS (
  SELECT ticker, strategy_name,
         count(*) FILTER (held = 1) AS n_days_held, count(*) FILTER (held = 0) AS n_days_out,
         avg(price_return) FILTER (held = 1) AS mean_held,
         avg(price_return) FILTER (held = 0) AS mean_out,
         sqrt(var_samp(price_return) FILTER (held = 1) / n_days_held
              + var_samp(price_return) FILTER (held = 0) / n_days_out) AS standard_error
  FROM common_days WHERE strategy_name <> 'buy_and_hold' GROUP BY 1, 2
)
SELECT * EXCLUDE standard_error,
       if(standard_error >= 1e-12, (mean_held - mean_out) / standard_error, NULL) AS t_statistic
FROM sides"""
