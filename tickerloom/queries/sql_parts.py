"""Common table expressions (CTEs) shared by the DuckDB versions of the queries.

Most depend on ``quotes``, a relation with the price table's schema that each statement defines.
"""

TICKER_WINDOW = "WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)"
CUMULATIVE_FRAME = "(w ROWS UNBOUNDED PRECEDING)"
BAR_VALUE_COLUMNS = "open_price, high_price, low_price, close_price, volume"

STORED_QUOTES = "quotes AS (SELECT * FROM prices)"

# Deduplicate the feed to the latest record per bar, then filter to the last five years.
PROVIDER_BARS = """
provider AS (
  SELECT ticker, bar_time::DATE AS trade_date,
         if(isfinite(open_price), open_price, NULL) AS open_price,
         if(isfinite(high_price), high_price, NULL) AS high_price,
         if(isfinite(low_price), low_price, NULL) AS low_price,
         if(isfinite(close_price), close_price, NULL) AS close_price,
         volume
  FROM price_feed
  WHERE ticker IS NOT NULL AND bar_time IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY ticker, bar_time::DATE ORDER BY fetched_at DESC, feed_id DESC) = 1
), five_years AS (
  SELECT * FROM provider WHERE trade_date BETWEEN DATE '2020-06-30' AND DATE '2025-06-30'
)"""

# Quotes returned by a refresh: stored rows for fresh tickers, provider bars otherwise.
REFRESHED_QUOTES = f"""{PROVIDER_BARS},
requested AS (SELECT ticker FROM watchlists WHERE ticker IS NOT NULL UNION SELECT 'BENCH'),
fresh AS (
  SELECT ticker FROM prices JOIN requested USING (ticker)
  GROUP BY ticker HAVING count(*) >= 200 AND max(trade_date) >= DATE '2025-06-26'
), quotes AS (
  SELECT ticker, trade_date, 'store' AS source, {BAR_VALUE_COLUMNS} FROM prices JOIN fresh USING (ticker)
  UNION ALL
  SELECT ticker, trade_date, 'provider', {BAR_VALUE_COLUMNS} FROM five_years JOIN requested USING (ticker)
  WHERE ticker NOT IN (SELECT ticker FROM fresh)
)"""

# Quotes with a finite close, plus a 1-based bar number and the daily return.
BARS = f"""
bars AS (
  SELECT *, row_number() OVER w AS bar_no,
         close_price / nullif(lag(close_price) OVER w, 0) - 1 AS daily_return
  FROM quotes WHERE isfinite(close_price) {TICKER_WINDOW}
)"""

# Requires bars. Adds cumulative growth, its running peak and the drawdown.
DRAWDOWNS = f"""
grown AS (
  SELECT *, if(daily_return IS NULL, NULL, product(1 + daily_return) OVER {CUMULATIVE_FRAME}) AS growth
  FROM bars {TICKER_WINDOW}
), peaked AS (
  SELECT *, if(growth IS NULL, NULL, max(growth) OVER {CUMULATIVE_FRAME}) AS peak FROM grown {TICKER_WINDOW}
), drawdowns AS (SELECT *, (growth - peak) / nullif(peak, 0) AS drawdown FROM peaked)"""

# Per-series aggregate expressions over drawdowns.
TOTAL_RETURN = """100 * ((arg_max(close_price, trade_date) - arg_min(close_price, trade_date))
  / nullif(arg_min(close_price, trade_date), 0))"""

SHARPE = """if(stddev_samp(daily_return) >= 1e-12,
  avg(daily_return) / stddev_samp(daily_return) * sqrt(252), NULL)"""

RISK_AGGREGATES = f"""100 * stddev_samp(daily_return) AS daily_volatility,
  {SHARPE} AS sharpe_ratio, 100 * min(drawdown) AS max_drawdown"""

METRIC_AGGREGATES = f"""{TOTAL_RETURN} AS total_return,
  100 * avg(daily_return) AS avg_daily_return, {RISK_AGGREGATES}"""

METRICS = f"""{DRAWDOWNS},
metrics AS (SELECT ticker, count(*) AS n_bars, {METRIC_AGGREGATES} FROM drawdowns GROUP BY ticker)"""

# Requires metrics. Compares each non-benchmark ticker with the benchmark.
BENCHMARK_COMPARISON = """
compared AS (
  SELECT *, (SELECT total_return FROM metrics WHERE ticker = 'BENCH') AS benchmark_return,
         (SELECT sharpe_ratio FROM metrics WHERE ticker = 'BENCH') AS benchmark_sharpe
  FROM metrics WHERE ticker <> 'BENCH'
), verdicts AS (
  SELECT *, coalesce(total_return > benchmark_return, false) AS beats_return,
         coalesce(sharpe_ratio > benchmark_sharpe, false) AS beats_sharpe
  FROM compared
)"""

# Requires bars. Adds both moving averages, the crossover signal and the strategy return.
CROSSOVER = f"""
averaged AS (
  SELECT *, if(bar_no >= 50, avg(close_price) OVER (w ROWS 49 PRECEDING), NULL) AS ma_fast,
         if(bar_no >= 200, avg(close_price) OVER (w ROWS 199 PRECEDING), NULL) AS ma_slow
  FROM bars {TICKER_WINDOW}
), signalled AS (
  SELECT *, if(ma_fast - ma_slow > 1e-12 * abs(ma_slow), 1, 0) AS signal FROM averaged
), crossover AS (
  SELECT *, lag(signal) OVER w AS held, daily_return * lag(signal) OVER w AS strategy_return
  FROM signalled {TICKER_WINDOW}
)"""

CROSSOVER_AGGREGATES = """product(1 + daily_return) AS buy_hold_multiple,
  product(1 + strategy_return) AS crossover_multiple, avg(signal) AS crossover_exposure,
  count(*) AS n_days, min(trade_date) AS window_start"""

FEATURE_COLUMNS = (
    "ma50_ratio, ma200_ratio, momentum_5, momentum_10, volatility_10, volume_change"
)

# Requires bars. Computes indicators for each bar, then drops incomplete rows.
FEATURES = f"""
indicators AS (
  SELECT *,
    if(bar_no >= 50, avg(close_price) OVER (w ROWS 49 PRECEDING), NULL)
      / nullif(close_price, 0) AS ma50_ratio,
    if(bar_no >= 200, avg(close_price) OVER (w ROWS 199 PRECEDING), NULL)
      / nullif(close_price, 0) AS ma200_ratio,
    close_price / nullif(lag(close_price, 5) OVER w, 0) - 1 AS momentum_5,
    close_price / nullif(lag(close_price, 10) OVER w, 0) - 1 AS momentum_10,
    if(count(daily_return) OVER (w ROWS 9 PRECEDING) = 10,
       stddev_samp(daily_return) OVER (w ROWS 9 PRECEDING), NULL) AS volatility_10,
    volume / nullif(lag(volume) OVER w, 0) - 1 AS volume_change,
    (lead(close_price) OVER w > close_price)::INT AS label
  FROM bars {TICKER_WINDOW}
), features AS (
  SELECT ticker, trade_date, daily_return, {FEATURE_COLUMNS}, label,
         (row_number() OVER w - 1)::INT AS row_no
  FROM indicators
  WHERE isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price)
    AND daily_return + ma50_ratio + ma200_ratio + momentum_5 + momentum_10 + volatility_10
      + volume_change + label IS NOT NULL
  {TICKER_WINDOW}
)"""

# Requires bars. Joins feature rows to imported signals and summarizes them per ticker.
SCORED = f"""{FEATURES},
called AS (
  SELECT ticker, trade_date, daily_return, label,
         if(lr_signal = 1, 1, 0) AS lr_signal, if(rf_signal = 1, 1, 0) AS rf_signal
  FROM features JOIN imported_signals USING (ticker, trade_date)
), scored AS (
  SELECT *, lag(lr_signal) OVER w AS lr_held, lag(rf_signal) OVER w AS rf_held FROM called {TICKER_WINDOW}
), models AS (
  SELECT ticker, product(1 + daily_return * lr_held) AS lr_multiple,
         product(1 + daily_return * rf_held) AS rf_multiple,
         avg(lr_signal) AS lr_exposure, avg(rf_signal) AS rf_exposure, avg(label) AS base_rate,
         product(1 + daily_return) AS buy_hold_multiple, count(*) - 1 AS n_days,
         min(trade_date) AS window_start
  FROM scored GROUP BY ticker
)"""

RULE_RESULTS = """
  SELECT ticker, 'buy_and_hold' AS strategy_name, buy_hold_multiple AS cumulative_return,
         1.0::DOUBLE AS pct_days_in_market, n_days, window_start FROM rules
  UNION ALL
  SELECT ticker, 'ma_crossover', crossover_multiple, crossover_exposure, n_days, window_start
  FROM rules"""

# Requires bars. Computes results for all four strategies from the models' first scored day.
RESULTS = f"""{CROSSOVER}, {SCORED},
rules AS (
  SELECT ticker, {CROSSOVER_AGGREGATES}
  FROM crossover LEFT JOIN (SELECT ticker, window_start AS first_scored FROM models) USING (ticker)
  WHERE bar_no >= 200 AND trade_date >= coalesce(first_scored, trade_date) GROUP BY ticker
), results AS (
  {RULE_RESULTS}
  UNION ALL
  SELECT ticker, 'logistic_regression', lr_multiple, lr_exposure, n_days, window_start FROM models
  UNION ALL
  SELECT ticker, 'random_forest', rf_multiple, rf_exposure, n_days, window_start FROM models
)"""

# Result history after upserting results with today's run date.
UPSERTED_RESULTS = """
todays_results AS (SELECT *, DATE '2025-06-30' AS run_date FROM results),
stored_results AS (
  SELECT * FROM backtest_results ANTI JOIN todays_results USING (ticker, run_date, strategy_name)
  UNION ALL BY NAME SELECT * FROM todays_results
)"""

TODAYS_SNAPSHOTS = "snapshots AS (SELECT *, DATE '2025-06-30' AS run_date FROM metrics)"

# Metric history after upserting snapshots.
UPSERTED_METRICS = """
stored_metrics AS (
  SELECT * FROM metric_snapshots ANTI JOIN snapshots USING (ticker, run_date)
  UNION ALL
  SELECT ticker, run_date, total_return, daily_volatility, sharpe_ratio, max_drawdown FROM snapshots
)"""

# Stored results with NaN and infinite values replaced by null.
FINITE_RESULTS = """
finite_results AS (
  SELECT * REPLACE (
    if(isfinite(cumulative_return), cumulative_return, NULL) AS cumulative_return,
    if(isfinite(pct_days_in_market), pct_days_in_market, NULL) AS pct_days_in_market)
  FROM backtest_results
)"""

# Export lines with their parsed fields, skip flag and rejection reason.
EXPORT_LINES = r"""
split_lines AS (
  SELECT *, [trim(part, ' ' || chr(13)) FOR part IN string_split(line_text, ',')] AS field
  FROM price_file_lines
), checked_lines AS (
  SELECT *, field = [''] OR field[1] = 'Ticker' AS is_skipped,
    if(regexp_matches(field[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND field[2][:4] <> '0000',
       try_cast(field[2][:10] AS DATE), NULL) AS trade_date,
    [part IN ('', 'NaN')
       OR (regexp_full_match(part, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND coalesce(isfinite(try_cast(part AS DOUBLE)), false))
     FOR part IN field[3:6]] AS price_is_good,
    field[7] IN ('', 'NaN') OR (regexp_full_match(field[7], '[+-]?[0-9]+')
      AND try_cast(field[7] AS BIGINT) IS NOT NULL) AS volume_is_good
  FROM split_lines
), export_lines AS (
  SELECT *, CASE WHEN is_skipped THEN NULL
                 WHEN len(field) <> 7 THEN 'field_count'
                 WHEN field[1] = '' THEN 'ticker'
                 WHEN trade_date IS NULL THEN 'date'
                 WHEN list_contains(price_is_good, false) THEN 'price'
                 WHEN NOT volume_is_good THEN 'volume' END AS reason
  FROM checked_lines
)"""
