"""Queries for reading, storing and validating prices."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import freshness, price_basis, quality
from tickerloom.operators.returns import price_history
from tickerloom.plans import refresh
from tickerloom.queries import sql_parts as sql
from tickerloom.queries.common import BENCHMARK, NOW, TODAY, create_scratch_store
from tickerloom.sources import export_files
from tickerloom.sources.feed import DEFAULT_PERIOD, period_bars
from tickerloom.sources.locations import Location
from tickerloom.sources.store import HISTORY_TABLES
from tickerloom.sources.tables import read_table


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read five years of the latest provider bars per ticker, with daily return and growth."""
    feed = read_table(spark, data_dir, "price_feed")
    return price_history(period_bars(feed, DEFAULT_PERIOD, TODAY))


READ_PRICES_SQL = f"""
WITH {sql.PROVIDER_BARS}, quotes AS (SELECT * FROM five_years), {sql.BARS}, {sql.DRAWDOWNS}
SELECT ticker, trade_date, {sql.BAR_VALUE_COLUMNS}, daily_return, growth FROM grown"""


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stored bars from each ticker's start date, with return and growth from that date."""
    start_dates = read_table(spark, data_dir, "start_dates")
    return price_history(read_table(spark, data_dir, "prices"), start_dates)


LOAD_PRICES_SQL = f"""
WITH quotes AS (
  SELECT prices.* FROM prices LEFT JOIN start_dates USING (ticker)
  WHERE trade_date >= coalesce(start_date, trade_date)
), {sql.BARS}, {sql.DRAWDOWNS}
SELECT ticker, trade_date, {sql.BAR_VALUE_COLUMNS}, daily_return, growth FROM grown"""


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest delivery of each bar in the feed and return the updated price table."""
    store = create_scratch_store(spark, data_dir, "prices")
    refresh.merge_feed(store, read_table(spark, data_dir, "price_feed"))
    return store.prices.read()


UPSERT_PRICES_SQL = f"""
WITH {sql.PROVIDER_BARS}
SELECT * FROM prices ANTI JOIN provider USING (ticker, trade_date)
UNION ALL SELECT * FROM provider"""


def refresh_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watchlist and benchmark bars, from the store if fresh and the provider if stale."""
    store = create_scratch_store(spark, data_dir, "prices")
    feed = read_table(spark, data_dir, "price_feed")
    tickers = refresh.with_benchmark(
        read_table(spark, data_dir, "watchlists"), BENCHMARK
    )
    return price_history(refresh.refresh_prices(store, feed, tickers, NOW))


REFRESH_PRICES_SQL = f"""
WITH {sql.REFRESHED_QUOTES}, {sql.BARS}, {sql.DRAWDOWNS}
SELECT ticker, trade_date, source, {sql.BAR_VALUE_COLUMNS}, daily_return, growth FROM grown"""


def price_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each watchlist ticker's stored prices are fresh enough to skip a download."""
    watchlists = read_table(spark, data_dir, "watchlists")
    return freshness.price_freshness(
        watchlists, read_table(spark, data_dir, "prices"), NOW
    )


PRICE_FRESHNESS_SQL = """
SELECT ticker, count(trade_date) AS n_rows, max(trade_date) AS latest_date,
       coalesce(n_rows >= 200 AND latest_date >= DATE '2025-06-26', false) AS is_fresh
FROM (SELECT DISTINCT ticker FROM watchlists WHERE ticker IS NOT NULL)
LEFT JOIN prices USING (ticker) GROUP BY ticker"""


def create_store_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into a new store, rerun table creation and return row and null counts."""
    store = create_scratch_store(spark, data_dir, *HISTORY_TABLES)
    return store.create().profile()


CREATE_STORE_TABLES_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, column_name,
       column_name IN ('ticker', 'trade_date', 'run_date', 'strategy_name') AS is_key,
       n_rows, n_rows - n_values AS n_nulls
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM {table})
UNPIVOT (n_values FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))"""
    for table in HISTORY_TABLES
)


def price_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected export lines with the rejection reason, so they can be requested again."""
    lines = read_table(spark, data_dir, "price_file_lines")
    return export_files.rejected_lines(export_files.parse_lines(lines))


PRICE_FILE_REJECTS_SQL = f"""
WITH {sql.EXPORT_LINES}
SELECT file_id, line_no, reason, line_text FROM export_lines WHERE reason IS NOT NULL"""


def feed_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete and invalid feed rows per ticker."""
    return quality.audit_feed(read_table(spark, data_dir, "price_feed"))


FEED_QUALITY_AUDIT_SQL = """
SELECT ticker, count(*) AS n_rows, count(*) - count(DISTINCT feed_id) AS n_resent,
  count(DISTINCT bar_time::DATE) AS n_dates,
  count(DISTINCT feed_id) FILTER (bar_time IS NULL) AS n_no_time,
  count(DISTINCT feed_id) FILTER (
    close_price IS NULL OR NOT isfinite(close_price) OR close_price <= 0) AS n_bad_close,
  count(DISTINCT feed_id) FILTER (
    isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price)
    AND NOT (open_price BETWEEN low_price AND high_price
             AND close_price BETWEEN low_price AND high_price)) AS n_bad_range,
  count(DISTINCT feed_id) FILTER (volume IS NULL OR volume < 0) AS n_bad_volume,
  count(DISTINCT feed_id) FILTER (volume = 0) AS n_zero_volume
FROM price_feed GROUP BY ticker"""


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly row counts to approximate distinct tickers and bars to gauge duplication."""
    return quality.feed_coverage(read_table(spark, data_dir, "price_feed"))


def price_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect provider restatements of stored closes: isolated corrections or a new price basis."""
    feed = read_table(spark, data_dir, "price_feed")
    return quality.detect_restatements(read_table(spark, data_dir, "prices"), feed)


PRICE_RESTATEMENTS_SQL = f"""
WITH {sql.PROVIDER_BARS}, pairs AS (
  SELECT ticker, trade_date, provider.close_price / prices.close_price AS ratio,
         provider.close_price <> prices.close_price AS changed
  FROM provider JOIN prices USING (ticker, trade_date)
  WHERE provider.close_price > 0 AND prices.close_price > 0 AND isfinite(prices.close_price)
)
SELECT ticker, count(*) AS n_compared, count(*) FILTER (changed) AS n_changed,
       min(trade_date) FILTER (changed) AS first_changed,
       max(trade_date) FILTER (changed) AS last_changed,
       median(ratio) FILTER (changed) AS median_ratio, 2 * n_changed > n_compared AS new_basis
FROM pairs GROUP BY ticker"""


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the feed's splits and dividends, which explain restatements but are never stored."""
    return price_basis.corporate_actions(read_table(spark, data_dir, "price_feed"))


CORPORATE_ACTIONS_SQL = """
WITH deliveries AS (
  SELECT *, bar_time::DATE AS trade_date FROM price_feed
  WHERE ticker IS NOT NULL AND bar_time IS NOT NULL
), splits AS (
  SELECT DISTINCT ON (ticker, trade_date) ticker, trade_date, stock_splits AS split FROM deliveries
  WHERE isfinite(stock_splits) AND stock_splits > 0 ORDER BY fetched_at DESC, feed_id DESC
), payouts AS (
  SELECT ticker, trade_date, last(dividends ORDER BY fetched_at, feed_id) AS dividend,
         last(close_price / (close_price + dividends) ORDER BY fetched_at, feed_id)
           FILTER (isfinite(close_price) AND close_price > 0) AS value_kept
  FROM deliveries WHERE isfinite(dividends) AND dividends > 0 GROUP BY 1, 2
)
SELECT ticker, trade_date, split, dividend,
       if(dividend IS NULL, 1, value_kept) / coalesce(split, 1) AS price_factor
FROM splits FULL JOIN payouts USING (ticker, trade_date)"""


def repair_price_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge store and feed on one price basis to avoid false jumps from splits and dividends."""
    prices, feed = (
        read_table(spark, data_dir, name) for name in ("prices", "price_feed")
    )
    has_downloads = Location(spark, f"{data_dir}/price_downloads.parquet").exists()
    downloads = (
        read_table(spark, data_dir, "price_downloads") if has_downloads else None
    )
    return price_basis.repair_price_basis(prices, feed, downloads)


def missing_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of missing trading days per ticker, which row-based windows silently span."""
    return quality.missing_bar_gaps(read_table(spark, data_dir, "prices"), BENCHMARK)


MISSING_BAR_GAPS_SQL = f"""
WITH {sql.STORED_QUOTES}, {sql.BARS},
spans AS (SELECT ticker, min(trade_date) AS since, max(trade_date) AS until FROM bars GROUP BY 1),
expected AS (
  SELECT spans.ticker, trade_date, bar_no AS day_no
  FROM spans JOIN bars ON bars.ticker = 'BENCH' AND trade_date BETWEEN since AND until
), missed AS (
  SELECT *, day_no - row_number() OVER w AS gap
  FROM expected ANTI JOIN bars USING (ticker, trade_date) {sql.TICKER_WINDOW}
)
SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS n_missing
FROM missed GROUP BY ticker, gap"""
