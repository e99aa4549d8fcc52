"""Daily returns, growth and drawdown: the base columns for all other analyses."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numeric import is_finite
from tickerloom.functions.timeline import BY_TICKER, Timeline


def filter_usable_bars(prices: DataFrame) -> DataFrame:
    """Keep rows with a finite close. Window functions skip dropped rows as they do holidays."""
    return prices.filter(is_finite("close_price"))


def daily_returns(prices: DataFrame) -> DataFrame:
    """Return the usable bars with ``daily_return``, which is null for a ticker's first bar."""
    return filter_usable_bars(prices).withColumn(
        "daily_return", BY_TICKER.change("close_price")
    )


def with_growth(returns: DataFrame, timeline: Timeline = BY_TICKER) -> DataFrame:
    """Add ``growth``, the compounded value of one unit invested at the first close."""
    return returns.withColumn("growth", timeline.compound("daily_return"))


def with_drawdown(returns: DataFrame, timeline: Timeline = BY_TICKER) -> DataFrame:
    """Add ``growth``, its running ``peak``, and the fractional ``drawdown`` from that peak.

    Growth begins with the first return, so the first close is never a peak: closes of 100, 50 and
    60 have no drawdown.
    """
    growth, peak = F.col("growth"), F.col("peak")
    return (
        with_growth(returns, timeline)
        .withColumn("peak", F.when(growth.isNotNull(), timeline.so_far(F.max(growth))))
        .withColumn("drawdown", F.try_divide(growth - peak, peak))
    )


def with_moving_averages(bars: DataFrame, *window_sizes: int) -> DataFrame:
    """Add a moving average of the close for each window size, skipping existing columns."""
    sizes_by_name = {_moving_average_name(size): size for size in window_sizes}
    missing = {
        name: size for name, size in sizes_by_name.items() if name not in bars.columns
    }
    return (
        BY_TICKER.with_trailing_means(bars, "close_price", missing) if missing else bars
    )


def moving_average(window_size: int) -> Column:
    """Return the column that :func:`with_moving_averages` added for this window size."""
    return F.col(_moving_average_name(window_size))


def _moving_average_name(window_size: int) -> str:
    return f"mean_close_{window_size}"


def is_on_or_after_start() -> Column:
    """Check whether the row is dated on or after ``start_date``. A null start sets no limit."""
    return F.isnull("start_date") | (F.col("trade_date") >= F.col("start_date"))


def filter_by_start_dates(
    df: DataFrame, start_dates: DataFrame | date | None
) -> DataFrame:
    """Keep rows on or after their ticker's start date. A ticker without one keeps all its rows.

    A single date applies to all tickers and is pushed down to the file scans.
    """
    if start_dates is None:
        return df
    if isinstance(start_dates, date):
        return df.filter(F.col("trade_date") >= start_dates)
    ticker_starts = start_dates.select("ticker", "start_date")
    return (
        df.join(ticker_starts, "ticker", "left")
        .filter(is_on_or_after_start())
        .drop("start_date")
    )


def price_history(
    prices: DataFrame,
    start_dates: DataFrame | date | None = None,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Return bars with ``daily_return`` and ``growth``, both computed from the start date."""
    if tickers is not None:
        prices = prices.filter(F.col("ticker").isin(list(tickers)))
    return with_growth(daily_returns(filter_by_start_dates(prices, start_dates)))
