"""Deduplicate the provider's price feed to one bar per ticker and day."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numeric import finite_or_null
from tickerloom.sources.periods import period_start
from tickerloom.sources.schemas import BAR_COLUMNS, BAR_KEY, PRICE_COLUMNS
from tickerloom.sources.versions import latest_per_key

DEFAULT_PERIOD = "5y"

# Deduplication order: keep the latest fetch, breaking ties by the highest feed id.
DELIVERY_ORDER = ("fetched_at", "feed_id")


def _has_bar_key() -> Column:
    return F.col("ticker").isNotNull() & F.col("bar_time").isNotNull()


def rejected_deliveries(feed: DataFrame) -> DataFrame:
    """Return feed records with a null ``ticker`` or ``bar_time``."""
    return feed.filter(~_has_bar_key())


def dated_deliveries(feed: DataFrame) -> DataFrame:
    """Filter to feed records with a ``ticker`` and ``bar_time``, and add ``trade_date``."""
    return feed.filter(_has_bar_key()).withColumn(
        "trade_date", F.col("bar_time").cast("date")
    )


def delivered_bars(feed: DataFrame) -> DataFrame:
    """Convert records to bars with ``DELIVERY_ORDER`` columns. Non-finite prices become null."""
    bars = dated_deliveries(feed).select(*BAR_COLUMNS, *DELIVERY_ORDER)
    return bars.withColumns({name: finite_or_null(name) for name in PRICE_COLUMNS})


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest record per ticker and day, without filling nulls from older records."""
    return latest_per_key(delivered_bars(feed), BAR_KEY, DELIVERY_ORDER)


def provider_bars(feed: DataFrame) -> DataFrame:
    """Return the provider's latest version of every bar, using the price table's schema."""
    return latest_deliveries(feed).select(*BAR_COLUMNS)


def period_deliveries(feed: DataFrame, period: str, end: date) -> DataFrame:
    """Return the deduplicated records in the trailing ``period``, with both bounds inclusive."""
    start = period_start(period, end)
    trade_date = F.col("trade_date")
    return latest_deliveries(feed).filter(
        trade_date.between(start, end) if start else trade_date <= end
    )


def period_bars(feed: DataFrame, period: str, end: date) -> DataFrame:
    """Return :func:`period_deliveries` projected to the price table's schema."""
    return period_deliveries(feed, period, end).select(*BAR_COLUMNS)
