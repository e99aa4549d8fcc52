"""Freshness checks for which tickers can be served from the store without a provider request."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.aggregates import alias_columns
from tickerloom.sources.feed import dated_deliveries


@dataclass(frozen=True)
class FreshnessRule:
    """Minimum row count and maximum age for a price history to be considered fresh.

    The default age allows for a weekend with adjacent holidays. Age is measured from midnight at
    the start of the latest trade date.
    """

    min_rows: int = 200
    max_age: timedelta = timedelta(days=5)

    def is_met(self, now: datetime) -> Column:
        """Check ``n_rows`` and ``latest_date`` against the rule at wall-clock time ``now``."""
        cutoff = F.lit((now - self.max_age).isoformat()).cast("timestamp_ntz")
        is_recent = F.col("latest_date").cast("timestamp_ntz") >= cutoff
        return F.coalesce((F.col("n_rows") >= self.min_rows) & is_recent, F.lit(False))


def distinct_tickers(df: DataFrame) -> DataFrame:
    """Return the distinct non-null tickers in ``df``, without normalising them."""
    return df.select("ticker").dropna().distinct()


def price_freshness(
    tickers: DataFrame,
    prices: DataFrame,
    now: datetime,
    rule: FreshnessRule = FreshnessRule(),
) -> DataFrame:
    """Return each requested ticker's stored row count, latest trade date and freshness flag."""
    stored_stats = prices.groupBy("ticker").agg(
        *alias_columns(n_rows=F.count("*"), latest_date=F.max("trade_date"))
    )
    return (
        distinct_tickers(tickers)
        .join(stored_stats, "ticker", "left")
        .fillna({"n_rows": 0})
        .withColumn("is_fresh", rule.is_met(now))
    )


def summarize_deliveries(feed: DataFrame) -> DataFrame:
    """Return each ticker's distinct date count, latest trade date and last fetch time.

    This is a single aggregation, so it supports streaming input. The state per ticker is a set of
    dates, bounded by the number of calendar days no matter how often the ticker is downloaded.
    """
    agg_exprs = alias_columns(
        n_rows=F.size(F.collect_set("trade_date")).cast("bigint"),
        latest_date=F.max("trade_date"),
        last_fetched_at=F.max("fetched_at"),
    )
    return dated_deliveries(feed).groupBy("ticker").agg(*agg_exprs)
