"""Refresh the price store from the provider feed."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.cluster import checkpoint, run_in_parallel, stage_as_parquet
from tickerloom.operators.freshness import FreshnessRule, price_freshness
from tickerloom.sources.feed import (
    DEFAULT_PERIOD,
    period_deliveries,
    rejected_deliveries,
    latest_deliveries,
)
from tickerloom.sources.schemas import BAR_COLUMNS, BAR_KEY
from tickerloom.sources.store import Store

# Broadcast threshold for a ticker list, and the per-ticker overhead used to estimate its size.
MAX_BROADCAST_BYTES = 64 * 2**20
BYTES_PER_ENTRY = 64


def merge_feed(store: Store, feed: DataFrame) -> None:
    """Upsert the latest delivery of each bar and quarantine rows missing a ticker or timestamp.

    Bars are stored with their download time so that late-arriving older rows cannot overwrite
    them, in either batch or streaming merges.
    """
    bars = latest_deliveries(feed)
    rejects = rejected_deliveries(feed).dropDuplicates(["feed_id"])
    run_in_parallel(
        store.spark,
        lambda: store.prices.upsert(bars, keys_are_distinct=True),
        lambda: store.rejected_deliveries.upsert(rejects, keys_are_distinct=True),
    )


def with_benchmark(tickers: DataFrame, benchmark: str) -> DataFrame:
    """Append the benchmark to the requested tickers."""
    benchmark_df = tickers.sparkSession.range(0, 1, 1, 1).select(
        F.lit(benchmark).alias("ticker")
    )
    return tickers.select("ticker").unionByName(benchmark_df)


def stale_downloads(
    feed: DataFrame, freshness: DataFrame, period: str, end: date
) -> DataFrame:
    """Return the deduplicated deliveries within the period for stale tickers.

    If the stale ticker list is small enough to broadcast, it filters the feed during the scan.
    Otherwise the feed is first deduplicated to one row per ticker and day, so that frequently
    downloaded tickers cannot skew the join.
    """
    stale = freshness.filter(~F.col("is_fresh")).select("ticker")
    (n_bytes,) = stale.agg(F.sum(F.octet_length("ticker") + BYTES_PER_ENTRY)).head()
    if (n_bytes or 0) <= MAX_BROADCAST_BYTES:
        return period_deliveries(
            feed.join(F.broadcast(stale), "ticker", "left_semi"), period, end
        )
    return period_deliveries(feed, period, end).join(stale, "ticker")


def served_bars(
    stored: DataFrame, downloads: DataFrame, freshness: DataFrame
) -> DataFrame:
    """Union stored bars for fresh tickers with downloads for stale ones, tagged by source."""

    def with_source(bars: DataFrame, source: str) -> DataFrame:
        return bars.select(
            *BAR_KEY, F.lit(source).alias("source"), *BAR_COLUMNS[len(BAR_KEY) :]
        )

    fresh_bars = stored.join(freshness.filter("is_fresh"), "ticker", "left_semi")
    return with_source(fresh_bars, "store").unionByName(
        with_source(downloads, "provider")
    )


def refresh_prices(
    store: Store,
    feed: DataFrame,
    tickers: DataFrame,
    now: datetime,
    period: str = DEFAULT_PERIOD,
    rule: FreshnessRule = FreshnessRule(),
) -> DataFrame:
    """Upsert feed bars for stale tickers and return them with the stored bars of fresh tickers."""
    stored = store.prices.read()
    freshness = checkpoint(price_freshness(tickers, stored, now, rule))
    downloads = stage_as_parquet(
        stale_downloads(feed, freshness, period, now.date()), "downloads"
    )
    store.prices.upsert(downloads, keys_are_distinct=True)
    return served_bars(stored, store.prices.aligned(downloads), freshness)
