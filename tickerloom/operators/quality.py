"""Data quality checks for the provider's feed and the stored prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.aggregates import alias_columns
from tickerloom.functions.numeric import all_finite, is_positive
from tickerloom.functions.timeline import BY_TICKER
from tickerloom.operators.benchmark import benchmark_bars
from tickerloom.operators.returns import filter_usable_bars
from tickerloom.sources.feed import dated_deliveries, provider_bars
from tickerloom.sources.schemas import BAR_KEY, PRICE_COLUMNS

# HyperLogLog sketches with 2^14 buckets estimate a distinct count with a standard error of 0.8%.
SKETCH_BITS = 14


def _defect_conditions() -> dict[str, Column]:
    """Return the condition for each delivery defect, keyed by the name of its count column."""
    volume = F.col("volume")
    high_too_low = F.col("high_price") < F.greatest(*PRICE_COLUMNS)
    low_too_high = F.col("low_price") > F.least(*PRICE_COLUMNS)
    return {
        "n_no_time": F.isnull("bar_time"),
        "n_bad_close": F.isnull("close_price") | ~is_positive("close_price"),
        "n_bad_range": all_finite(*PRICE_COLUMNS) & (high_too_low | low_too_high),
        "n_bad_volume": volume.isNull() | (volume < 0),
        "n_zero_volume": volume == 0,
    }


def audit_feed(feed: DataFrame) -> DataFrame:
    """Count each ticker's duplicate rows and the defects in its distinct deliveries.

    Both aggregations use partial aggregation, and a ticker's set of dates is bounded by the
    calendar, so a feed skewed towards one ticker causes no bottleneck.
    """
    defects = _defect_conditions()
    trade_date = F.col("bar_time").cast("date").alias("trade_date")
    deliveries = feed.groupBy(
        "feed_id", "ticker", trade_date, *alias_columns(**defects)
    ).count()
    return deliveries.groupBy("ticker").agg(
        *alias_columns(
            n_rows=F.sum("count"),
            n_resent=F.sum("count") - F.count("*"),
            n_dates=F.size(F.collect_set("trade_date")).cast("bigint"),
            **{name: F.count_if(name) for name in defects},
        )
    )


def feed_coverage(feed: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct ticker and bar counts per download month."""

    def approx_distinct(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)
        )

    month = F.trunc(F.col("fetched_at").cast("date"), "month").alias("month_start")
    counts = alias_columns(
        n_rows=F.count("*"),
        n_tickers=approx_distinct("ticker"),
        n_bars=approx_distinct(*BAR_KEY),
    )
    return dated_deliveries(feed).groupBy(month).agg(*counts)


def detect_restatements(prices: DataFrame, feed: DataFrame) -> DataFrame:
    """Summarize, per ticker, the stored closes that differ from the provider's latest values.

    A few changes indicate corrections. If most closes changed, the ticker is flagged as
    ``new_basis``, and ``median_ratio`` is the adjustment factor.
    """

    def select_closes(bars: DataFrame, name: str) -> DataFrame:
        valid_bars = bars.filter(is_positive("close_price"))
        return valid_bars.select(*BAR_KEY, F.col("close_price").alias(name))

    pairs = select_closes(provider_bars(feed), "stated").join(
        select_closes(prices, "stored"), list(BAR_KEY)
    )
    changed = F.col("stated") != F.col("stored")
    changed_date = F.when(changed, F.col("trade_date"))
    return pairs.groupBy("ticker").agg(
        *alias_columns(
            n_compared=F.count("*"),
            n_changed=F.count_if(changed),
            first_changed=F.min(changed_date),
            last_changed=F.max(changed_date),
            median_ratio=F.median(F.when(changed, F.col("stated") / F.col("stored"))),
            new_basis=2 * F.count_if(changed) > F.count("*"),
        )
    )


def missing_bar_gaps(prices: DataFrame, benchmark: str) -> DataFrame:
    """Find gaps within each ticker's history, using the benchmark as the trading calendar."""
    trading_days = benchmark_bars(prices, benchmark).select(
        "trade_date", BY_TICKER.position().alias("day_number")
    )
    days_between = F.sequence(
        F.date_add("previous_date", 1), F.date_sub("trade_date", 1)
    )
    missing_days = (
        filter_usable_bars(prices)
        .withColumn("previous_date", BY_TICKER.previous("trade_date"))
        .filter(F.datediff("trade_date", "previous_date") > 1)
        .select("ticker", F.explode(days_between).alias("trade_date"))
        .join(F.broadcast(trading_days), "trade_date")
    )
    aggregates = alias_columns(
        gap_start=F.min("trade_date"),
        gap_end=F.max("trade_date"),
        n_missing=F.count("*"),
    )
    # Gaps and islands: day number minus row position is constant across consecutive trading days.
    return (
        missing_days.withColumn("gap", F.col("day_number") - BY_TICKER.position())
        .groupBy("ticker", "gap")
        .agg(*aggregates)
        .drop("gap")
    )
