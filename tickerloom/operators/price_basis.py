"""Normalize stored bars and downloads from different dates to a common price basis.

The provider adjusts a download for the splits and dividends known on the day it is fetched. Merging
an old download with a newer one therefore leaves a spurious price jump wherever the newer one
doesn't cover the full history. A store that has been updated incrementally has the same problem.

A *vintage* is a set of a ticker's bars on one basis: everything fetched on one day, or a segment of
the store. Each vintage is linked to a newer one by a price ratio, using the first method that
applies:

``overlap``
    Compare the dates present in both vintages. This also detects unannounced adjustments.
``announcement``
    Use the corporate actions between the two, if both download dates are known.
``seam``
    Use the price jump at the end of a stored segment, if it matches a split.

The product of the ratios along the links is the adjustment factor to the latest basis.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.cluster import INPUT_BYTES_PER_TASK, tasks_for_input
from tickerloom.functions.aggregates import alias_columns
from tickerloom.functions.numeric import is_positive
from tickerloom.functions.timeline import BY_TICKER, Timeline
from tickerloom.operators.returns import daily_returns, filter_usable_bars
from tickerloom.session import temporary_defaults, temporary_settings
from tickerloom.sources.buckets import stage_bucketed
from tickerloom.sources.feed import DELIVERY_ORDER, dated_deliveries, delivered_bars
from tickerloom.sources.schemas import BAR_COLUMNS, BAR_KEY, PRICE_COLUMNS
from tickerloom.sources.versions import latest_per_key

# With this many overlapping days, the median is robust to one corrected and one incomplete bar.
# Fewer days are accepted if their ratios are within ``MATCH_TOLERANCE``, or all show the same jump.
MIN_SHARED_DAYS = 5
MATCH_TOLERANCE = 1e-3

# A price move of at least this factor, up or down, may indicate a basis change.
JUMP_THRESHOLD = 1.24

# A share factor within this relative tolerance of the announced one, or of 1, snaps to that value.
SPLIT_TOLERANCE = 0.1

# Sort order within a day: corporate actions, then the store, then downloads. A stored segment with
# no download date uses the date of its last bar, the earliest it could have been fetched.
ORIGINS = ("event", "undated", "store", "provider")

BY_VINTAGE = Timeline("ticker", order="vintage")


def repair_price_basis(
    prices: DataFrame, feed: DataFrame, downloads: DataFrame | None = None
) -> DataFrame:
    """Return each day's latest usable bar from the store or feed, on its ticker's latest basis.

    ``downloads`` provides the ``downloaded_on`` date of stored rows, where known. Stored rows that
    were upserted from ``feed`` are detected without it.

    ``price_factor`` is the multiplier applied to the bar's prices, or 1 if no adjustment was
    needed. ``rests_on`` is the method used to link the bar's vintage, or "newest". Volumes are
    adjusted for splits but not dividends. ``daily_return`` is computed from the adjusted closes.
    """
    versions = _stage_versions(prices, feed, downloads)
    factors = _compute_cumulative_factors(
        _links(_build_vintage_links(versions), corporate_actions(feed))
    )
    price_factor = F.col("basis.price_factor")
    share_factor = F.col("basis.share_factor")
    volume = F.rint(F.col("volume") * share_factor).try_cast("bigint")
    repaired = (
        versions.filter(F.col("vintage") == F.col("newest_vintage"))
        .join(factors, "ticker")
        .withColumn("basis", F.element_at("factors", F.col("vintage")))
        .select(
            *BAR_KEY,
            F.when(_has_origin("provider"), "provider")
            .otherwise("store")
            .alias("source"),
            *((F.col(name) * price_factor).alias(name) for name in PRICE_COLUMNS),
            F.when(share_factor == 1, F.col("volume"))
            .otherwise(volume)
            .alias("volume"),
            price_factor,
            "basis.rests_on",
        )
    )
    return daily_returns(repaired)


def corporate_actions(feed: DataFrame) -> DataFrame:
    """Return the announced splits and dividends per ticker and date.

    ``split`` is the number of new shares per old one and ``dividend`` the cash paid per share; each
    is null on a day without one. Each comes from the latest delivery that reports it, so a later
    delivery that omits an action doesn't retract it. ``price_factor`` is their combined multiplier
    for earlier prices, and is null if no delivery of the dividend had a usable close.
    """
    close = F.col("close_price")
    dividend = F.col("dividends")
    has_split = is_positive("stock_splits")
    has_dividend = is_positive(dividend)

    def latest_value(value: Column, condition: Column) -> Column:
        return F.max_by(value, F.when(condition, F.struct(*DELIVERY_ORDER)))

    split = latest_value(F.col("stock_splits"), has_split)
    cash = latest_value(dividend, has_dividend)
    dividend_factor = latest_value(
        F.try_divide(close, close + dividend), has_dividend & is_positive(close)
    )
    factor = F.when(cash.isNull(), 1.0).otherwise(dividend_factor) / F.coalesce(
        split, F.lit(1.0)
    )
    return (
        dated_deliveries(feed.filter(has_split | has_dividend))
        .groupBy(*BAR_KEY)
        .agg(*alias_columns(split=split, dividend=cash, price_factor=factor))
    )


def _vintage(day: Column, origin: str) -> Column:
    """Encode a vintage as an integer that sorts by date, then by position in ``ORIGINS``."""
    return F.unix_date(day) * len(ORIGINS) + ORIGINS.index(origin)


def _has_origin(origin: str) -> Column:
    return F.pmod("vintage", len(ORIGINS)) == ORIGINS.index(origin)


def _ratio(new: Column, old: Column) -> Column:
    return F.when(is_positive(new) & is_positive(old), F.try_divide(new, old))


def _is_jump(ratio: Column) -> Column:
    return (ratio >= JUMP_THRESHOLD) | (ratio <= 1 / JUMP_THRESHOLD)


def _is_within_tolerance(
    value: Column, reference: Column, tolerance: float = SPLIT_TOLERANCE
) -> Column:
    return F.abs(F.try_divide(value, reference) - 1) < tolerance


def _stage_versions(
    prices: DataFrame, feed: DataFrame, downloads: DataFrame | None
) -> DataFrame:
    """Stage the output of :func:`_build_versions`, bucketed by ticker to avoid further shuffles.

    Input splits, shuffle partitions and buckets scale with the input size so that sorts don't spill.
    """
    spark = prices.sparkSession
    partitions_key = "spark.sql.shuffle.partitions"
    n_tasks = max(spark.sparkContext.defaultParallelism, tasks_for_input(prices, feed))
    with (
        temporary_defaults(
            spark, {"spark.sql.files.maxPartitionBytes": str(INPUT_BYTES_PER_TASK)}
        ),
        temporary_settings(
            spark,
            {partitions_key: str(max(n_tasks, int(spark.conf.get(partitions_key))))},
        ),
    ):
        versions = _build_versions(prices, feed, downloads, n_tasks)
        return stage_bucketed(versions, "price_versions", "ticker", n_tasks)


def _build_versions(
    prices: DataFrame, feed: DataFrame, downloads: DataFrame | None, n_partitions: int
) -> DataFrame:
    """Return one bar per ticker, date and vintage, with that date's latest vintage and close.

    After deduplication within each vintage, a ticker's row count is bounded by the calendar. The
    rows are then repartitioned by ticker, and every later step reuses that partitioning. Download
    dates are unioned with the bars, since a join would shuffle the store again.
    """
    fetched = filter_usable_bars(delivered_bars(feed)).withColumn(
        "vintage", _vintage(F.col("fetched_at").cast("date"), "provider")
    )
    fetched = latest_per_key(fetched, (*BAR_KEY, "vintage"), DELIVERY_ORDER)
    stored = filter_usable_bars(prices).select(*BAR_COLUMNS)
    stored = stored.withColumn("downloaded_on", F.lit(None).cast("date"))
    rows = fetched.select(*BAR_COLUMNS, "vintage").unionByName(
        stored, allowMissingColumns=True
    )
    if downloads is not None:
        download_dates = downloads.select(*BAR_KEY, "downloaded_on").dropna()
        rows = rows.unionByName(download_dates, allowMissingColumns=True)

    bars = _drop_upserted_copies(
        _with_download_dates(rows.repartition(n_partitions, "ticker"))
    )
    same_day_window = _date_desc_window().rangeBetween(
        Window.currentRow, Window.currentRow
    )
    return _assign_stored_vintages(bars).withColumns(
        {
            "newest_vintage": F.max("vintage").over(same_day_window),
            "newest_close": F.max_by("close_price", "vintage").over(same_day_window),
        }
    )


def _date_desc_window() -> WindowSpec:
    return BY_TICKER.window.orderBy(F.desc("trade_date"))


def _with_download_dates(rows: DataFrame) -> DataFrame:
    """Return only the bar rows, with ``download_end`` if fetched or ``downloaded_on`` if stored."""
    downloaded_on = F.max("downloaded_on").over(Window.partitionBy(*BAR_KEY))
    download_end = F.max("trade_date").over(Window.partitionBy("ticker", "vintage"))
    return (
        rows.withColumn("download_end", download_end)
        .withColumn("downloaded_on", F.when(F.isnull("vintage"), downloaded_on))
        .filter(F.isnotnull("close_price"))
    )


def _drop_upserted_copies(rows: DataFrame) -> DataFrame:
    """Drop stored rows that were upserted from a feed download, keeping the feed's rows.

    A stored row is a copy if its close matches the download's and the store extends to that
    download's last date. Treating copies as an overlap would only compare the download with itself.
    """
    trade_date = F.col("trade_date")
    is_stored = F.isnull("vintage")
    store_end = BY_TICKER.overall(F.max(F.when(is_stored, trade_date)))
    merged_close = F.when(
        ~is_stored & (F.col("download_end") <= store_end), F.col("close_price")
    )
    merged_closes = F.collect_set("merged_close").over(Window.partitionBy(*BAR_KEY))
    return (
        rows.withColumn("merged_close", merged_close)
        .withColumn(
            "is_copy", is_stored & F.array_contains(merged_closes, F.col("close_price"))
        )
        .filter(~F.col("is_copy"))
        .drop("download_end", "merged_close", "is_copy")
    )


def _assign_stored_vintages(bars: DataFrame) -> DataFrame:
    """Assign each stored row a vintage from its download date or the end of its undated segment.

    An undated row between two rows of the same download inherits their date. Undated segments are
    split at every price jump. Fetched rows pass through unchanged, since handling them separately
    would compute ``bars`` twice.
    """
    from_current, after_current = (
        _date_desc_window().rowsBetween(Window.unboundedPreceding, end)
        for end in (0, -1)
    )

    def next_stored_value(value: Column) -> Column:
        return F.last(F.when(F.isnull("vintage"), value), ignorenulls=True).over(
            after_current
        )

    nearest_download = F.last("downloaded_on", ignorenulls=True)
    close = F.col("close_price")
    next_close = F.col("next_close")
    is_segment_end = (
        next_close.isNull()
        | F.col("next_is_dated")
        | _is_jump(_ratio(next_close, close))
    )
    next_columns = {
        "next_close": next_stored_value(close),
        "next_is_dated": next_stored_value(F.isnotnull("downloaded_on")),
    }
    dated = _vintage(F.col("downloaded_on"), "store")
    undated = _vintage(F.min("run_end").over(from_current), "undated")
    # Apply the only ascending window first, so the sort order is reversed only once.
    return (
        bars.withColumn("before", BY_TICKER.so_far(nearest_download))
        .withColumn(
            "downloaded_on",
            F.when(
                F.col("before") == nearest_download.over(from_current), F.col("before")
            ),
        )
        .withColumns(next_columns)
        .withColumn(
            "run_end", F.when(F.isnull("vintage") & is_segment_end, F.col("trade_date"))
        )
        .select(*BAR_COLUMNS, F.coalesce("vintage", dated, undated).alias("vintage"))
    )


def _build_vintage_links(versions: DataFrame) -> DataFrame:
    """Build each vintage's ``overlap`` and ``seam`` links: a newer ``target`` and a ``ratio``."""
    is_newest = F.col("vintage") == F.col("newest_vintage")
    ratio = F.when(~is_newest, _ratio(F.col("newest_close"), F.col("close_price")))
    n_days = F.sum("n_days")
    min_ratio = F.min("ratio")
    max_ratio = F.max("ratio")
    is_reliable = (
        (n_days >= MIN_SHARED_DAYS)
        | _is_within_tolerance(min_ratio, max_ratio, MATCH_TOLERANCE)
        & ((n_days > 1) | (min_ratio == 1))
        | _is_within_tolerance(min_ratio, max_ratio)
        & _is_jump(min_ratio)
        & _is_jump(max_ratio)
    )
    median = F.percentile("ratio", 0.5, F.col("n_days"))
    overlap = F.when(
        is_reliable,
        F.struct(*alias_columns(n_days=n_days, target=F.col("target"), ratio=median)),
    )
    # Most ratios are exactly 1, so pre-aggregating by ratio leaves few rows for the median to sort.
    overlaps = (
        versions.groupBy(
            "ticker",
            "vintage",
            *alias_columns(target=F.col("newest_vintage"), ratio=ratio),
        )
        .agg(F.count(ratio).alias("n_days"))
        .groupBy("ticker", "vintage", "target")
        .agg(overlap.alias("overlap"))
    )

    close = F.col("close_price")
    target = BY_TICKER.following("vintage")
    seam_fields = alias_columns(
        target=target, ratio=_ratio(BY_TICKER.following(close), close)
    )
    seam = F.when(target > F.col("vintage"), F.struct("trade_date", *seam_fields))
    seams = versions.filter(is_newest & is_positive(close)).withColumn("seam", seam)
    return (
        seams.filter(F.isnotnull("seam"))
        .select("ticker", "vintage", "seam")
        .unionByName(overlaps.drop("target"), allowMissingColumns=True)
        .groupBy("ticker", "vintage")
        .agg(*alias_columns(overlap=F.max("overlap"), seam=F.max("seam")))
    )


def _links(candidate_links: DataFrame, actions: DataFrame) -> DataFrame:
    """Select the best ``link`` per vintage and add the factors for later splits and dividends."""
    split = F.coalesce("split", F.lit(1.0))
    events = actions.select(
        "ticker",
        _vintage(F.col("trade_date"), "event").alias("vintage"),
        *alias_columns(
            split=split, payout=F.coalesce(F.col("price_factor") * split, F.lit(1.0))
        ),
    )

    def multiply_later_factors(name: str) -> Column:
        product = F.product(F.coalesce(name, F.lit(1.0)))
        return F.try_divide(BY_VINTAGE.overall(product), BY_VINTAGE.so_far(product))

    def build_link(method: str, target: Column, ratio: Column) -> Column:
        return F.struct(
            *alias_columns(target=target, ratio=ratio, rests_on=F.lit(method))
        )

    announced_ratio = F.try_divide("later_payouts", "later_splits")
    announced_ratio = F.try_divide(
        announced_ratio, BY_VINTAGE.following(announced_ratio)
    )
    next_vintage = BY_VINTAGE.following("vintage")

    # Correct only the part of a jump at a seam that one split, or all later splits combined, explain.
    jump = F.col("seam.ratio")
    splits = F.array_prepend("splits", F.col("later_splits"))
    matching_splits = F.filter(
        splits, lambda x: _is_jump(jump) & _is_within_tolerance(jump * x, F.lit(1))
    )
    seam_adjustment = 1 / F.coalesce(F.get(matching_splits, 0), F.lit(1.0))
    # An undated segment may already be adjusted for actions after its last bar. Splits are
    # detectable at the seam. Dividends are too small, so they apply only after the end of the store.
    reduces_jump = F.abs(F.log(jump) - F.log(announced_ratio)) < F.abs(F.log(jump))
    is_unadjusted = F.when(_is_jump(announced_ratio), reduces_jump).otherwise(
        F.col("ends_store") & (seam_adjustment == 1)
    )
    use_seam = _has_origin("undated") & F.isnotnull("seam") & ~is_unadjusted

    stored_vintage = F.when(
        _has_origin("undated") | _has_origin("store"), F.col("vintage")
    )
    return (
        candidate_links.unionByName(events, allowMissingColumns=True)
        .withColumns(
            {
                "later_splits": multiply_later_factors("split"),
                "later_payouts": multiply_later_factors("payout"),
                "splits": BY_VINTAGE.overall(
                    F.collect_list(F.nullif("split", F.lit(1.0)))
                ),
                "ends_store": F.col("vintage")
                == BY_VINTAGE.overall(F.max(stored_vintage)),
            }
        )
        .filter(~_has_origin("event"))
        .withColumn(
            "link",
            F.when(
                next_vintage.isNull(), build_link("newest", next_vintage, F.lit(1.0))
            )
            .when(
                F.isnotnull("overlap"),
                build_link("overlap", F.col("overlap.target"), F.col("overlap.ratio")),
            )
            .when(use_seam, build_link("seam", F.col("seam.target"), seam_adjustment))
            .otherwise(build_link("announcement", next_vintage, announced_ratio)),
        )
    )


def _compute_cumulative_factors(links: DataFrame) -> DataFrame:
    """Multiply link ratios into a per-ticker map of ``factors`` from each vintage to the latest.

    A ticker has at most three vintages per calendar day, which bounds the collected list of links.
    """

    def accumulate_factor(acc: Column, link: Column) -> Column:
        factor = F.coalesce(
            link["ratio"] * F.try_element_at(acc, link["target"]), F.lit(1.0)
        )
        return F.map_concat(acc, F.create_map(link["vintage"], factor))

    def build_factor_struct(link: Column, factor: Column) -> Column:
        share_factor = _share_factor(link, factor)
        return F.struct(
            *alias_columns(
                price_factor=factor,
                share_factor=share_factor,
                rests_on=link["rests_on"],
            )
        )

    link = F.struct("vintage", "link.*", "later_splits", "later_payouts")
    chains = links.groupBy("ticker").agg(
        F.sort_array(F.collect_list(link), False).alias("links")
    )
    price_factors = F.aggregate(
        "links", F.create_map().cast("map<int,double>"), accumulate_factor
    )
    factors = F.zip_with("links", F.map_values(price_factors), build_factor_struct)
    return chains.select(
        "ticker", F.map_from_arrays("links.vintage", factors).alias("factors")
    )


def _share_factor(link: Column, price_factor: Column) -> Column:
    """Derive the share count multiplier from the part of the price factor not due to dividends."""
    implied = F.try_divide(link["later_payouts"], price_factor)
    announced = link["later_splits"]
    return (
        F.when(_is_within_tolerance(implied, announced), announced)
        .when(_is_within_tolerance(implied, F.lit(1)), 1.0)
        .otherwise(implied)
    )
