"""Technical indicators and labelled training data for the price direction models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.cluster import repartition_for_sort
from tickerloom.functions.aggregates import correlation, alias_columns
from tickerloom.functions.numeric import all_finite
from tickerloom.functions.timeline import BY_TICKER
from tickerloom.operators.returns import (
    daily_returns,
    moving_average,
    with_moving_averages,
)
from tickerloom.sources.schemas import BAR_KEY, PRICE_COLUMNS

FEATURES = (
    "ma50_ratio",
    "ma200_ratio",
    "momentum_5",
    "momentum_10",
    "volatility_10",
    "volume_change",
)

# Number of bars needed to compute a bar's features, including the bar itself.
LOOKBACK_BARS = 200


def indicator_inputs() -> list[Column]:
    """Return only the columns the indicators need, to minimise shuffled and stored data."""
    return alias_columns(
        close_price=F.col("close_price"),
        volume=F.col("volume"),
        has_all_prices=F.coalesce(all_finite(*PRICE_COLUMNS), F.lit(False)),
    )


def with_indicators(inputs: DataFrame) -> DataFrame:
    """Add returns, features, ``label`` and ``label_date`` to usable :func:`indicator_inputs` rows.

    The label is 1 if the next close is higher, 0 otherwise, and null for the latest bar.
    """
    close = F.col("close_price")
    # Apply the windows over input columns first so Spark can evaluate them in a single pass.
    bars = daily_returns(inputs).withColumns(
        {
            "momentum_5": BY_TICKER.change(close, 5),
            "momentum_10": BY_TICKER.change(close, 10),
            "volume_change": BY_TICKER.change("volume"),
            "label": (BY_TICKER.following(close) > close).cast("int"),
            "label_date": BY_TICKER.following("trade_date"),
        }
    )
    bars = with_moving_averages(bars, 50, 200)
    bars = BY_TICKER.with_short_deviation(bars, "daily_return", 10, "volatility_10")
    return bars.withColumns(
        {
            "ma50_ratio": F.try_divide(moving_average(50), close),
            "ma200_ratio": F.try_divide(moving_average(200), close),
        }
    )


def is_feature_row() -> Column:
    """Return whether a bar is valid for training: it has a label, all prices and all features."""
    return (
        F.isnotnull("label")
        & F.col("has_all_prices")
        & all_finite("daily_return", *FEATURES)
    )


def is_forecast_row() -> Column:
    """Return whether a bar is its ticker's latest and has all features for a next-day forecast."""
    return F.isnull("label") & all_finite(*FEATURES)


def build_indicators(prices: DataFrame) -> DataFrame:
    """Compute the daily return, features and label for each usable bar."""
    inputs = prices.select(*BAR_KEY, *indicator_inputs())
    return with_indicators(repartition_for_sort(inputs, "ticker"))


def technical_indicators(prices: DataFrame) -> DataFrame:
    """Compute the daily return and the six features for each bar, with nulls where undefined."""
    return build_indicators(prices).select(*BAR_KEY, "daily_return", *FEATURES)


def build_features(prices: DataFrame) -> DataFrame:
    """Build the model input from complete, labelled rows.

    Incomplete bars are dropped only after all windows are computed, so they still contribute to
    the lookback windows and labels of neighbouring bars.
    """
    feature_rows = build_indicators(prices).filter(is_feature_row())
    return feature_rows.select(*BAR_KEY, "daily_return", *FEATURES, "label")


def label_correlations(features: DataFrame) -> DataFrame:
    """Compute each feature's mean by label and its correlation with the label, per year."""
    is_up = F.col("label") == 1
    statistics = {
        name: alias_columns(
            up_share=F.avg("label"),
            mean_up=F.avg(F.when(is_up, F.col(name))),
            mean_down=F.avg(F.when(~is_up, F.col(name))),
            correlation=correlation(name, "label"),
        )
        for name in FEATURES
    }
    return _aggregate_by_year_and_feature(features, statistics)


def feature_quantiles(features: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate p01, p50 and p99 per year and feature, with rank error ``1 / accuracy``."""
    quantile_exprs = {
        name: F.percentile_approx(name, [0.01, 0.5, 0.99], accuracy)
        for name in FEATURES
    }
    statistics = {
        name: alias_columns(p01=quantiles[0], p50=quantiles[1], p99=quantiles[2])
        for name, quantiles in quantile_exprs.items()
    }
    return _aggregate_by_year_and_feature(features, statistics)


def _aggregate_by_year_and_feature(
    features: DataFrame, statistics: dict[str, list[Column]]
) -> DataFrame:
    """Aggregate all features in one pass, then explode to one row per year and feature."""
    feature_structs = [
        F.struct(*alias_columns(feature=F.lit(name), n_rows=F.count("*")), *agg_exprs)
        for name, agg_exprs in statistics.items()
    ]
    yearly_stats = features.groupBy(F.year("trade_date").alias("year")).agg(
        F.array(*feature_structs).alias("rows")
    )
    return yearly_stats.select("year", F.inline("rows"))
