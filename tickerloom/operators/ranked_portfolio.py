"""Backtest a portfolio of each day's top-ranked forecasts, including transaction costs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.cluster import repartition_for_sort, stage_as_parquet
from tickerloom.functions.aggregates import alias_columns
from tickerloom.functions.timeline import BY_TICKER, Timeline
from tickerloom.operators.features import FEATURES, build_indicators, is_feature_row
from tickerloom.sources.schemas import BAR_KEY

# Candidates are ranked within probability bands, so no single task has to sort a whole day.
BANDS = 256

# Unpartitioned window, for data with one row per trading day.
BY_DAY = Timeline()


def features_with_gain(prices: DataFrame) -> DataFrame:
    """Return the feature rows with ``gain``, the forward return to the ticker's next close."""
    gain = F.try_divide(BY_TICKER.following("close_price"), "close_price") - 1
    rows = build_indicators(prices).withColumn("gain", gain).filter(is_feature_row())
    return rows.select(*BAR_KEY, *FEATURES, "label", "gain")


def ranked_portfolio(
    forecasts: DataFrame,
    probability_col: str,
    n_quantiles: int = 10,
    cost_bps: float = 5,
) -> DataFrame:
    """Compute daily returns of an equal-weighted portfolio of the top ``1 / n_quantiles`` forecasts.

    Each forecast has a ticker, a date, a probability in ``probability_col`` and the realized
    ``gain``. Ties are broken by ticker. ``turnover`` is the sum of absolute weight changes since
    the previous day and is charged at ``cost_bps`` basis points. The market return is the mean over
    all of the day's candidates.
    """
    band = F.floor(F.col(probability_col) * BANDS).alias("band")
    candidates = stage_as_parquet(
        forecasts.select(*BAR_KEY, probability_col, "gain", band), "candidates"
    )
    bands = candidates.groupBy("trade_date", "band").agg(
        *alias_columns(n_rows=F.count("*"), gains=F.sum("gain"))
    )
    n_scored = F.sum("n_rows")
    totals = alias_columns(
        n_scored=n_scored,
        n_held=F.ceil(n_scored / n_quantiles),
        market_return=F.sum("gains") / n_scored,
    )
    daily_totals = (
        bands.groupBy("trade_date").agg(*totals).withColumn("day", BY_DAY.position())
    )
    # With one row per trading day, this table is small enough to broadcast.
    daily_totals = F.broadcast(stage_as_parquet(daily_totals, "portfolio-days"))

    day_window = Window.partitionBy("trade_date").orderBy(F.desc("band"))
    n_better = F.sum("n_rows").over(day_window) - F.col("n_rows")
    ranked_bands = bands.withColumn("n_better", n_better).join(
        daily_totals, "trade_date"
    )
    band_window = Window.partitionBy("trade_date", "band").orderBy(
        F.desc(probability_col), "ticker"
    )
    holdings = (
        repartition_for_sort(candidates, "trade_date", "band")
        .join(ranked_bands.filter("n_better < n_held"), ["trade_date", "band"])
        .withColumn("place", F.col("n_better") + F.row_number().over(band_window))
        .filter("place <= n_held")
    )
    daily_portfolio = (
        repartition_for_sort(holdings, "ticker")
        .withColumn("stays", BY_TICKER.previous("day") == F.col("day") - 1)
        .groupBy("trade_date")
        .agg(*alias_columns(gross_return=F.avg("gain"), n_staying=F.count_if("stays")))
    )

    # A ticker held on consecutive days retains the smaller of its two weights. The rest is traded.
    retained_weight = F.col("n_staying") / F.greatest(
        "n_held", BY_DAY.previous("n_held")
    )
    return (
        daily_portfolio.join(daily_totals, "trade_date")
        .withColumn(
            "turnover",
            F.when(F.col("day") == 0, 1.0).otherwise(2 - 2 * retained_weight),
        )
        .withColumn(
            "net_return", F.col("gross_return") - F.col("turnover") * cost_bps / 10_000
        )
        .select(
            *(
                "trade_date",
                "n_scored",
                "n_held",
                "market_return",
                "gross_return",
                "turnover",
            ),
            "net_return",
            BY_DAY.compound("market_return").alias("market_equity"),
            BY_DAY.compound("net_return").alias("net_equity"),
        )
    )
