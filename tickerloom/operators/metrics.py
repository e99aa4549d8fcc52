"""Return and risk metrics over full histories, trailing periods, rolling windows and years."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions import aggregates
from tickerloom.functions.aggregates import (
    TRADING_DAYS_PER_YEAR,
    Scope,
    alias_columns,
    per_group,
)
from tickerloom.functions.timeline import BY_TICKER, Timeline
from tickerloom.operators.returns import (
    daily_returns,
    filter_usable_bars,
    with_drawdown,
)
from tickerloom.sources.periods import months_before
from tickerloom.sources.schemas import BAR_KEY

METRICS = (
    "total_return",
    "avg_daily_return",
    "daily_volatility",
    "sharpe_ratio",
    "max_drawdown",
)
TRAILING_MONTHS = (1, 3, 6, 12, 24, 60)


def metric_columns(scope: Scope = per_group) -> dict[str, Column]:
    """Build the five metric aggregates over the output of ``returns.with_drawdown``."""
    return {
        "total_return": aggregates.total_return(scope=scope),
        "avg_daily_return": aggregates.avg_daily_return(scope=scope),
        "daily_volatility": aggregates.daily_volatility(scope=scope),
        "sharpe_ratio": aggregates.sharpe_ratio(scope=scope),
        "max_drawdown": aggregates.max_drawdown(scope=scope),
    }


def performance_metrics(prices: DataFrame) -> DataFrame:
    """Compute the bar count and the five metrics for each ticker with at least one bar."""
    bars = with_drawdown(daily_returns(prices))
    return bars.groupBy("ticker").agg(
        *alias_columns(n_bars=F.count("*"), **metric_columns())
    )


def trailing_period_metrics(
    prices: DataFrame, end_date: date, months: Sequence[int] = TRAILING_MONTHS
) -> DataFrame:
    """Compute the metrics per ticker and trailing period, using only the bars in each period.

    Bars are exploded into periods after repartitioning, so each bar is shuffled only once.
    """
    trade_date = F.col("trade_date")
    period_timeline = Timeline("ticker", "months")
    bars = (
        filter_usable_bars(prices)
        .filter(trade_date.between(months_before(end_date, max(months)), end_date))
        .repartition("ticker")
        .withColumn("months", F.explode(F.lit(sorted(set(months)))))
        .filter(trade_date >= F.add_months(F.lit(end_date), -F.col("months")))
        .withColumn("daily_return", period_timeline.change("close_price"))
    )
    agg_exprs = alias_columns(
        n_bars=F.count("*"), first_date=F.min(trade_date), **metric_columns()
    )
    return (
        with_drawdown(bars, period_timeline)
        .groupBy(*period_timeline.keys)
        .agg(*agg_exprs)
    )


def rolling_metrics(prices: DataFrame, rows: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Compute rolling return, volatility and Sharpe ratio over full windows of ``rows`` returns."""
    total_return = BY_TICKER.change("close_price", rows) * 100
    bars = (
        filter_usable_bars(prices)
        .withColumn("total_return", total_return)
        .transform(daily_returns)
    )
    mean, stddev = F.col("mean"), F.col("deviation")
    return (
        BY_TICKER.with_trailing_moments(bars, "daily_return", rows)
        .filter(mean.isNotNull())
        .select(
            *BAR_KEY,
            "total_return",
            (stddev * 100).alias("daily_volatility"),
            aggregates.annualised_ratio(mean, stddev).alias("sharpe_ratio"),
        )
    )


def month_end_metrics(prices: DataFrame) -> DataFrame:
    """Compute the metrics as of the end of each month in which a ticker has a bar.

    Running aggregates compute all months in one pass, rather than one pass per month.
    """
    next_trade_date = BY_TICKER.following("trade_date")
    month_end = F.last_day("trade_date")
    running_metrics = with_drawdown(daily_returns(prices)).select(
        "ticker",
        *alias_columns(
            run_date=month_end,
            closes_month=F.coalesce(next_trade_date > month_end, F.lit(True)),
            **metric_columns(BY_TICKER.so_far),
        ),
    )
    return running_metrics.filter("closes_month").drop("closes_month")


def top_sharpe_by_year(
    prices: DataFrame, places: int = 10, min_returns: int = 200
) -> DataFrame:
    """Return each year's top tickers by Sharpe ratio, requiring ``min_returns`` returns that year.

    The rank limit is applied within each task before the shuffle by year.
    """
    yearly_sharpe = (
        daily_returns(prices)
        .groupBy("ticker", F.year("trade_date").alias("year"))
        .agg(
            *alias_columns(
                sharpe_ratio=aggregates.sharpe_ratio(),
                n_returns=F.count("daily_return"),
            )
        )
        .filter((F.col("n_returns") >= min_returns) & F.isnotnull("sharpe_ratio"))
    )
    rank_window = Window.partitionBy("year").orderBy(F.desc("sharpe_ratio"), "ticker")
    return (
        yearly_sharpe.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select("year", "place", "ticker", "sharpe_ratio", "n_returns")
    )
