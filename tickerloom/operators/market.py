"""Market-wide aggregates: breadth, return distribution and performance by market regime."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.aggregates import growth_multiple, alias_columns
from tickerloom.operators.benchmark import benchmark_bars
from tickerloom.operators.crossover import (
    evaluation_window,
    is_warmed_up,
    summary_columns,
    with_crossover,
)
from tickerloom.operators.returns import daily_returns


def market_breadth(prices: DataFrame, benchmark: str) -> DataFrame:
    """Compute daily advance/decline counts and the share of tickers with a long signal."""
    bars = with_crossover(daily_returns(prices.filter(F.col("ticker") != benchmark)))
    daily_return = F.col("daily_return")
    return bars.groupBy("trade_date").agg(
        *alias_columns(
            n_tickers=F.count("*"),
            n_up=F.count_if(daily_return > 0),
            n_down=F.count_if(daily_return < 0),
            mean_return=F.avg(daily_return),
            n_rated=F.count_if(is_warmed_up()),
            share_in_market=F.avg(F.when(is_warmed_up(), F.col("signal"))),
        )
    )


def return_quantiles(prices: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p05, p50 and p95 of all returns per day, with rank error ``1 / accuracy``."""
    quantiles = F.percentile_approx("daily_return", [0.05, 0.5, 0.95], accuracy)
    return (
        daily_returns(prices)
        .filter(F.isnotnull("daily_return"))
        .groupBy("trade_date")
        .agg(
            *alias_columns(
                n_returns=F.count("*"),
                p05=quantiles[0],
                p50=quantiles[1],
                p95=quantiles[2],
            )
        )
    )


def quarterly_regimes(
    prices: DataFrame, benchmark: str, threshold: float = 0.05
) -> DataFrame:
    """Classify each quarter as ``rising``, ``falling`` or ``sideways`` by benchmark return."""
    growth = growth_multiple("daily_return")
    regime = (
        F.when(growth > 1 + threshold, "rising")
        .when(growth < 1 - threshold, "falling")
        .otherwise("sideways")
    )
    return (
        daily_returns(benchmark_bars(prices, benchmark))
        .filter(F.isnotnull("daily_return"))
        .groupBy(F.trunc("trade_date", "quarter").alias("quarter"))
        .agg(regime.alias("regime"))
    )


def crossover_by_regime(
    prices: DataFrame, benchmark: str, threshold: float = 0.05
) -> DataFrame:
    """Compare the crossover strategy to buy-and-hold per ticker and market regime.

    Quarters with no benchmark return are assigned to the ``unknown`` regime.
    """
    regimes = F.broadcast(quarterly_regimes(prices, benchmark, threshold))
    metric_names = (
        "n_days",
        "crossover_multiple",
        "buy_hold_multiple",
        "crossover_exposure",
    )
    return (
        evaluation_window(prices)
        .withColumn("quarter", F.trunc("trade_date", "quarter"))
        .join(regimes, "quarter", "left")
        .fillna({"regime": "unknown"})
        .groupBy("ticker", "regime")
        .agg(*alias_columns(**summary_columns()))
        .select("ticker", "regime", *metric_names)
    )
