"""Queries over the stored metric snapshots and strategy results of past runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.aggregates import correlation, alias_columns, slope
from tickerloom.functions.numeric import finite_or_null, is_finite
from tickerloom.functions.timeline import Timeline
from tickerloom.operators.freshness import distinct_tickers
from tickerloom.operators.strategies import BUY_AND_HOLD

STORED_METRICS = ("total_return", "daily_volatility", "sharpe_ratio", "max_drawdown")
RESULT_METRICS = ("cumulative_return", "pct_days_in_market")
RESULT_COLUMNS = ("strategy_name", *RESULT_METRICS, "n_days", "window_start")


def _nullify_non_finite_metrics(results: DataFrame) -> DataFrame:
    return results.withColumns({name: finite_or_null(name) for name in RESULT_METRICS})


def latest_run_per_ticker(history: DataFrame) -> DataFrame:
    """Return the rows of each ticker's latest run. Older runs are discarded before the shuffle."""
    run_rank = F.rank().over(Window.partitionBy("ticker").orderBy(F.desc("run_date")))
    return history.withColumn("_age", run_rank).filter(F.col("_age") == 1).drop("_age")


def latest_run(history: DataFrame) -> DataFrame:
    """Return the rows of the latest run in the whole table."""
    return history.filter(
        F.col("run_date") == history.select(F.max("run_date")).scalar()
    )


def leaderboard(results: DataFrame) -> DataFrame:
    """Rank the strategies in each ticker's latest run by cumulative return."""
    order = (F.desc_nulls_last("cumulative_return"), "strategy_name")
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(*order))
    latest_results = _nullify_non_finite_metrics(latest_run_per_ticker(results))
    return latest_results.select(
        "ticker", "run_date", rank.alias("place"), *RESULT_COLUMNS
    )


def averages_per_run(results: DataFrame) -> DataFrame:
    """Compute mean cumulative return and exposure per run and strategy. Supports streaming input."""
    aggregates = alias_columns(
        avg_return=F.avg("cumulative_return"),
        avg_exposure=F.avg("pct_days_in_market"),
        n_tickers=F.count("*"),
    )
    return (
        _nullify_non_finite_metrics(results)
        .groupBy("run_date", "strategy_name")
        .agg(*aggregates)
    )


def strategy_averages(results: DataFrame) -> DataFrame:
    """Rank the latest run's strategies by mean return. The window has only one row per strategy."""
    order = (F.desc_nulls_last("avg_return"), "strategy_name")
    rank = F.row_number().over(Window.partitionBy("run_date").orderBy(*order))
    return averages_per_run(latest_run(results)).select(
        "strategy_name",
        "run_date",
        rank.alias("place"),
        "avg_return",
        "avg_exposure",
        "n_tickers",
    )


def _window_counts() -> dict[str, Column]:
    return {
        "n_strategies": F.count("*"),
        "n_lengths": F.size(F.collect_set("n_days")).cast("bigint"),
        "n_starts": F.size(F.collect_set("window_start")).cast("bigint"),
    }


def window_consistency(
    results: DataFrame, tickers: DataFrame | None = None
) -> DataFrame:
    """Check that all strategies in each ticker's latest run share a window length and start date.

    Null lengths and start dates are ignored, and any of ``tickers`` without results passes.
    """
    counts = _window_counts()
    run_counts = (
        latest_run_per_ticker(results)
        .groupBy("ticker", "run_date")
        .agg(*alias_columns(**counts))
    )
    if tickers is not None:
        run_counts = run_counts.join(
            distinct_tickers(tickers), "ticker", "full"
        ).fillna(0, list(counts))
    return run_counts.withColumn(
        "same_window", F.greatest("n_lengths", "n_starts") <= 1
    )


def latest_metrics(snapshots: DataFrame) -> DataFrame:
    """Return each ticker's latest snapshot, with return and Sharpe changes since the previous one."""
    runs = Timeline("ticker", order="run_date")
    return (
        snapshots.select(
            "ticker", "run_date", *(finite_or_null(x).alias(x) for x in STORED_METRICS)
        )
        .withColumns(
            {
                "previous_run_date": runs.previous("run_date"),
                "return_change": F.col("total_return") - runs.previous("total_return"),
                "sharpe_change": F.col("sharpe_ratio") - runs.previous("sharpe_ratio"),
                "is_newest": runs.following("run_date").isNull(),
            }
        )
        .filter("is_newest")
        .drop("is_newest")
    )


def compare_to_buy_and_hold(results: DataFrame) -> DataFrame:
    """Join each non-baseline result to the ``buy_hold_multiple`` for the same ticker and run.

    Rows where either multiple is missing or non-finite are dropped.
    """
    valid_results = results.filter(is_finite("cumulative_return"))
    is_baseline = F.col("strategy_name") == BUY_AND_HOLD
    baseline = valid_results.filter(is_baseline).select(
        "ticker", "run_date", F.col("cumulative_return").alias("buy_hold_multiple")
    )
    return valid_results.filter(~is_baseline).join(baseline, ["ticker", "run_date"])


def win_rates(results: DataFrame) -> DataFrame:
    """Compute the win rate and mean excess return against buy-and-hold per run and strategy."""
    strategy_return = F.col("cumulative_return")
    baseline_return = F.col("buy_hold_multiple")
    aggregates = alias_columns(
        n_tickers=F.count("*"),
        n_wins=F.count_if(strategy_return > baseline_return),
        n_ties=F.count_if(strategy_return == baseline_return),
        win_rate=F.count_if(strategy_return > baseline_return) / F.count("*"),
        mean_excess=F.avg(strategy_return - baseline_return),
    )
    return (
        compare_to_buy_and_hold(results)
        .groupBy("run_date", "strategy_name")
        .agg(*aggregates)
    )


def exposure_return_relation(results: DataFrame) -> DataFrame:
    """Regress each strategy's return relative to buy-and-hold on its exposure."""
    exposure_col = "pct_days_in_market"
    pairs = (
        compare_to_buy_and_hold(latest_run_per_ticker(results))
        .filter((F.col("buy_hold_multiple") > 0) & is_finite(exposure_col))
        .withColumn(
            "relative_return", F.try_divide("cumulative_return", "buy_hold_multiple")
        )
    )
    return pairs.groupBy("strategy_name").agg(
        *alias_columns(
            n_tickers=F.count("*"),
            avg_exposure=F.avg(exposure_col),
            avg_relative_return=F.avg("relative_return"),
            slope=slope("relative_return", exposure_col),
            correlation=correlation("relative_return", exposure_col),
        )
    )
