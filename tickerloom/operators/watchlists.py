"""Chart tables and portfolio metrics per watchlist.

Each ticker's series is computed once, regardless of how many watchlists contain it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.cluster import stage_as_parquet, task_count
from tickerloom.functions.aggregates import growth_multiple, alias_columns
from tickerloom.functions.numeric import is_finite
from tickerloom.functions.timeline import Timeline
from tickerloom.operators.freshness import distinct_tickers
from tickerloom.operators.metrics import metric_columns
from tickerloom.operators.returns import daily_returns, price_history, with_drawdown
from tickerloom.operators.skew import fan_out_join, salted_lookup_join, with_blocks
from tickerloom.sources.schemas import BAR_KEY

# Larger watchlists are split into blocks of about this many tickers, distributed across tasks.
BLOCK_TICKERS = 256

# Maps each risk metric to its chart title.
RISK_CHARTS = {"daily_volatility": "Volatility", "max_drawdown": "Max Drawdown"}


def distinct_members(watchlists: DataFrame) -> DataFrame:
    """Deduplicate watchlist entries and drop nulls, without normalizing ticker symbols."""
    return watchlists.select("list_id", "ticker").dropna().distinct()


def filter_watched_tickers(watchlists: DataFrame, df: DataFrame) -> DataFrame:
    """Filter ``df`` to the tickers that appear on any watchlist."""
    return df.join(distinct_tickers(watchlists), "ticker", "left_semi")


def return_arrays(prices: DataFrame) -> DataFrame:
    """Collect date-ordered ``returns`` and epoch ``days`` arrays for each ticker with a bar.

    Both arrays are bounded in size by the number of trading days.
    """
    point = F.struct(F.unix_date("trade_date").alias("day"), "daily_return")
    points = F.sort_array(F.collect_list(F.when(is_finite("daily_return"), point)))
    arrays = alias_columns(days=points["day"], returns=points["daily_return"])
    return daily_returns(prices).groupBy("ticker").agg(*arrays)


def growth_chart(watchlists: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each watchlist member's cumulative growth over its own full history."""
    growth = price_history(filter_watched_tickers(watchlists, prices)).select(
        *BAR_KEY, "growth"
    )
    points = fan_out_join(
        distinct_members(watchlists), growth, "ticker", spread_by="list_id"
    )
    return points.select("list_id", "trade_date", "ticker", "growth")


def risk_chart(watchlists: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each watchlist member's volatility and max drawdown. Undefined metrics are null."""
    risk_df = metrics.select("ticker", *RISK_CHARTS)
    return (
        salted_lookup_join(
            distinct_members(watchlists), risk_df, ["ticker"], spread_by="list_id"
        )
        .withColumnsRenamed(RISK_CHARTS)
        .unpivot(["list_id", "ticker"], list(RISK_CHARTS.values()), "metric", "value")
        .select("list_id", "metric", "ticker", "value")
    )


def portfolio_metrics(
    watchlists: DataFrame, prices: DataFrame, block_tickers: int = BLOCK_TICKERS
) -> DataFrame:
    """Compute metrics for each watchlist as an equal-weight portfolio rebalanced daily.

    The daily return is the mean over the members with a return that day. Each member's returns are
    shuffled as one array to a watchlist block and partially aggregated before the next shuffle.
    """
    series = return_arrays(filter_watched_tickers(watchlists, prices))
    members = with_blocks(
        distinct_members(watchlists), ["list_id"], "ticker", block_tickers
    )
    # A member with no returns still produces one row with a null day, so it is counted too.
    is_first_row = F.coalesce("pos", F.lit(0)) == 0
    portfolio_returns = (
        fan_out_join(
            stage_as_parquet(members, "list-blocks"),
            series,
            "ticker",
            spread_by="list_id",
        )
        .repartition(task_count(prices.sparkSession), "list_id", "block")
        .select("list_id", F.posexplode_outer(F.arrays_zip("days", "returns")))
        .groupBy("list_id", F.col("col.days").alias("day"))
        .agg(
            *alias_columns(
                daily_return=F.avg("col.returns"), n_members=F.count_if(is_first_row)
            )
        )
    )
    metrics = metric_columns() | {
        "total_return": (growth_multiple("daily_return") - 1) * 100
    }
    return (
        with_drawdown(portfolio_returns, Timeline("list_id", order="day"))
        .groupBy("list_id")
        .agg(
            *alias_columns(
                n_members=F.sum("n_members"), n_days=F.count("daily_return"), **metrics
            )
        )
        .filter(F.col("n_days") > 0)
    )
