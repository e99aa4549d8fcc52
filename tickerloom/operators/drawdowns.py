"""Daily drawdown series and drawdown episodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.aggregates import alias_columns
from tickerloom.functions.numeric import is_positive, relative_change
from tickerloom.functions.timeline import BY_TICKER
from tickerloom.operators.returns import daily_returns, with_drawdown
from tickerloom.sources.schemas import BAR_KEY


def drawdown_series(prices: DataFrame) -> DataFrame:
    """Compute the daily return, cumulative growth, running peak and drawdown for each bar."""
    bars = with_drawdown(daily_returns(prices))
    return bars.select(*BAR_KEY, "daily_return", "growth", "peak", "drawdown")


def drawdown_episodes(prices: DataFrame) -> DataFrame:
    """Return each contiguous drawdown period with its trough, percentage depth and recovery date.

    Only positive closes are used. As with maximum drawdown, the first close is never a peak.
    """
    close = F.col("close_price")
    trade_date = F.col("trade_date")
    in_drawdown = close < F.col("peak_close")
    drawdown_bars = (
        prices.filter(is_positive(close))
        .withColumns(
            {
                "position": BY_TICKER.position(),
                "next_date": BY_TICKER.following(trade_date),
            }
        )
        .filter(F.col("position") > 0)
        .withColumn("peak_close", BY_TICKER.so_far(F.max(close)))
        .withColumn(
            "peak_date", BY_TICKER.so_far(F.max(F.when(~in_drawdown, trade_date)))
        )
        .filter(in_drawdown)
    )
    return drawdown_bars.groupBy("ticker", "peak_date").agg(
        *alias_columns(
            trough_date=F.min_by(trade_date, F.struct(close, trade_date)),
            recovery_date=F.max_by("next_date", trade_date),
            depth=relative_change(F.min(close), F.max("peak_close")) * 100,
            n_days=F.count("*"),
        )
    )
