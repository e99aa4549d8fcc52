"""Moving-average crossover strategy: long while the fast average exceeds the slow, else in cash.

Signals are computed at the close, so they apply to the next bar's return. Transaction costs are
not modelled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.aggregates import (
    growth_multiple,
    growth_multiple_or_one,
    alias_columns,
)
from tickerloom.functions.numeric import EPSILON, exceeds
from tickerloom.functions.timeline import BY_TICKER
from tickerloom.operators.returns import (
    daily_returns,
    filter_by_start_dates,
    moving_average,
    with_moving_averages,
)
from tickerloom.sources.schemas import BAR_KEY

FAST_BARS = 50
SLOW_BARS = 200

# Growth multiples within this tolerance are treated as equal.
TIE_MARGIN = 1e-9


def crossover_signal(fast: int, slow: int) -> Column:
    """Return 1 when the fast average exceeds the slow one, and 0 otherwise or during warm-up.

    A relative tolerance prevents floating-point error from triggering a signal on flat prices.
    """
    slow_average = moving_average(slow)
    return exceeds(
        moving_average(fast), slow_average, EPSILON * F.abs(slow_average)
    ).cast("int")


def with_crossover(
    returns: DataFrame, fast: int = FAST_BARS, slow: int = SLOW_BARS
) -> DataFrame:
    """Add both moving averages, ``signal``, ``held`` (lagged signal) and ``strategy_return``."""
    if not 0 < fast < slow:
        raise ValueError(
            f"the fast average ({fast}) must be shorter than the slow one ({slow})"
        )
    return (
        with_moving_averages(returns, fast, slow)
        .withColumns(
            {
                "ma_fast": moving_average(fast),
                "ma_slow": moving_average(slow),
                "signal": crossover_signal(fast, slow),
            }
        )
        .withColumn("held", BY_TICKER.previous("signal"))
        .withColumn("strategy_return", F.col("daily_return") * F.col("held"))
    )


def is_warmed_up() -> Column:
    """Return whether the slow average is available. Until then, the strategy stays in cash."""
    return F.isnotnull("ma_slow")


def crossover_backtest(
    prices: DataFrame, fast: int = FAST_BARS, slow: int = SLOW_BARS
) -> DataFrame:
    """Compute the moving averages, signal, strategy return and ``equity`` for each bar."""
    return with_crossover(daily_returns(prices), fast, slow).select(
        *BAR_KEY,
        "ma_fast",
        "ma_slow",
        "signal",
        "daily_return",
        "strategy_return",
        BY_TICKER.compound("strategy_return").alias("equity"),
    )


def evaluation_window(
    prices: DataFrame,
    start_dates: DataFrame | None = None,
    fast: int = FAST_BARS,
    slow: int = SLOW_BARS,
) -> DataFrame:
    """Return the bars used to evaluate the strategy: after warm-up and from the start date on.

    Averages and signals are computed over the full history, so the first bar in the window uses
    the preceding bar's signal.
    """
    bars = with_crossover(daily_returns(prices), fast, slow)
    return filter_by_start_dates(bars.filter(is_warmed_up()), start_dates)


def summary_columns(in_window: Column | None = None) -> dict[str, Column]:
    """Build strategy and buy-and-hold aggregates over the output of :func:`with_crossover`."""
    in_window = F.lit(True) if in_window is None else in_window
    return {
        "buy_hold_multiple": growth_multiple("daily_return", in_window),
        "crossover_multiple": growth_multiple("strategy_return", in_window),
        "crossover_exposure": F.avg(F.when(in_window, F.col("signal"))),
        "n_days": F.count_if(in_window),
        "window_start": F.min(F.when(in_window, F.col("trade_date"))),
    }


def crossover_summary(
    prices: DataFrame,
    start_dates: DataFrame | None = None,
    fast: int = FAST_BARS,
    slow: int = SLOW_BARS,
) -> DataFrame:
    """Compare the strategy to buy-and-hold for each ticker with a non-empty evaluation window."""
    beats_buy_hold = exceeds("crossover_multiple", "buy_hold_multiple", TIE_MARGIN)
    return (
        evaluation_window(prices, start_dates, fast, slow)
        .groupBy("ticker")
        .agg(*alias_columns(**summary_columns()))
        .withColumn("beats_buy_hold", beats_buy_hold)
    )


def window_curves(
    prices: DataFrame,
    start_dates: DataFrame | None = None,
    fast: int = FAST_BARS,
    slow: int = SLOW_BARS,
) -> DataFrame:
    """Compute the strategy and buy-and-hold equity curves over the evaluation window."""
    return evaluation_window(prices, start_dates, fast, slow).select(
        *BAR_KEY,
        "signal",
        BY_TICKER.compound("strategy_return").alias("crossover_equity"),
        BY_TICKER.compound("daily_return").alias("buy_hold_equity"),
    )


def current_signals(
    prices: DataFrame, fast: int = FAST_BARS, slow: int = SLOW_BARS
) -> DataFrame:
    """Return each warmed-up ticker's latest signal and how long it has been unchanged."""
    is_streak_start = ~F.col("signal").eqNullSafe(BY_TICKER.previous("signal"))

    def at_streak_start(col_name: str) -> Column:
        return F.max(F.when(F.col("begins_spell"), F.col(col_name)))

    return (
        evaluation_window(prices, fast=fast, slow=slow)
        .withColumns(
            {"begins_spell": is_streak_start, "position": BY_TICKER.position()}
        )
        .groupBy("ticker")
        .agg(
            *_latest_bar_values("trade_date", "ma_fast", "ma_slow", "signal"),
            at_streak_start("trade_date").alias("since_date"),
            (F.count("*") - at_streak_start("position")).alias("n_days"),
        )
    )


def fresh_crosses(
    prices: DataFrame, fast: int = FAST_BARS, slow: int = SLOW_BARS
) -> DataFrame:
    """Return each ticker's latest bar, its signal and whether the averages ``crossed`` on it."""
    was_warmed_up = BY_TICKER.previous("ma_slow").isNotNull()
    return (
        with_crossover(daily_returns(prices), fast, slow)
        .withColumn("crossed", was_warmed_up & (F.col("signal") != F.col("held")))
        .groupBy("ticker")
        .agg(
            *_latest_bar_values(
                "trade_date", "close_price", "ma_fast", "ma_slow", "signal", "crossed"
            )
        )
    )


def _latest_bar_values(*col_names: str) -> list[Column]:
    return [F.max_by(name, "trade_date").alias(name) for name in col_names]


def crossover_trades(
    prices: DataFrame, fast: int = FAST_BARS, slow: int = SLOW_BARS
) -> DataFrame:
    """Return one row per trade. Open trades have a null ``exit_date``."""
    has_long_signal = F.col("signal") == 1
    is_held = F.col("held") == 1
    trade_date = F.col("trade_date")
    return (
        evaluation_window(prices, fast=fast, slow=slow)
        .filter(has_long_signal | is_held)
        .withColumn("entry_date", BY_TICKER.so_far(F.max(F.when(~is_held, trade_date))))
        .groupBy("ticker", "entry_date")
        .agg(
            *alias_columns(
                exit_date=F.max(F.when(~has_long_signal, trade_date)),
                n_days=F.count_if(is_held),
                multiple=growth_multiple_or_one("daily_return", is_held),
            )
        )
    )
