"""Parameter tuning for the crossover strategy's moving-average lengths.

Each ``(fast, slow)`` pair is evaluated in its own columns to avoid duplicating bars per pair.
Only the final aggregates are exploded into rows.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.aggregates import (
    TRADING_DAYS_PER_YEAR,
    growth_multiple,
    alias_columns,
)
from tickerloom.functions.timeline import BY_TICKER, Timeline
from tickerloom.operators.crossover import TIE_MARGIN, crossover_signal
from tickerloom.operators.returns import (
    daily_returns,
    moving_average,
    with_moving_averages,
)

LengthPairs = Sequence[tuple[int, int]]

LENGTH_PAIRS = tuple(product((5, 10, 20, 50), (100, 150, 200)))


def parameter_sweep(prices: DataFrame, pairs: LengthPairs = LENGTH_PAIRS) -> DataFrame:
    """Backtest every ``(fast, slow)`` pair per ticker, starting after the longest warm-up."""
    return _aggregate_pair_results(_build_common_window(prices, pairs), pairs, "ticker")


def walk_forward_tuning(
    prices: DataFrame,
    pairs: LengthPairs = LENGTH_PAIRS,
    min_past_days: int = TRADING_DAYS_PER_YEAR,
) -> DataFrame:
    """Evaluate each ticker and year using the best-performing pair over all prior years.

    Ties are broken in favour of the shortest moving averages.
    """
    bars = _build_common_window(prices, pairs).withColumn("year", F.year("trade_date"))
    yearly_results = _aggregate_pair_results(bars, pairs, "ticker", "year").fillna(
        1.0, ["crossover_multiple", "buy_hold_multiple"]
    )
    pair_timeline = Timeline("ticker", "fast", "slow", order="year")
    ticker_year_window = Window.partitionBy("ticker", "year")
    past_multiple = F.col("past_multiple")
    candidate = F.struct(
        "fast",
        "slow",
        "past_multiple",
        "crossover_multiple",
        "buy_hold_multiple",
        "n_days",
    )
    return (
        yearly_results.withColumns(
            {
                "past_multiple": pair_timeline.before(F.product("crossover_multiple")),
                "past_days": pair_timeline.before(F.sum("n_days")),
            }
        )
        .filter(F.col("past_days") >= min_past_days)
        .withColumn(
            "shortfall", F.max(past_multiple).over(ticker_year_window) - past_multiple
        )
        .filter(F.col("shortfall") <= TIE_MARGIN)
        .groupBy("ticker", "year")
        .agg(F.min(candidate).alias("choice"))
        .select("ticker", "year", "choice.*")
    )


def _build_common_window(prices: DataFrame, pairs: LengthPairs) -> DataFrame:
    """Return the bars after the longest warm-up, with signal and holding columns for each pair."""
    lengths = sorted({length for pair in pairs for length in pair})
    signals = {
        f"signal_{index}": crossover_signal(*pair) for index, pair in enumerate(pairs)
    }
    holdings = {
        f"held_{index}": BY_TICKER.previous(name) for index, name in enumerate(signals)
    }
    return (
        with_moving_averages(daily_returns(prices), *lengths)
        .withColumns(signals)
        .withColumns(holdings)
        .filter(moving_average(lengths[-1]).isNotNull())
    )


def _aggregate_pair_results(
    bars: DataFrame, pairs: LengthPairs, *group_cols: str
) -> DataFrame:
    buy_hold_exprs = alias_columns(buy_hold_multiple=growth_multiple("daily_return"))
    pair_structs = [
        F.struct(
            F.lit(fast).alias("fast"),
            F.lit(slow).alias("slow"),
            growth_multiple(F.col("daily_return") * F.col(f"held_{index}")).alias(
                "crossover_multiple"
            ),
            *buy_hold_exprs,
            F.avg(f"signal_{index}").alias("crossover_exposure"),
        )
        for index, (fast, slow) in enumerate(pairs)
    ]
    aggregated = bars.groupBy(*group_cols).agg(
        *alias_columns(results=F.array(*pair_structs), n_days=F.count("*"))
    )
    return aggregated.select(*group_cols, F.inline("results"), "n_days")
