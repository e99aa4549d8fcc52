"""Backtest the daily signals of the two direction models, regardless of where they were generated.

``signals`` has one row per ticker and day, with ``lr_signal`` and ``rf_signal``. A bar is scored if
it is a feature row and has a signal. A model is invested on a scored bar if its signal on the
previous scored bar was 1. Returns on unscored bars in between are excluded for every strategy.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.aggregates import growth_multiple, alias_columns
from tickerloom.functions.timeline import BY_TICKER
from tickerloom.operators.features import (
    LOOKBACK_BARS,
    indicator_inputs,
    is_feature_row,
    with_indicators,
)
from tickerloom.operators.returns import filter_usable_bars
from tickerloom.sources.schemas import BAR_KEY

# Each model's column prefix and strategy name.
MODELS = {"lr": "logistic_regression", "rf": "random_forest"}
SIGNALS = tuple(f"{model}_signal" for model in MODELS)
MODEL_METRICS = (
    "lr_multiple",
    "rf_multiple",
    "lr_exposure",
    "rf_exposure",
    "base_rate",
)


def bars_with_signals(
    prices: DataFrame, signals: DataFrame, whole_history: bool = True
) -> DataFrame:
    """Return the usable bars with indicators and both signals, which are null on unscored bars.

    Any signal other than 1 means holding cash. Signals are unioned with the bars rather than
    joined, so a single shuffle by ticker serves both the matching and all window functions. If
    ``whole_history`` is false, each ticker keeps only the lookback needed to compute the indicators
    for its first signal and the bar before it.
    """
    binary_signals = signals.select(
        *BAR_KEY,
        *(F.col(name).eqNullSafe(1).cast("int").alias(name) for name in SIGNALS),
    )
    bars = filter_usable_bars(prices).select(*BAR_KEY, *indicator_inputs())
    same_day_window = BY_TICKER.window.rangeBetween(
        Window.currentRow, Window.currentRow
    )
    matched = bars.unionByName(binary_signals, allowMissingColumns=True).withColumns(
        {
            **{name: F.max(name).over(same_day_window) for name in SIGNALS},
            "is_needed": F.lit(True) if whole_history else _is_in_signal_range(),
        }
    )
    has_features = is_feature_row()
    return with_indicators(matched.filter("is_needed")).withColumns(
        {name: F.when(has_features, F.col(name)) for name in SIGNALS}
    )


def _is_in_signal_range() -> Column:
    """Check whether the ticker has a signal and its first is at most ``LOOKBACK_BARS`` rows ahead."""
    first_signal_date = BY_TICKER.overall(
        F.min(F.when(is_scored(), F.col("trade_date")))
    )
    return (
        F.coalesce(BY_TICKER.following("trade_date", LOOKBACK_BARS), first_signal_date)
        >= first_signal_date
    )


def is_scored() -> Column:
    """Check whether a row from :func:`bars_with_signals` is scored."""
    return F.isnotnull(SIGNALS[0])


def build_scored_bars(prices: DataFrame, signals: DataFrame) -> DataFrame:
    """Return the scored bars with their daily return, label and both signals."""
    scored = bars_with_signals(prices, signals, whole_history=False).filter(is_scored())
    return scored.select(*BAR_KEY, "daily_return", "label", *SIGNALS)


def with_model_returns(bars: DataFrame) -> DataFrame:
    """Add each model's position and return, both null on the first scored bar."""
    positions = {
        f"{model}_held": F.when(
            is_scored(), BY_TICKER.before(F.last(f"{model}_signal", ignorenulls=True))
        )
        for model in MODELS
    }
    model_returns = {
        f"{model}_return": F.col("daily_return") * F.col(f"{model}_held")
        for model in MODELS
    }
    return bars.withColumns(positions).withColumns(model_returns)


def backtest_signals(scored: DataFrame) -> DataFrame:
    """Compute daily returns and equity curves for both models and buy-and-hold on the same bars."""
    return with_model_returns(scored).select(
        *BAR_KEY,
        "daily_return",
        "label",
        *SIGNALS,
        *(f"{model}_return" for model in MODELS),
        *(
            BY_TICKER.compound(f"{model}_return").alias(f"{model}_equity")
            for model in MODELS
        ),
        BY_TICKER.compound("daily_return").alias("buy_hold_equity"),
    )


def model_metric_columns() -> dict[str, Column]:
    """Return the ``MODEL_METRICS`` as aggregates over the output of :func:`with_model_returns`."""
    return {
        **{f"{model}_multiple": growth_multiple(f"{model}_return") for model in MODELS},
        **{f"{model}_exposure": F.avg(f"{model}_signal") for model in MODELS},
        "base_rate": F.avg(F.when(is_scored(), F.col("label"))),
    }


def summarize_signals(scored: DataFrame) -> DataFrame:
    """Summarize both models per ticker. ``n_days`` excludes the first scored bar (no position)."""
    aggregates = alias_columns(
        **model_metric_columns(),
        buy_hold_multiple=growth_multiple("daily_return"),
        n_days=F.count("*") - 1,
        window_start=F.min("trade_date"),
    )
    return with_model_returns(scored).groupBy("ticker").agg(*aggregates)


def signal_accuracy(scored: DataFrame) -> DataFrame:
    """Compute the confusion matrix, accuracy and precision of each model per ticker."""
    actual_up = F.col("label") == 1

    def build_metrics(model: str, strategy_name: str) -> Column:
        predicted_up = F.col(f"{model}_signal") == 1
        true_up = F.count_if(predicted_up & actual_up)
        return F.struct(
            *alias_columns(
                strategy_name=F.lit(strategy_name),
                true_up=true_up,
                false_up=F.count_if(predicted_up & ~actual_up),
                true_down=F.count_if(~predicted_up & ~actual_up),
                false_down=F.count_if(~predicted_up & actual_up),
                accuracy=F.avg((predicted_up == actual_up).cast("int")),
                up_precision=F.try_divide(true_up, F.count_if(predicted_up)),
                base_rate=F.avg("label"),
            )
        )

    metrics = F.array(*(build_metrics(*model) for model in MODELS.items())).alias(
        "tallies"
    )
    return scored.groupBy("ticker").agg(metrics).select("ticker", F.inline("tallies"))
