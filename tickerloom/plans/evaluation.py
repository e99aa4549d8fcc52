"""Evaluate the two models directly from the provider's feed, without a store."""

from datetime import date

from pyspark.sql import DataFrame

from tickerloom.models.folds import Schedule
from tickerloom.models.walk_forward import walk_forward
from tickerloom.operators.features import build_features
from tickerloom.operators.signals import summarize_signals
from tickerloom.sources.feed import DEFAULT_PERIOD, period_bars


def evaluate_models(
    feed: DataFrame,
    end: date,
    period: str = DEFAULT_PERIOD,
    initial_train: int = Schedule.initial_train,
    retrain_every: int = Schedule.retrain_every,
) -> DataFrame:
    """Return a walk-forward summary per ticker with enough history in the period up to ``end``."""
    features = build_features(period_bars(feed, period, end))
    scored = walk_forward(features, schedule=Schedule(initial_train, retrain_every))
    return summarize_signals(scored).select(
        "ticker",
        "window_start",
        "n_days",
        "buy_hold_multiple",
        "lr_multiple",
        "rf_multiple",
        "lr_exposure",
        "rf_exposure",
        "base_rate",
    )
