"""Walk-forward validation folds, with an expanding training window and a fixed-size test window."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.aggregates import alias_columns
from tickerloom.functions.numeric import is_finite, safe_scale
from tickerloom.functions.timeline import BY_TICKER
from tickerloom.operators.features import FEATURES, LOOKBACK_BARS, build_features
from tickerloom.sources.schemas import BAR_KEY


@dataclass(frozen=True)
class Schedule:
    """Fold schedule over one ticker's feature rows, indexed from 0 by ``position``.

    A fold is identified by its *cut*, the train/test split position: it trains on all earlier rows
    and scores ``retrain_every`` rows starting at the cut. The first cut is ``initial_train``.
    """

    initial_train: int = 500
    retrain_every: int = 10

    def __post_init__(self) -> None:
        if self.initial_train < 1 or self.retrain_every < 1:
            raise ValueError("initial_train and retrain_every must be at least 1")

    def cut_at(self, position):
        """Return the cut of the fold that scores ``position`` (a scalar, array or Column)."""
        return position - (position - self.initial_train) % self.retrain_every

    def cut(self) -> Column:
        """Return the cut of each row's fold, or null for rows in the initial training window."""
        position = F.col("position")
        return F.when(position >= self.initial_train, self.cut_at(position))


def with_folds(features: DataFrame, schedule: Schedule = Schedule()) -> DataFrame:
    """Add each feature row's ``position`` and the ``cut`` of the fold that scores it."""
    return features.withColumn("position", BY_TICKER.position()).withColumn(
        "cut", schedule.cut()
    )


def check_min_history(prices: DataFrame, schedule: Schedule = Schedule()) -> DataFrame:
    """Report whether each ticker has enough clean history to score, and its dropped row count."""
    first_scored_date = F.when(
        F.col("position") == schedule.initial_train, F.col("trade_date")
    )
    feature_stats_df = (
        with_folds(build_features(prices), schedule)
        .groupBy("ticker")
        .agg(
            *alias_columns(
                n_feature_rows=F.count("*"), first_scored_date=F.min(first_scored_date)
            )
        )
    )
    max_feature_rows = F.greatest(F.col("n_bars") - LOOKBACK_BARS, F.lit(0))
    return (
        prices.groupBy("ticker")
        .agg(F.count_if(is_finite("close_price")).alias("n_bars"))
        .join(feature_stats_df, "ticker", "left")
        .fillna({"n_feature_rows": 0})
        .select(
            "ticker",
            "n_bars",
            "n_feature_rows",
            (max_feature_rows - F.col("n_feature_rows")).alias("n_dropped"),
            F.isnotnull("first_scored_date").alias("eligible"),
            "first_scored_date",
        )
    )


def list_folds(features: DataFrame, schedule: Schedule = Schedule()) -> DataFrame:
    """Return one row per ticker and fold, with its train and test date ranges."""
    trade_date = F.col("trade_date")
    train_stats = {
        "train_start": BY_TICKER.before(F.min(trade_date)),
        "train_end": BY_TICKER.before(F.max(trade_date)),
        "train_up_share": BY_TICKER.before(F.avg("label")),
    }
    return (
        with_folds(features.withColumns(train_stats), schedule)
        .filter(F.isnotnull("cut"))
        .groupBy("ticker", "cut")
        .agg(
            *alias_columns(
                train_start=F.min("train_start"),
                train_end=F.min("train_end"),
                test_start=F.min(trade_date),
                test_end=F.max(trade_date),
                n_test=F.count("*").cast("int"),
                train_up_share=F.min_by("train_up_share", trade_date),
            )
        )
    )


def standardize_by_fold(
    features: DataFrame, schedule: Schedule = Schedule()
) -> DataFrame:
    """Standardize each test row using its fold's training mean and population standard deviation.

    The statistics are running aggregates taken at each cut, which avoids duplicating rows per fold.
    """
    running_stats = {}
    for name in FEATURES:
        running_stats[f"{name}_mean"] = BY_TICKER.before(F.avg(name))
        running_stats[f"{name}_deviation"] = BY_TICKER.before(F.stddev_pop(name))
    is_fold_start = F.col("position") == F.col("cut")
    train_stats = BY_TICKER.so_far(
        F.last(F.when(is_fold_start, F.struct(*running_stats)), ignorenulls=True)
    )
    scaled_features = {
        name: (F.col(name) - F.col(f"train.{name}_mean"))
        / safe_scale(f"train.{name}_deviation")
        for name in FEATURES
    }
    return (
        with_folds(features.withColumns(running_stats), schedule)
        .filter(F.isnotnull("cut"))
        .withColumn("train", train_stats)
        .select(*BAR_KEY, "cut", *alias_columns(**scaled_features), "label")
    )
