"""Distributed training of models on the pooled feature rows of all tickers."""

import json
import warnings
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.cluster import cached, repartition_deterministically, stage_as_parquet
from tickerloom.models.folds import Schedule
from tickerloom.models.forest import Forest
from tickerloom.models.logistic import (
    Logistic,
    LogisticModel,
    fit_logistic_models,
    loss_sums,
    loss_terms,
)
from tickerloom.models.walk_forward import (
    feature_matrix,
    deserialize_model,
    probability_to_signal,
    serialize_model,
)
from tickerloom.operators.features import FEATURES, build_indicators, is_feature_row
from tickerloom.sources.locations import Location
from tickerloom.sources.schemas import BAR_KEY

FOREST_BINS = 128

# Number of rows a task sums at a time, so its (model, row) arrays fit in the CPU cache.
ROWS_PER_CHUNK = 2000

# The logistic model parameters needed to compute the logit.
LOGISTIC_PARAM_NAMES = ("intercept", "weights", "means", "scales")


def train_logistic(
    features: DataFrame, learner: Logistic = Logistic()
) -> LogisticModel | None:
    """Train one logistic model on all rows, or return ``None`` if the input is empty."""
    with cached(
        features.select(*FEATURES, "label", F.lit(0).alias("known_from"))
    ) as train_df:
        models = _fit_expanding_windows(train_df, [0], learner)
    return models[0] if models else None


def save_logistic(spark: SparkSession, model: LogisticModel | None, path: str) -> None:
    """Write a model and its feature scaling to a new JSON file. ``None`` is saved as null."""
    payload = {"features": FEATURES, "model": model and serialize_model(model)}
    Location(spark, path).write_text(json.dumps(payload, indent=2))


def load_logistic(spark: SparkSession, path: str) -> LogisticModel | None:
    """Load a model written by :func:`save_logistic`."""
    payload = json.loads(Location(spark, path).read_text())
    if tuple(payload["features"]) != FEATURES:
        raise ValueError(f"{path} was trained on other features: {payload['features']}")
    return payload["model"] and deserialize_model(LogisticModel, payload["model"])


def score_logistic(df: DataFrame, model: LogisticModel | None) -> DataFrame:
    """Add ``up_probability`` and ``lr_signal``. The result is empty if ``model`` is ``None``."""
    if model is None:
        return _with_logistic_prediction(df.limit(0), F.lit(None).cast("double"))
    return _with_logistic_prediction(
        df, _logit(*map(serialize_model(model).get, LOGISTIC_PARAM_NAMES))
    )


def quarterly_walk_forward(
    prices: DataFrame,
    min_train: int = Schedule.initial_train,
    learner: Logistic = Logistic(),
) -> DataFrame:
    """Score each quarter with a model trained on all rows whose label was known before it began.

    Quarters with fewer than ``min_train`` training rows are skipped. All quarters are fitted in the
    same few passes. Their models, four per year of history, are broadcast for scoring.
    """
    df = stage_as_parquet(
        build_indicators(prices)
        .filter(is_feature_row())
        .select(
            *BAR_KEY,
            *FEATURES,
            "label",
            _quarter_index("trade_date").alias("quarter"),
            (_quarter_index("label_date") + 1).alias("known_from"),
        ),
        "features",
    )
    sizes = {
        quarter: n
        for quarter, n in _training_sizes(df).items()
        if n >= max(min_train, 1)
    }
    models = _fit_expanding_windows(df, list(sizes), learner) if sizes else []
    model_table = pa.Table.from_pylist(
        [
            {"quarter": quarter, "n_train": n_train, **model._asdict()}
            for (quarter, n_train), model in zip(sizes.items(), models)
        ],
        pa.schema(
            {"quarter": pa.int32(), "n_train": pa.int64(), "intercept": pa.float64()}
            | dict.fromkeys(("weights", "means", "scales"), pa.list_(pa.float64()))
        ),
    )
    joined_df = df.join(
        F.broadcast(df.sparkSession.createDataFrame(model_table)), "quarter"
    )
    scored_df = _with_logistic_prediction(
        joined_df, _logit(*map(F.col, LOGISTIC_PARAM_NAMES))
    )
    return scored_df.select(*BAR_KEY, "n_train", "label", "up_probability", "lr_signal")


def train_forest(
    features: DataFrame, learner: Forest = Forest()
) -> RandomForestRegressionModel | None:
    """Train one MLlib random forest on all rows, or return ``None`` if the input is empty.

    It is trained as a regression on the label. The variance of binary labels is half their Gini
    impurity, so the splits are the same, and a leaf's mean is its positive rate. MLlib's
    classifier would merge sibling leaves with the same majority class and lose their separate
    rates. Trees only compare values, so the features need no scaling.
    """
    n_rows = features.count()
    if not n_rows:
        return None
    forest = RandomForestRegressor(
        numTrees=learner.num_trees,
        maxDepth=learner.max_depth,
        featureSubsetStrategy=str(learner.features_per_split),
        maxBins=FOREST_BINS,
        seed=learner.seed,
        predictionCol="up_probability",
    )
    return forest.fit(
        repartition_deterministically(features, n_rows, *BAR_KEY).select(
            _feature_vector(), "label"
        )
    )


def score_forest(df: DataFrame, model: RandomForestRegressionModel | None) -> DataFrame:
    """Add ``up_probability`` and ``rf_signal``. The result is empty if ``model`` is ``None``."""
    if model is None:
        scored_df = df.limit(0).withColumn("up_probability", F.lit(None).cast("double"))
    else:
        scored_df = model.transform(df.select("*", _feature_vector())).drop("features")
    return scored_df.withColumn("rf_signal", probability_to_signal("up_probability"))


def _feature_vector() -> Column:
    return array_to_vector(F.array(*FEATURES)).alias("features")


def _logit(intercept, weights, means, scales) -> Column:
    """Build the logit expression from model parameters given as constants or columns."""
    terms = (
        (F.col(name) - means[index]) / scales[index] * weights[index]
        for index, name in enumerate(FEATURES)
    )
    return sum(terms, F.lit(intercept))


def _with_logistic_prediction(df: DataFrame, logit: Column) -> DataFrame:
    scored_df = df.withColumn("up_probability", 1 / (1 + F.exp(-logit)))
    return scored_df.withColumn("lr_signal", probability_to_signal("up_probability"))


def _quarter_index(date_col: str) -> Column:
    return F.year(date_col) * 4 + F.quarter(date_col) - 1


def _training_sizes(df: DataFrame) -> dict[int, int]:
    """Count the labels known at the start of each quarter in the data, in quarter order."""
    counts = df.groupBy("quarter", "known_from").count().collect()
    return {
        quarter: sum(count for _, known_from, count in counts if known_from <= quarter)
        for quarter in sorted({row.quarter for row in counts})
    }


def _fit_expanding_windows(
    df: DataFrame, periods: Sequence[int], learner: Logistic
) -> list[LogisticModel]:
    """Fit one model per period on the rows with ``known_from <= period``.

    ``periods`` must be ascending. In every pass, each task reduces its rows to 57 partial sums per
    model, and only the totals are collected to the driver. A pass processes only the training rows
    of unconverged models.
    """
    train_df = df.filter(F.col("known_from") <= periods[-1]).select(
        *FEATURES, "label", "known_from"
    )
    means = (
        train_df.filter(F.col("known_from") <= periods[0])
        .agg(*map(F.avg, FEATURES))
        .head()
    )
    if means[0] is None:
        return []
    origin = np.array(means)

    def compute_sums(model_indices: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        pending = [periods[i] for i in model_indices]
        task = partial(
            _compute_partial_sums,
            origin=origin,
            periods=pending,
            coefficients=coefficients,
        )
        pending_df = train_df.filter(F.col("known_from") <= pending[-1])
        partial_sums_df = pending_df.mapInArrow(task, "entry bigint, part double")
        totals = (
            partial_sums_df.groupBy("entry").agg(F.sum("part").alias("total")).collect()
        )
        return np.array([row.total for row in sorted(totals)]).reshape(len(pending), -1)

    models = fit_logistic_models(compute_sums, origin, len(periods), learner.penalty)
    if n_failed := sum(not model.converged for model in models):
        warnings.warn(
            f"{n_failed} of {len(models)} logistic fits did not converge", stacklevel=3
        )
    return models


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch],
    *,
    origin: np.ndarray,
    periods: Sequence[int],
    coefficients: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for chunk in pa.table(batch).sort_by("known_from").to_batches(ROWS_PER_CHUNK):
            terms = loss_terms(feature_matrix(chunk), chunk["label"].to_numpy(), origin)
            train_sizes = chunk["known_from"].to_numpy().searchsorted(periods, "right")
            first_nonempty = train_sizes.searchsorted(1)
            sums = loss_sums(
                terms, train_sizes[first_nonempty:], coefficients[first_nonempty:]
            )
            if total is None:
                total = np.zeros((len(periods), sums.shape[1]))
            total[first_nonempty:] += sums
    if total is not None:
        yield pa.record_batch({"entry": np.arange(total.size), "part": total.ravel()})
