"""Walk-forward training of a model for every ticker and fold in one Spark job."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickerloom.cluster import task_count, tasks_for_input
from tickerloom.functions.aggregates import alias_columns
from tickerloom.functions.timeline import BY_TICKER
from tickerloom.models.folds import Schedule, with_folds
from tickerloom.models.forest import Forest, ForestModel, fit_forests, predict_blocks
from tickerloom.models.logistic import Logistic, LogisticModel
from tickerloom.operators.features import (
    FEATURES,
    build_indicators,
    is_feature_row,
    is_forecast_row,
)
from tickerloom.sources.schemas import (
    BAR_KEY,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    STRING,
    schema,
)

Learners = Mapping[str, Logistic | Forest]
Model = TypeVar("Model", LogisticModel, ForestModel)

LOGISTIC_LEARNERS: Learners = {"lr": Logistic()}
FOREST_LEARNERS: Learners = {"rf": Forest()}
ALL_LEARNERS: Learners = {**LOGISTIC_LEARNERS, **FOREST_LEARNERS}

# Folds are fitted together if their cuts fall in the same bucket of this many rows (about 8 years).
BATCH_ROWS = 2000

# Optional column that passes a fold's fitted models between jobs, serialized as JSON.
SAVED_MODELS_COLUMN = "saved_models"

# Temporary column listing the IDs of the batches in which a row's ticker has folds.
BATCHES_COLUMN = "_batches"


def probability_to_signal(probability_col: str) -> Column:
    """Return 1 if the probability of a price increase exceeds 0.5, else 0."""
    return (F.col(probability_col) > 0.5).cast("int")


def serialize_model(model: Model) -> dict[str, Any]:
    """Convert a fitted model's parameters to JSON-serializable numbers and lists."""
    return {name: np.asarray(value).tolist() for name, value in model._asdict().items()}


def deserialize_model(model_type: type[Model], params: Mapping[str, Any]) -> Model:
    """Rebuild a model from the output of :func:`serialize_model`."""
    return model_type(**{name: np.asarray(value) for name, value in params.items()})


def feature_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the six Arrow feature columns to an array indexed by (row, feature)."""
    return np.column_stack([table[name].to_numpy() for name in FEATURES])


def explode_variants(
    df: DataFrame, variants: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Explode each row that has a ``cut`` into one row per variant.

    Each variant supplies its own ``cut`` and any other columns. Batch IDs are computed first,
    because a window after the explode would have to sort all rows again.
    """
    is_scored = F.isnotnull("cut")
    structs = F.when(
        is_scored,
        F.array(*(F.struct(*alias_columns(**variant)) for variant in variants)),
    )
    batch_ids = _batch_ids(*(F.when(is_scored, variant["cut"]) for variant in variants))
    base_cols = df.drop("cut").columns
    return df.withColumn(BATCHES_COLUMN, batch_ids).select(
        *base_cols, BATCHES_COLUMN, F.inline_outer(structs)
    )


def with_batch_windows(df: DataFrame) -> DataFrame:
    """Add the window columns that :func:`score_folds` needs to save models.

    Call this while the rows are still sorted. After the join that adds ``SAVED_MODELS_COLUMN``,
    the windows would need another sort.
    """
    is_newest = BY_TICKER.following("position").isNull()
    return df.withColumns(
        {BATCHES_COLUMN: _batch_ids(F.col("cut")), "is_newest": is_newest}
    )


def _batch_ids(*cuts: Column) -> Column:
    id_sets = [
        BY_TICKER.overall(F.collect_set(F.floor(cut / BATCH_ROWS))) for cut in cuts
    ]
    return reduce(F.array_union, id_sets)


def group_fold_batches(df: DataFrame) -> GroupedData:
    """Group each ticker's folds into batches, together with the rows each batch needs.

    The work for a ticker is quadratic in its history length. Batching spreads a long history over
    several tasks, while replicating its rows only once per batch rather than once per fold. Outside
    its own batch, a row is used only for training and has a null ``cut``. Tickers without folds
    are dropped. The partition count scales with the input, which bounds the size of each sort.
    """
    # Use more partitions than the indicators do, or Spark would drop this shuffle as redundant.
    n_partitions = max(task_count(df.sparkSession, waves=4), tasks_for_input(df) + 1)
    scoring_batch = F.floor(F.col("cut") / BATCH_ROWS)
    if BATCHES_COLUMN not in df.columns:
        df = df.withColumn(BATCHES_COLUMN, _batch_ids(F.col("cut")))
    return (
        df.withColumn("batch", F.explode(BATCHES_COLUMN))
        .drop(BATCHES_COLUMN)
        .filter(F.isnull("cut") | (scoring_batch <= F.col("batch")))
        .withColumn("cut", F.when(scoring_batch == F.col("batch"), F.col("cut")))
        .repartition(n_partitions, "ticker", "batch")
        .groupBy("ticker", "batch")
    )


def score_folds(df: DataFrame, learners: Learners) -> DataFrame:
    """Score each row that has a ``cut`` with models fitted on its ticker's first ``cut`` positions.

    ``df`` is the output of ``folds.with_folds``. To score a row in several folds, replicate it with
    :func:`explode_variants`; each fold is still fitted only once. The result has the scored rows,
    with ``<learner>_probability`` and ``<learner>_signal`` in place of the features. Logistic
    learners also add ``<learner>_converged``.

    If ``df`` has ``SAVED_MODELS_COLUMN``, folds with saved models aren't refitted. In the result,
    that column holds the models for each ticker's latest row, if they are newly fitted.
    """
    passthrough_df = df.drop(*FEATURES, BATCHES_COLUMN, "is_newest")
    fields = [StructField(x.name, x.dataType) for x in passthrough_df.schema]
    new_fields = [StructField(f"{name}_probability", DOUBLE) for name in learners]
    new_fields += [
        StructField(f"{name}_converged", BOOLEAN)
        for name in _logistic_learner_names(learners)
    ]
    if SAVED_MODELS_COLUMN in df.columns and "is_newest" not in df.columns:
        df = with_batch_windows(df)
    return (
        group_fold_batches(df)
        .applyInArrow(
            lambda batch: _score_batch(batch, learners), StructType(fields + new_fields)
        )
        .withColumns(
            {
                f"{name}_signal": probability_to_signal(f"{name}_probability")
                for name in learners
            }
        )
    )


def _deduplicate_history(table: pa.Table) -> pa.Table:
    """Deduplicate rows by ``position`` and return them in position order."""
    _, first_indices = np.unique(table["position"].to_numpy(), return_index=True)
    return table.take(first_indices)


def _logistic_learner_names(learners: Learners) -> list[str]:
    return [name for name, learner in learners.items() if isinstance(learner, Logistic)]


def _score_batch(batch: pa.Table, learners: Learners) -> pa.Table:
    test = batch.filter(batch["cut"].is_valid())
    test = test.sort_by([("cut", "ascending"), ("position", "ascending")])
    cuts, starts, sizes = np.unique(
        test["cut"].to_numpy(), return_index=True, return_counts=True
    )
    save_models = SAVED_MODELS_COLUMN in batch.column_names
    saved_json = (
        test[SAVED_MODELS_COLUMN].take(starts).to_pylist()
        if save_models
        else [None] * len(cuts)
    )
    blocks = np.split(feature_matrix(test), starts[1:])
    # Don't prune the last fold's models if they may be saved, as they must also score future rows.
    test_blocks = dict(zip(cuts.tolist(), blocks[:-1] if save_models else blocks))
    folds = _fit_folds(
        _deduplicate_history(batch),
        dict(zip(cuts.tolist(), saved_json)),
        test_blocks,
        learners,
    )

    result = {
        name: test[name]
        for name in batch.column_names
        if name not in (*FEATURES, "batch")
    }
    for name in learners:
        result[f"{name}_probability"] = _predict([fold[name] for fold in folds], blocks)
    for name in _logistic_learner_names(learners):
        result[f"{name}_converged"] = np.repeat(
            [fold[name].converged for fold in folds], sizes
        )
    if save_models:
        new_json = [None] * len(test)
        if result.pop("is_newest")[-1].as_py() and not saved_json[-1]:
            new_json[-1] = json.dumps(
                {name: serialize_model(model) for name, model in folds[-1].items()}
            )
        result[SAVED_MODELS_COLUMN] = pa.array(new_json, pa.string())
    return pa.table(result)


def _predict(models: Sequence[Model], blocks: Sequence[np.ndarray]) -> np.ndarray:
    if isinstance(models[0], ForestModel):
        return predict_blocks(models, blocks)
    return np.concatenate(
        [model.predict(block) for model, block in zip(models, blocks)]
    )


def _fit_folds(
    history: pa.Table,
    saved_json: dict[int, str | None],
    test_blocks: dict[int, np.ndarray],
    learners: Learners,
) -> list[dict]:
    """Return each cut's models by learner name, loading saved models and fitting the rest.

    Cuts must be ascending. Models for a cut in ``test_blocks`` are valid only for that block.
    """
    folds = {
        cut: {
            name: deserialize_model(learners[name].model_type, params)
            for name, params in json.loads(payload or "{}").items()
        }
        for cut, payload in saved_json.items()
    }
    if pending := [cut for cut, models in folds.items() if not models]:
        features = feature_matrix(history)
        labels = history["label"].to_numpy()
        forests = {
            name: learner
            for name, learner in learners.items()
            if isinstance(learner, Forest)
        }
        blocks = [test_blocks.get(cut) for cut in pending]
        fitted = dict(
            zip(
                forests,
                fit_forests([*forests.values()], features, labels, pending, blocks),
            )
        )
        for name, learner in learners.items():
            for cut, model in zip(
                pending, fitted.get(name) or learner.fit(features, labels, pending)
            ):
                folds[cut][name] = model
    return list(folds.values())


def walk_forward(
    features: DataFrame,
    learners: Learners = ALL_LEARNERS,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Return out-of-sample probabilities and signals for rows after the initial training window."""
    return score_folds(with_folds(features, schedule), learners)


def forecast_next_day(
    prices: DataFrame,
    learners: Learners = ALL_LEARNERS,
    min_train: int = Schedule.initial_train,
) -> DataFrame:
    """Forecast the day after each ticker's latest bar, using models trained on its full history."""
    position = F.col("position")
    features_df = (
        build_indicators(prices)
        .filter(is_feature_row() | is_forecast_row())
        .select(*BAR_KEY, *FEATURES, "label", BY_TICKER.position().alias("position"))
        .withColumn(
            "cut", F.when(F.isnull("label") & (position >= min_train), position)
        )
    )
    return score_folds(features_df, learners).select(
        *BAR_KEY,
        F.col("cut").cast("bigint").alias("n_train"),
        *(f"{name}_probability" for name in learners),
        *(f"{name}_signal" for name in learners),
    )


def fold_coefficients(
    features: DataFrame, learner: Logistic = Logistic(), schedule: Schedule = Schedule()
) -> DataFrame:
    """Return each fold's intercept, weights on the scaled features, and ``converged`` flag.

    The coefficients are null for folds trained on a single class.
    """
    coef_types = dict.fromkeys(("intercept", *FEATURES), DOUBLE)
    folds_df = with_folds(features.select(*BAR_KEY, *FEATURES, "label"), schedule)
    return group_fold_batches(folds_df).applyInArrow(
        lambda batch: _extract_batch_coefficients(batch, learner),
        schema(ticker=STRING, cut=INT, train_end=DATE, **coef_types, converged=BOOLEAN),
    )


def _extract_batch_coefficients(batch: pa.Table, learner: Logistic) -> pa.Table:
    batch = _deduplicate_history(batch)
    cuts = np.unique(batch["cut"].drop_null().to_numpy())
    models = learner.fit(
        feature_matrix(batch), batch["label"].to_numpy(), cuts.tolist()
    )
    coefs = np.array([[model.intercept, *model.weights] for model in models])
    is_single_class = np.isinf(coefs[:, 0])
    last_train_rows = batch.take(cuts - 1)
    return pa.table(
        {
            "ticker": last_train_rows["ticker"],
            "cut": cuts,
            "train_end": last_train_rows["trade_date"],
            **{
                name: pa.array(column, mask=is_single_class)
                for name, column in zip(("intercept", *FEATURES), coefs.T)
            },
            "converged": [model.converged for model in models],
        }
    )
