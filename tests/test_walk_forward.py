"""Compare the per-ticker model jobs with an independent brute-force fit for every fold."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, bars, collect_by_key, random_walk, table
from tickerloom.models.folds import Schedule, check_min_history, list_folds
from tickerloom.models.forest import Forest
from tickerloom.models.walk_forward import BATCH_ROWS, walk_forward
from tickerloom.operators.features import FEATURES
from tickerloom.operators.features import build_features as features_of
from tickerloom.queries.features import build_features, technical_indicators


def to_sorted_pandas(df):
    return df.toPandas().sort_values(["ticker", "trade_date"], ignore_index=True)


def one_forest(features, labels, test_features):
    return Forest().fit(features, labels, [len(labels)])[0].predict(test_features)


def expected_growth_multiple(pdf, probabilities):
    returns = pdf["daily_return"].to_numpy()[1:] * (probabilities[:-1] > 0.5)
    return float(np.prod(1 + returns)) if len(returns) else None


def hit_rate(pdf, probabilities):
    return float(((probabilities > 0.5) == pdf["label"]).mean())


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def histories(spark, data_dir):
    return dict(
        list(to_sorted_pandas(build_features(spark, data_dir)).groupby("ticker"))
    )


@pytest.fixture(scope="module")
def expected(histories):
    """Return the expected scored rows with both models' probabilities."""
    return pd.concat(
        [
            history[500:].assign(
                cut=np.arange(500, len(history)) // 10 * 10,
                lr=brute_force.walk_forward(brute_force.logistic, history),
                rf=brute_force.walk_forward(one_forest, history),
            )
            for history in histories.values()
            if len(history) > 500
        ],
        ignore_index=True,
    )


def test_predictions_do_not_depend_on_row_order_or_other_tickers(spark):
    ticker_rows = bars("A", random_walk(420, 1))
    mixed_df = table(
        spark, "prices", bars("B", random_walk(400, 2)) + ticker_rows[::-1]
    ).repartition(5)
    schedule = Schedule(initial_train=30, retrain_every=3)
    assert_same_rows(
        walk_forward(features_of(mixed_df), schedule=schedule).where(
            F.col("ticker") == "A"
        ),
        walk_forward(
            features_of(table(spark, "prices", ticker_rows)), schedule=schedule
        ),
        tolerance=0,
    )


@pytest.mark.parametrize("every", [700, 2 * BATCH_ROWS])
def test_long_history_matches_brute_force_when_folds_are_distributed(spark, every):
    features = features_of(
        table(spark, "prices", bars("A", random_walk(2 * BATCH_ROWS + 900, 4)))
    )
    scored = to_sorted_pandas(walk_forward(features, schedule=Schedule(500, every)))
    for name, model in [("lr", brute_force.logistic), ("rf", one_forest)]:
        probabilities = brute_force.walk_forward(
            model, to_sorted_pandas(features), every=every
        )
        np.testing.assert_allclose(
            scored[f"{name}_probability"], probabilities, atol=1e-7
        )


def test_min_history_and_fold_count_for_five_years(spark):
    volumes = [1000 + index % 7 for index in range(1255)]
    volumes[799] = 0
    rows = [
        row
        for count in (700, 701, 1255)
        for row in bars(f"N{count}", random_walk(count, 3))
    ]
    prices_df = table(
        spark, "prices", rows + bars("IDLE_DAY", random_walk(1255, 3), volumes)
    )
    checks = collect_by_key(check_min_history(prices_df), "ticker")
    counts = {
        name: (row.n_feature_rows, row.n_dropped, row.eligible)
        for name, row in checks.items()
    }
    assert counts == {
        "N700": (500, 0, False),
        "N701": (501, 0, True),
        "N1255": (1055, 0, True),
        "IDLE_DAY": (1054, 1, True),
    }
    folds = (
        list_folds(features_of(prices_df))
        .groupBy("ticker")
        .agg(F.count("*"), F.sum("n_test"))
    )
    assert_same_rows(folds, [("N701", 1, 1), ("N1255", 56, 555), ("IDLE_DAY", 56, 554)])


def test_schedule_rejects_empty_folds():
    with pytest.raises(ValueError, match="at least 1"):
        Schedule(retrain_every=0)
