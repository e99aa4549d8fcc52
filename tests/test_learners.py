"""Unit tests for the logistic regression and random forest learners, without Spark."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tickerloom.models import forest as forest_module
from tickerloom.models.forest import Forest, fit_forests, predict_blocks
from tickerloom.models.logistic import (
    Logistic,
    fit_logistic_models,
    loss_sums,
    loss_terms,
)

parametrize_learners = pytest.mark.parametrize(
    "learner", [Logistic(), Forest()], ids=["lr", "rf"]
)


def sample(n_rows, seed=0, strength=0.3):
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(n_rows, 6))
    return features, (strength * features[:, 2] + rng.normal(size=n_rows) > 0).astype(
        int
    )


def holdout_accuracy(learner, features, labels):
    (model,) = learner.fit(features, labels, [500])
    return ((model.predict(features[500:]) > 0.5) == labels[500:]).mean()


@parametrize_learners
def test_learns_synthetic_signal(learner):
    assert holdout_accuracy(learner, *sample(1000, strength=1e6)) > 0.9


@parametrize_learners
def test_accuracy_is_near_chance_on_noise(learner):
    assert 0.4 < holdout_accuracy(learner, *sample(1000, strength=0)) < 0.6


@parametrize_learners
@pytest.mark.parametrize("label", [0, 1])
@pytest.mark.parametrize("rows", [1, 300])
def test_single_class_is_predicted_with_certainty(learner, label, rows):
    features, _ = sample(400)
    (model,) = learner.fit(features, np.full(400, label), [rows])
    assert (model.predict(features) == label).all()


@parametrize_learners
def test_rows_at_or_after_cutoff_do_not_leak_into_model(learner):
    features, labels = sample(600)
    perturbed_features = features.copy()
    flipped_labels = labels.copy()
    perturbed_features[300:], flipped_labels[300:] = (
        perturbed_features[300:] * 1e200,
        1 - labels[300:],
    )
    (baseline_model,) = learner.fit(features, labels, [300])
    _, batched_model, later_model = learner.fit(
        perturbed_features, flipped_labels, [100, 300, 600]
    )
    assert batched_model.predict(features) == pytest.approx(
        baseline_model.predict(features), abs=1e-9
    )
    assert np.isfinite(later_model.predict(perturbed_features)).all()


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 1000),
    strength=st.sampled_from([0, 1, 50]),
    outlier=st.sampled_from([1, 1e3, 1e9]),
    level=st.sampled_from([0, 1, 1e4]),
    penalty=st.sampled_from([0.1, 1, 100]),
)
def test_logistic_converges_to_optimum_for_every_fold(
    seed, strength, outlier, level, penalty
):
    features, labels = sample(200, seed, strength)
    features[:, 0] += level
    features[:, 1] = 0.1
    features[120, 5] *= outlier
    cutoffs = [40, 121, 200]
    for cutoff, model in zip(cutoffs, Logistic(penalty).fit(features, labels, cutoffs)):
        expected = brute_force.fit_logistic_weights(
            features[:cutoff], labels[:cutoff], penalty
        )
        assert [model.intercept, *model.weights] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("depth", [1, 3, 5])
def test_binned_forest_matches_exact_forest_within_seed_variation(depth):
    features, labels = sample(1300)
    features[:, 4] = features[:, 4].round()
    train_data = (features[:700], labels[:700])
    test_features = features[700:]
    exact_probs, reseeded_probs = (
        brute_force.fit_predict_forest(*train_data, test_features, seed, depth=depth)
        for seed in (1, 2)
    )
    (model,) = Forest(max_depth=depth).fit(*train_data, [700])
    assert (
        np.abs(model.predict(test_features) - exact_probs).mean()
        < 1.25 * np.abs(reseeded_probs - exact_probs).mean()
    )


def test_forest_without_splits_predicts_positive_rate():
    _, labels = sample(500)
    (model,) = Forest().fit(np.ones((500, 6)), labels, [500])
    assert model.predict(sample(5)[0]) == pytest.approx([labels.mean()] * 5, abs=0.01)


def test_forest_is_deterministic_per_seed():
    features, labels = sample(300)
    baseline_probs, same_seed_probs, other_seed_probs = (
        Forest(seed=seed).fit(features, labels, [200])[0].predict(features)
        for seed in (1, 1, 2)
    )
    assert (baseline_probs == same_seed_probs).all()
    assert (baseline_probs != other_seed_probs).any()


def test_forest_rejects_invalid_max_depth():
    with pytest.raises(ValueError, match="max_depth"):
        Forest(max_depth=0)


def test_batched_forest_fits_match_individual_fits():
    features, labels = sample(400)
    features[:, 1], features[:, 3] = features[:, 1].round(), 7
    forests = [
        Forest(30, 2),
        Forest(7, 4, 3),
        Forest(),
        Forest(9, 1, 1, seed=5),
        Forest(30, 2),
    ]
    for forest, models in zip(
        forests, fit_forests(forests, features, labels, [3, 200, 400])
    ):
        for cutoff, model in zip([3, 200, 400], models, strict=True):
            np.testing.assert_equal(model, forest.fit(features, labels, [cutoff])[0])


def test_forest_is_unchanged_when_fitted_with_large_fold():
    features, labels = sample(4500)
    batched_model, _ = Forest().fit(features, labels, [3700, 4500])
    np.testing.assert_equal(batched_model, Forest().fit(features, labels, [3700])[0])


def test_pruning_nodes_unreached_by_scored_rows_preserves_predictions():
    features, labels = sample(510)
    forest = Forest(max_depth=4)
    test_features = features[500:]
    (full_model,) = forest.fit(features, labels, [500])
    ((pruned_model,),) = fit_forests([forest], features, labels, [500], [test_features])
    assert (
        pruned_model.predict(test_features) == full_model.predict(test_features)
    ).all()
    assert (
        np.isfinite(pruned_model.thresholds).sum()
        < np.isfinite(full_model.thresholds).sum()
    )


@pytest.mark.parametrize("scale", [0, 1, 1000])
def test_precomputed_terms_yield_per_model_loss_gradient_and_hessian(scale):
    features, labels = sample(50)
    sizes = np.array([0, 20, 45])
    coefficients = scale * np.linspace(-1, 1, 21).reshape(3, 7)
    actual = loss_sums(loss_terms(features, labels, np.zeros(6)), sizes, coefficients)
    for size, weights, sums in zip(sizes, coefficients, actual):
        design = np.column_stack([np.ones(size), features[:size]])
        targets = labels[:size]
        logits = design @ weights
        probs = np.exp(-np.logaddexp(0, -logits))
        loss = (np.logaddexp(0, logits) - targets * logits).sum()
        hessian = design.T * probs * (1 - probs) @ design
        assert sums == pytest.approx(
            [loss, *(probs - targets) @ design, *hessian.flat], abs=1e-9
        )


def test_slowly_converging_small_fit_adds_no_passes_to_large_fit():
    features, labels = sample(2000)
    features[:200], labels[:200] = np.tile(features[:5], (40, 1)), np.tile(
        [0, 1, 1, 0, 1], 40
    )
    origin = features[:200].mean(axis=0)
    sizes = np.array([200, 2000])
    pass_counts = np.zeros(2)
    terms = loss_terms(features, labels, origin)

    def loss_sums_spy(model_indices, coefficients):
        pass_counts[model_indices] += 1
        return loss_sums(terms, sizes[model_indices], coefficients)

    for size, model in zip(sizes, fit_logistic_models(loss_sums_spy, origin, 2, 1.0)):
        expected = brute_force.fit_logistic_weights(features[:size], labels[:size])
        assert [model.intercept, *model.weights] == pytest.approx(expected, abs=1e-6)
    assert pass_counts[1] <= 5 < pass_counts[0]


def test_adjacent_folds_share_one_split_search_per_level_and_match_individual_fits(
    monkeypatch,
):
    features, labels = sample(660)
    features[:, 1], features[:, 3] = features[:, 1].round(), 7
    cutoffs = range(500, 660, 10)
    calls = []
    original_best_splits = forest_module._best_splits
    expected = [
        Forest().fit(features[:cutoff], labels[:cutoff], [cutoff])[0]
        for cutoff in cutoffs
    ]

    def best_splits_spy(*args):
        calls.append(args)
        return original_best_splits(*args)

    monkeypatch.setattr(forest_module, "_best_splits", best_splits_spy)
    np.testing.assert_equal(Forest().fit(features, labels, cutoffs), expected)
    assert len(calls) == Forest.max_depth


@pytest.mark.parametrize("rows", [7, 8, 200, 260, 5000, 70_000])
def test_leaf_values_match_bootstrap_positive_rate(rows):
    features, labels = sample(rows)
    features[:, 1] = features[:, 1].round()
    forest = Forest(num_trees=9)
    (model,) = forest.fit(features, labels, [rows])
    for tree, bootstrap_counts in enumerate(forest._draw(6, rows)[1]):
        node_ids = np.full(rows, tree)
        for n_nodes in (9, 18, 36):
            split_ids = node_ids + n_nodes - 9
            values = features[np.arange(rows), model.split_features[split_ids]]
            node_ids += n_nodes * (values > model.thresholds[split_ids])
        for leaf in np.unique(node_ids[bootstrap_counts > 0]):
            assert model.up_shares[leaf] == np.average(
                labels, weights=bootstrap_counts * (node_ids == leaf)
            )


def test_predict_blocks_matches_per_fold_predictions():
    features, labels = sample(330)
    cutoffs = [300, 301, 311, 330]
    forest = Forest(num_trees=20, max_depth=4)
    models = forest.fit(features, labels, cutoffs)
    blocks = np.split(features, cutoffs)[1:]
    expected = np.concatenate(
        [model.predict(block) for model, block in zip(models, blocks)]
    )
    np.testing.assert_array_equal(predict_blocks(models, blocks), expected)
