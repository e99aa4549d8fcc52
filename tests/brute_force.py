"""Brute-force reference implementations used to verify the production models."""

import numpy as np

from tickerloom.operators.features import FEATURES


def fit_logistic_weights(features, labels, penalty=1.0):
    """Fit the intercept and weights by gradient descent with a fixed upper bound on the Hessian."""
    design = _build_design_matrix(features, features)
    ridge = np.r_[0.0, np.full(features.shape[1], penalty)]
    preconditioner = np.linalg.inv(design.T @ design / 4 + np.diag(ridge))
    weights = np.zeros(len(ridge))
    while True:
        gradient = design.T @ (_sigmoid(design @ weights) - labels) + ridge * weights
        if np.abs(gradient).max() < 1e-8:
            return weights
        weights -= preconditioner @ gradient


def logistic(features, labels, test_features, penalty=1.0):
    if len(set(labels)) == 1:
        return np.full(len(test_features), float(labels[0]))
    return _sigmoid(
        _build_design_matrix(test_features, features)
        @ fit_logistic_weights(features, labels, penalty)
    )


def fit_predict_forest(features, labels, test_features, seed, n_trees=100, depth=3):
    """Fit a random forest with an exhaustive threshold search and return test probabilities."""
    rng = np.random.default_rng(seed)

    def predict(x, y, x_test, remaining_depth):
        splits = [
            _best_split(x[:, f], y) + (f,) for f in rng.permutation(x.shape[1])[:2]
        ]
        impurity, threshold, feature = min(splits)
        if (
            not remaining_depth
            or not len(x_test)
            or len(set(y)) == 1
            or impurity == np.inf
        ):
            return np.full(len(x_test), y.mean())
        predictions = np.empty(len(x_test))
        for is_left in (True, False):
            train_mask, test_mask = (
                (matrix[:, feature] <= threshold) == is_left for matrix in (x, x_test)
            )
            predictions[test_mask] = predict(
                x[train_mask], y[train_mask], x_test[test_mask], remaining_depth - 1
            )
        return predictions

    bootstrap_samples = rng.integers(len(labels), size=(n_trees, len(labels)))
    return np.mean(
        [
            predict(features[s], labels[s], test_features, depth)
            for s in bootstrap_samples
        ],
        axis=0,
    )


def walk_forward(model, history, initial=500, every=10):
    """Return out-of-sample probabilities for one ticker, refitting the model for each fold."""
    x, y = to_features_and_labels(history)
    fold_starts = range(initial, len(y), every)
    fold_predictions = [
        model(x[:start], y[:start], x[start : start + every]) for start in fold_starts
    ]
    return np.concatenate(fold_predictions or [[]])


def to_features_and_labels(pdf):
    return pdf[list(FEATURES)].to_numpy(), pdf["label"].to_numpy()


def _best_split(values, labels):
    order = np.argsort(values)
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    n_left = np.flatnonzero(np.diff(values) > 0) + 1
    if not len(n_left):
        return np.inf, 0.0
    n_right = len(values) - n_left
    n_pos_left = cum_positives[n_left - 1]
    n_pos_right = cum_positives[-1] - n_pos_left
    impurity = n_pos_left * (1 - n_pos_left / n_left) + n_pos_right * (
        1 - n_pos_right / n_right
    )
    best_index = n_left[impurity.argmin()]
    return impurity.min(), (values[best_index - 1] + values[best_index]) / 2


def _build_design_matrix(features, train_features):
    std = train_features.std(axis=0)
    scaled = (features - train_features.mean(axis=0)) / np.where(std < 1e-12, 1, std)
    return np.column_stack([np.ones(len(features)), scaled])


def _sigmoid(logits):
    return np.exp(-np.logaddexp(0, -logits))
