"""L2-regularised logistic regression for expanding training windows.

Walk-forward validation needs many such fits, and MLlib would run a series of jobs for each.
Newton's method needs only sums over the rows, so one pass serves all fits, and it converges in
about five passes. The sums can be computed within one task or aggregated across the cluster.

A model minimises the summed log-loss plus ``penalty / 2`` times the sum of its squared weights, on
features standardised over its own training rows. The intercept is not penalised.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, NamedTuple

import numpy as np

from tickerloom.functions.numeric import EPSILON

MAX_PASSES = 100

# Step tolerance. Newton's method converges quadratically, so a step this small reaches the optimum.
FINAL_STEP = 1e-5

# Feature values are clipped to this magnitude so their sums of squares don't overflow.
LARGEST_VALUE = 1e100

# Logits are clipped here so the odds don't overflow. Beyond it, the loss is linear in the logit.
LARGEST_LOGIT = 500.0

# Number of folds a task fits at a time, which bounds the size of its (fold, row) arrays.
FOLDS_AT_ONCE = 32


class LogisticModel(NamedTuple):
    """A fitted model with its feature scaling. Training on one class gives an infinite intercept.

    A fit that stops at ``MAX_PASSES`` keeps its best coefficients and has ``converged=False``.
    """

    intercept: float
    weights: np.ndarray
    means: np.ndarray
    scales: np.ndarray
    converged: bool = True

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        logits = self.intercept + (features - self.means) / self.scales @ self.weights
        return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class Logistic:
    """Logistic regression learner for one ticker's folds."""

    penalty: float = 1.0

    model_type: ClassVar[type] = LogisticModel

    def fit(
        self, features: np.ndarray, labels: np.ndarray, cuts: Sequence[int]
    ) -> list[LogisticModel]:
        """Fit one model per cut on the first ``cut`` rows. ``cuts`` must be ascending."""
        origin = features[: cuts[0]].mean(axis=0)
        terms = loss_terms(features[: cuts[-1]], labels[: cuts[-1]], origin)
        models = []
        for start in range(0, len(cuts), FOLDS_AT_ONCE):
            train_sizes = np.asarray(cuts[start : start + FOLDS_AT_ONCE])
            compute_sums = partial(_fold_loss_sums, terms, train_sizes)
            models += fit_logistic_models(
                compute_sums, origin, len(train_sizes), self.penalty
            )
        return models


class LossTerms(NamedTuple):
    """Precomputed terms reused by every pass, with one column per training row.

    A row's design vector is a one followed by its features, centred on an origin. ``signed``
    negates it for positive labels, so a logit is the log-odds of the wrong label. ``products``
    holds its pairwise products, and ``pairs`` maps each flattened Hessian entry to its product.
    """

    signed: np.ndarray
    products: np.ndarray
    pairs: np.ndarray


def loss_terms(
    features: np.ndarray, labels: np.ndarray, origin: np.ndarray
) -> LossTerms:
    """Precompute the terms of :func:`loss_sums` that don't depend on the coefficients."""
    design = np.ones((len(origin) + 1, len(features)))
    design[1:] = np.clip(features - origin, -LARGEST_VALUE, LARGEST_VALUE).T
    i, j = np.triu_indices(len(design))
    pairs = np.empty((len(design), len(design)), int)
    pairs[i, j] = pairs[j, i] = np.arange(len(i))
    return LossTerms(
        design * (1.0 - 2.0 * labels), design[i] * design[j], pairs.ravel()
    )


def loss_sums(
    terms: LossTerms, train_sizes: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return one row per model with its log-loss, gradient and flattened Hessian.

    Model ``i`` trains on the first ``train_sizes[i]`` rows.
    """
    n_shared = train_sizes.min()
    n_rows = train_sizes.max()
    signed = terms.signed[:, :n_rows]
    products = terms.products[:, :n_rows]
    train_mask = np.arange(n_shared, n_rows) < train_sizes[:, None]
    logits = coefficients @ signed
    logits[:, n_shared:] *= train_mask
    excess_loss = 0.0
    if logits.max(initial=0) > LARGEST_LOGIT:
        excess_loss = np.maximum(logits - LARGEST_LOGIT, 0).sum(axis=1)
        np.minimum(logits, LARGEST_LOGIT, out=logits)
    # Reuse buffers in place so that a pass stays in the CPU cache.
    odds = np.exp(logits, out=logits)
    odds[:, n_shared:] *= train_mask
    p_correct = 1 + odds
    np.divide(1, p_correct, out=p_correct)
    p_wrong = np.multiply(odds, p_correct, out=odds)
    gradient = p_wrong @ signed.T
    hessian = np.multiply(p_wrong, p_correct, out=p_wrong) @ products.T
    loss = excess_loss - np.log(p_correct, out=p_correct).sum(axis=1)
    return np.column_stack([loss, gradient, hessian[:, terms.pairs]])


def _fold_loss_sums(
    terms: LossTerms,
    train_sizes: np.ndarray,
    models: np.ndarray,
    coefficients: np.ndarray,
) -> np.ndarray:
    return loss_sums(terms, train_sizes[models], coefficients)


def fit_logistic_models(
    compute_sums: Callable[[np.ndarray, np.ndarray], np.ndarray],
    origin: np.ndarray,
    n_models: int,
    penalty: float,
) -> list[LogisticModel]:
    """Fit ``n_models`` models with Newton's method.

    ``compute_sums`` takes model indices and coefficients and returns :func:`loss_sums` over all
    rows. It is called only for unconverged models, so a small training set that converges slowly
    doesn't force extra passes over the large ones.

    ``origin`` should be the feature means of the smallest training set. That set is a subset of all
    the others, which keeps the sums well conditioned for each of them.
    """
    dim = len(origin) + 1

    # At zero every probability is one half, so the first pass also yields counts and moments.
    coefs = np.zeros((n_models, dim))
    sums = compute_sums(np.arange(n_models), coefs)

    def unpack_sums() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            sums[:, 0],
            sums[:, 1 : 1 + dim],
            sums[:, 1 + dim :].reshape(-1, dim, dim),
        )

    loss, gradient, hessian = unpack_sums()
    n_rows = 4 * hessian[:, 0, 0]
    n_up = n_rows / 2 - gradient[:, 0]
    moments = 4 * hessian / n_rows[:, None, None]
    shifts = moments[:, 0, 1:]
    stddevs = np.sqrt(np.maximum(np.diagonal(moments, 0, 1, 2)[:, 1:] - shifts**2, 0))
    scales = np.where(stddevs < EPSILON, 1.0, stddevs)
    transforms = _standardisation_matrices(shifts, scales)

    ridge = np.r_[0.0, np.full(dim - 1, penalty)]
    is_active = (n_up > 0) & (n_up < n_rows)
    one_class_intercept = np.where(is_active, 0.0, np.where(n_up > 0, np.inf, -np.inf))
    best_loss = np.full(n_models, np.inf)
    step = np.zeros_like(coefs)
    for _ in range(MAX_PASSES):
        trial = coefs + step
        loss = loss + (ridge * trial**2).sum(axis=1) / 2
        gradient = transforms @ gradient[:, :, None] + (ridge * trial)[:, :, None]
        hessian = transforms @ hessian @ transforms.mT + np.diag(ridge + EPSILON)

        # Backtracking line search: if the loss increased, reject the step and retry at half size.
        improved = loss <= best_loss * (1 + EPSILON)
        coefs[improved], best_loss[improved] = trial[improved], loss[improved]
        step = np.where(
            improved[:, None], -np.linalg.solve(hessian, gradient)[:, :, 0], step / 2
        )

        newly_converged = is_active & (np.abs(step).max(axis=1) < FINAL_STEP)
        coefs[newly_converged] += step[newly_converged]
        is_active &= ~newly_converged
        step[~is_active] = 0
        if not is_active.any():
            break
        unscaled_coefs = ((coefs + step)[:, None, :] @ transforms)[:, 0]
        sums[is_active] = compute_sums(
            np.flatnonzero(is_active), unscaled_coefs[is_active]
        )
        loss, gradient, hessian = unpack_sums()

    intercepts = coefs[:, 0] + one_class_intercept
    return list(
        map(
            LogisticModel, intercepts, coefs[:, 1:], origin + shifts, scales, ~is_active
        )
    )


def _standardisation_matrices(shifts: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Return one matrix per model that standardises a row of the design matrix."""
    transforms = np.tile(np.eye(shifts.shape[1] + 1), (len(shifts), 1, 1))
    transforms[:, 1:, 0] = -shifts
    transforms[:, 1:] /= scales[:, :, None]
    return transforms
