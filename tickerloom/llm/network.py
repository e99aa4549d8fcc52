"""A two-layer softmax network, small enough to train on a bounded sample and broadcast."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

BATCH_SIZE = 256
LEARNING_RATE = 0.01

# Search grid for temperature scaling. Values are 2% apart and centred on 1.
TEMPERATURES = np.geomspace(1 / 20, 20, 301)


@dataclass(frozen=True)
class MLPClassifier:
    """An MLP with standardised inputs, one ReLU hidden layer, and one logit per class."""

    center: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return logits of shape (n_rows, n_classes), before temperature scaling."""
        return self._output(self._hidden(self._standardised(inputs)))

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (n_rows, n_classes). Each row sums to 1."""
        return np.exp(_log_softmax(self.logits(inputs) / self.temperature))

    def calibrated(self, inputs: np.ndarray, targets: np.ndarray) -> MLPClassifier:
        """Return a copy with the temperature that maximises log-likelihood on held-out data.

        Targets are smoothed with one pseudocount per class, so that a perfectly classified sample
        doesn't cause overconfidence. Empty input leaves the temperature unchanged.
        """
        if not len(inputs):
            return self
        logits = self.logits(inputs)
        smoothed = (len(targets) * targets + 1) / (len(targets) + targets.shape[1])
        log_likelihoods = [
            (smoothed * _log_softmax(logits / t)).sum() for t in TEMPERATURES
        ]
        return replace(
            self, temperature=float(TEMPERATURES[np.argmax(log_likelihoods)])
        )

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        targets: np.ndarray,
        hidden_units: int,
        steps: int,
        decay: float,
        seed: int,
    ) -> MLPClassifier:
        """Minimise cross-entropy with Adam. ``targets`` holds one class distribution per row.

        ``decay`` is the L2 penalty weight. With no training rows, all classes are equally likely.
        """
        rng = np.random.default_rng(seed)
        n_inputs = inputs.shape[1]
        n_classes = targets.shape[1]
        samples = inputs if len(inputs) else np.zeros((1, n_inputs))
        std = np.array([column.std(dtype=np.float64) for column in samples.T])
        parameters = (
            rng.normal(0, np.sqrt(2 / n_inputs), (n_inputs, hidden_units)),
            np.zeros(hidden_units),
            np.zeros((hidden_units, n_classes)),
            np.zeros(n_classes),
        )
        center = samples.mean(axis=0, dtype=np.float64)
        network = cls(center, np.where(std > 0, std, 1), *parameters)

        moments = [np.zeros((2, *param.shape)) for param in parameters]
        for step in range(1, steps + 1 if len(inputs) else 0):
            batch = rng.integers(len(inputs), size=BATCH_SIZE)
            gradients = network._gradients(inputs[batch], targets[batch])
            lr = (
                LEARNING_RATE
                * (1 - step / steps)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for param, grad, (first_moment, second_moment) in zip(
                parameters, gradients, moments
            ):
                grad += decay * param
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                param -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    def _gradients(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        standardised = self._standardised(inputs)
        hidden = self._hidden(standardised)
        d_logits = (np.exp(_log_softmax(self._output(hidden))) - targets) / len(inputs)
        d_hidden = d_logits @ self.output_weights.T * (hidden > 0)
        return (
            standardised.T @ d_hidden,
            d_hidden.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        )

    def _standardised(self, inputs: np.ndarray) -> np.ndarray:
        return (inputs - self.center) / self.scale

    def _hidden(self, standardised: np.ndarray) -> np.ndarray:
        return np.maximum(standardised @ self.hidden_weights + self.hidden_bias, 0)

    def _output(self, hidden: np.ndarray) -> np.ndarray:
        return hidden @ self.output_weights + self.output_bias


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
