"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
STEPS = 1500
BATCH_ROWS = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 2e-3
# One fold is held out from training to calibrate the temperature.
_NUM_FOLDS = 5
_TEMPERATURES = np.geomspace(0.2, 10, 80)


@dataclass(frozen=True)
class Network:
    """Multilayer perceptron with a ReLU hidden layer and a single sigmoid output."""

    centre: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        return _sigmoid(
            _forward(self.layers, features - self.centre)[1] / self.temperature
        )


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train with Adam, then calibrate the temperature on held-out rows.

    If the input is empty, the network always predicts 0.5.
    """
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    hidden_weights = rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS))
    params = [
        hidden_weights,
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.zeros(1),
    ]
    if not len(labels):
        return Network(np.zeros(num_features), params)
    is_held_out = np.zeros(len(labels), bool)
    for label in (0, 1):
        is_held_out[
            rng.permutation(np.flatnonzero(labels == label))[
                _NUM_FOLDS - 1 :: _NUM_FOLDS
            ]
        ] = True
    network = Network(features[~is_held_out].mean(axis=0, dtype=np.float64), params)
    _train(params, features[~is_held_out] - network.centre, labels[~is_held_out], rng)
    if not is_held_out.any():
        return network
    logits = _forward(params, features[is_held_out] - network.centre)[1]
    return replace(network, temperature=best_temperature(logits, labels[is_held_out]))


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the candidate temperature with the lowest log loss.

    Labels are smoothed with one pseudo-count per class, which prevents overconfidence when a small
    sample happens to be classified perfectly.
    """
    num_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _train(
    params: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, STEPS + 1):
        batch_indices = rng.integers(len(labels), size=BATCH_ROWS)
        hidden, logits = _forward(params, inputs[batch_indices])
        grad_logits = (_sigmoid(logits) - labels[batch_indices]) / BATCH_ROWS
        grad_hidden = np.outer(grad_logits, params[2]) * (hidden > 0)
        gradients = [
            inputs[batch_indices].T @ grad_hidden + WEIGHT_DECAY * params[0],
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits + WEIGHT_DECAY * params[2],
            grad_logits.sum(keepdims=True),
        ]
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            params, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)


def _forward(
    params: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ params[0] + params[1], 0)
    return hidden, hidden @ params[2] + params[3]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
