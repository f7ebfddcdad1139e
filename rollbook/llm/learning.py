"""Training utilities for small models on a bounded in-memory sample."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np

TEMPERATURES = np.geomspace(0.25, 8, 61)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimise_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
    project: Callable[[], object] = lambda: None,
) -> None:
    """Run Adam in place with linear learning rate decay. ``project`` enforces constraints."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
        project()


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit MAP coefficients by Newton's method, with a unit Gaussian prior centred on ``prior``."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.sum(np.logaddexp(0, logits) - labels * logits)
        return log_loss + np.sum((weights - prior) ** 2) / 2

    weights = prior
    for _ in range(30):
        probs = sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, features.T @ (probs - labels) + weights - prior)
        weights = min(
            (weights - step / 4**backtracks for backtracks in range(5)), key=loss
        )
    return weights


@dataclass(frozen=True)
class Network:
    """A two-layer network with ReLU hidden units and one temperature-scaled output logit."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each row."""
        return sigmoid(self._layers(features)[2] / self.temperature)

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.weights + self.bias

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        units: int = 32,
        steps: int = 3000,
    ) -> "Network":
        """Train on 80% of the rows and calibrate the temperature on the rest.

        If either class is missing, the model predicts the smoothed positive rate for every row.
        """
        rng = np.random.default_rng(0)
        num_features = features.shape[1]
        hidden_weights = rng.normal(0, 0.3 / num_features**0.5, (num_features, units))
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        parameters = [hidden_weights, np.zeros(units), np.zeros(units), np.log([odds])]
        if len(set(labels)) < 2:
            return cls(np.zeros(num_features), np.ones(num_features), *parameters)

        # Standardise with positive-class statistics so that anomalies in the negatives stand out.
        positives = features[labels == 1]
        network = cls(positives.mean(axis=0), positives.std(axis=0) + 0.01, *parameters)
        sorted_idx = np.argsort(labels, kind="stable")
        calibration_idx = sorted_idx[4::5]
        train_idx = np.delete(sorted_idx, np.s_[4::5])
        weight_decay = min(1 / len(train_idx), 0.01)

        def compute_gradients() -> list[np.ndarray]:
            batch = rng.choice(train_idx, 256)
            inputs, hidden, logits = network._layers(features[batch])
            errors = (sigmoid(logits) - labels[batch]) / len(batch)
            hidden_grad = np.outer(errors, network.weights) * (hidden > 0)
            return [
                inputs.T @ hidden_grad + weight_decay * network.hidden_weights,
                hidden_grad.sum(axis=0),
                errors @ hidden + weight_decay * network.weights,
                errors.sum(keepdims=True),
            ]

        minimise_with_adam(parameters, compute_gradients, steps, rate=0.01)
        logits = network._layers(features[calibration_idx])[2]
        return replace(
            network, temperature=fit_temperature(logits, labels[calibration_idx])
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, regularised towards 1 for small samples."""
    scaled = logits / TEMPERATURES[:, None]
    losses = (
        np.sum(np.logaddexp(0, scaled) - labels * scaled, axis=1)
        + np.log(TEMPERATURES) ** 2
    )
    return float(TEMPERATURES[losses.argmin()])
