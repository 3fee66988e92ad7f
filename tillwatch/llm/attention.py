"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A bag is a contiguous block of rows in a feature matrix, and ``sizes`` holds each bag's row count. Only bags have labels.
"""

from dataclasses import dataclass

import numpy as np

from tillwatch.llm.arrays import sizes_to_offsets, concat_ranges, sigmoid

_HIDDEN, _ATTENTION = 32, 16
_BAGS_PER_STEP = 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.05


@dataclass(frozen=True)
class AttentionNetwork:
    """Encodes each instance, applies gated attention pooling per bag, and classifies the pooled embedding."""

    weights: dict[str, np.ndarray]
    centre: np.ndarray

    @classmethod
    def untrained(
        cls, feature_mean: np.ndarray, prior: float, seed: int = 0
    ) -> "AttentionNetwork":
        """Initialize a network that predicts ``prior`` for every bag, for byte features with mean ``feature_mean``."""
        rng = np.random.default_rng(seed)
        shapes = {
            "encode": (len(feature_mean), _HIDDEN),
            "propose": (_HIDDEN, _ATTENTION),
            "gate": (_HIDDEN, _ATTENTION),
            "attend": (_ATTENTION,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {
            "shift": np.zeros(_HIDDEN),
            "classify": np.zeros(_HIDDEN),
            "bias": np.log([prior / (1 - prior)]),
        }
        return cls(
            {
                name: values.astype(feature_mean.dtype)
                for name, values in weights.items()
            },
            feature_mean,
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int = 0,
    ) -> "AttentionNetwork":
        """Minimize bag-level cross-entropy with AdamW, decaying the learning rate linearly to zero. Requires both classes."""
        network = cls.untrained(
            features.mean(axis=0, dtype=np.float64).astype(np.float32),
            labels.mean(),
            seed,
        )
        rng = np.random.default_rng(seed)
        starts = sizes_to_offsets(sizes)[:-1]
        first_moment = dict.fromkeys(network.weights, 0.0)
        second_moment = dict.fromkeys(network.weights, 0.0)
        for step in range(1, steps + 1):
            bag_indices = rng.integers(len(sizes), size=_BAGS_PER_STEP)
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
            grads = network.gradients(
                features[concat_ranges(starts[bag_indices], sizes[bag_indices])],
                sizes[bag_indices],
                labels[bag_indices],
            )
            for name, grad in grads.items():
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
                second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
                update = (
                    first_moment[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment[name] / (1 - 0.999**step)) + 1e-8)
                )
                network.weights[name] -= learning_rate * (
                    update + _WEIGHT_DECAY * network.weights[name]
                )
        return network

    def predict(
        self, features: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's positive-class probability and each instance's attention weight within its bag."""
        *_, attention, _, probability = self._forward(features, sizes)
        return probability, attention

    def gradients(
        self, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy with respect to each weight."""
        weights = self.weights
        inputs, hidden, candidate, gate, attention, pooled, probability = self._forward(
            features, sizes
        )
        grad_logit = ((probability - labels) / len(labels)).astype(inputs.dtype)
        grad_instance_logit = attention * np.repeat(grad_logit, sizes)
        grad_scores = grad_instance_logit * (
            (hidden - np.repeat(pooled, sizes, axis=0)) @ weights["classify"]
        )
        grad_gated = np.outer(grad_scores, weights["attend"])
        grad_candidate = grad_gated * gate * (1 - candidate**2)
        grad_gate = grad_gated * candidate * gate * (1 - gate)
        grad_hidden = np.outer(grad_instance_logit, weights["classify"])
        grad_hidden += (
            grad_candidate @ weights["propose"].T + grad_gate @ weights["gate"].T
        )
        grad_hidden *= hidden > 0
        return {
            "encode": inputs.T @ grad_hidden,
            "shift": grad_hidden.sum(axis=0),
            "propose": hidden.T @ grad_candidate,
            "gate": hidden.T @ grad_gate,
            "attend": grad_scores @ (candidate * gate),
            "classify": grad_logit @ pooled,
            "bias": grad_logit.sum(keepdims=True),
        }

    def _forward(
        self, features: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        weights = self.weights
        starts = sizes_to_offsets(sizes)[:-1]
        inputs = (features - self.centre) / 255
        hidden = np.maximum(inputs @ weights["encode"] + weights["shift"], 0)
        candidate = np.tanh(hidden @ weights["propose"])
        gate = sigmoid(hidden @ weights["gate"])
        scores = (candidate * gate) @ weights["attend"]
        attention = np.exp(
            scores - np.repeat(np.maximum.reduceat(scores, starts), sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, starts), sizes)
        pooled = np.add.reduceat(attention[:, None] * hidden, starts)
        logit = (pooled @ weights["classify"] + weights["bias"]).astype(np.float64)
        return inputs, hidden, candidate, gate, attention, pooled, sigmoid(logit)
