"""A second-order factorization machine over sets of features (Rendle, 2010), with logistic loss.

The logit of a set is the sum of a bias, one weight per feature, and the dot product of the factor vectors of each
feature pair. Pairs are never enumerated: the interaction term is half of (square of the sum - sum of the squares).
"""

from dataclasses import dataclass

import numpy as np

from cartwarden.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the local optimizer: minibatch AdaGrad with L1 regularization on weights and L2 on factors.

    The penalties are divided by the number of examples, so regularization weakens as the training set grows.
    """

    steps: int = 300
    batch_size: int = 256
    learning_rate: float = 0.5
    factor_learning_rate: float = 0.1
    weight_penalty: float = 0.3
    factor_penalty: float = 1.0


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters. ``table`` has one row per feature (weight, then factors) and a final row for the bias."""

    table: np.ndarray

    @classmethod
    def untrained(
        cls, num_features: int, rank: int, bias: float
    ) -> "FactorizationMachine":
        """Initialize a model with ``bias`` and small random factors, since all-zero factors have zero gradient."""
        table = np.zeros((num_features + 1, rank + 1))
        table[:-1, 1:] = np.random.default_rng(0).normal(0, 0.01, (num_features, rank))
        table[-1, 0] = bias
        return cls(table)

    def _forward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        params = self.table[features]
        sums = segment_sums(params, offsets)
        interactions = np.square(sums[:, 1:]).sum(axis=1) - segment_sums(
            np.square(params[:, 1:]).sum(axis=1), offsets
        )
        logits = self.table[-1, 0] + sums[:, 0] + interactions / 2
        return (1 + np.tanh(logits / 2)) / 2, sums

    def probabilities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each set of distinct features."""
        return self._forward(features, offsets)[0]

    def gradient(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean logistic loss, with the same shape as ``table``."""
        probabilities, sums = self._forward(features, offsets)
        errors = (probabilities - labels) / len(labels)
        example_ids = offsets_to_segment_ids(offsets)
        feature_grads = sums[example_ids] - self.table[features]
        feature_grads[:, 0] = 1
        feature_grads *= errors[example_ids, None]
        gradient = np.column_stack(
            [np.bincount(features, grad, len(self.table)) for grad in feature_grads.T]
        ).astype(float)
        gradient[-1, 0] = errors.sum()
        return gradient

    def fitted(
        self,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        config: TrainingConfig,
        seed: int,
    ) -> "FactorizationMachine":
        """Return a copy of this model trained for ``config.steps`` steps on the given examples."""
        rng = np.random.default_rng(seed)
        model = FactorizationMachine(self.table.copy())
        table, lengths = model.table, np.diff(offsets)
        learning_rates = np.append(
            config.learning_rate,
            np.full(table.shape[1] - 1, config.factor_learning_rate),
        )
        sum_squared_grads = np.full_like(table, config.batch_size**-2.0)
        for _ in range(config.steps):
            batch = rng.integers(len(labels), size=config.batch_size)
            batch_features = features[concat_ranges(offsets[batch], lengths[batch])]
            gradient = model.gradient(
                batch_features, lengths_to_offsets(lengths[batch]), labels[batch]
            )
            gradient[:, 1:] += table[:, 1:] * (config.factor_penalty / len(labels))
            sum_squared_grads += np.square(gradient)
            step_sizes = learning_rates / np.sqrt(sum_squared_grads)
            table -= step_sizes * gradient
            shrinkage = step_sizes[:-1, 0] * (config.weight_penalty / len(labels))
            table[:-1, 0] -= np.clip(table[:-1, 0], -shrinkage, shrinkage)
        return model
