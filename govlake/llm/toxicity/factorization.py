"""A second-order factorization machine over binary term features (Rendle, 2010).

Each term has a linear weight and a small vector of latent factors, and each pair of terms in a text
contributes the dot product of their vectors. This lets the model learn that an insult and a group
name are harmless separately but toxic together, even for a pair not seen in training. The sum of all
pairwise interactions is computed in time linear in the number of terms.
"""

from dataclasses import dataclass

import numpy as np

from govlake.llm.common.arrays import lengths_to_offsets, segment_ids, concat_ranges


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. ``sparsity`` and ``shrinkage`` are the L1 and L2 penalties on the summed loss."""

    factors: int = 8
    steps: int = 600
    batch_rows: int = 1024
    rate: float = 0.1
    sparsity: float = 0.3
    shrinkage: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1, given flattened ``terms`` and per-row ``counts``."""
        return self._forward(terms, segment_ids(counts), len(counts))[0]

    def gradients(
        self, terms: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to bias, weights and factors."""
        row_ids = segment_ids(counts)
        probabilities, sums = self._forward(terms, row_ids, len(counts))
        errors = (probabilities - labels) / len(counts)
        weight_grad = np.bincount(terms, errors[row_ids], len(self.weights))
        sum_grads = [
            np.bincount(terms, (errors * total)[row_ids], len(self.weights))
            for total in sums
        ]
        return [
            errors.sum(keepdims=True),
            weight_grad,
            np.array(sum_grads) - self.factors * weight_grad,
        ]

    def _forward(
        self, terms: np.ndarray, row_ids: np.ndarray, num_rows: int
    ) -> tuple[np.ndarray, ...]:
        sums = np.array(
            [np.bincount(row_ids, factor[terms], num_rows) for factor in self.factors]
        )
        term_scores = self.weights - (self.factors**2).sum(axis=0) / 2
        logits = (
            self.bias
            + np.bincount(row_ids, term_scores[terms], num_rows)
            + (sums**2).sum(axis=0) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, sums


def fit_factorization_machine(
    terms: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    vocab_size: int,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Fit a model over ``vocab_size`` terms using mini-batch Adam with linear learning rate decay.

    With an empty vocabulary, the model always predicts the smoothed prior of label 1. With no
    training examples, that prior is 0.1.
    """
    rng = np.random.default_rng(config.seed)
    prior = (labels.sum() + 0.1) / (len(labels) + 1)
    parameters = [
        np.log([prior / (1 - prior)]),
        np.zeros(vocab_size),
        rng.normal(0, 0.05, (config.factors, vocab_size)),
    ]
    model = FactorizationMachine(*parameters)
    offsets = lengths_to_offsets(counts)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, config.steps + 1 if vocab_size else 0):
        batch_idx = rng.choice(
            len(labels), min(config.batch_rows, len(labels)), replace=False
        )
        term_idx = concat_ranges(offsets[batch_idx], counts[batch_idx])
        grads = model.gradients(terms[term_idx], counts[batch_idx], labels[batch_idx])
        grads[1] = grads[1] + config.sparsity * np.tanh(20 * model.weights) / len(
            labels
        )
        grads[2] = grads[2] + config.shrinkage * model.factors / len(labels)
        learning_rate = config.rate * (1 - (step - 1) / config.steps)
        learning_rate *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for param, grad, (first_moment, second_moment) in zip(
            parameters, grads, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= (
                learning_rate
                * first_moment
                / (np.sqrt(second_moment) + 0.1 / len(labels))
            )
    return model
