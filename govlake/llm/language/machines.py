"""Linear support vector machines (SVMs) and the two-level classifier built from them."""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from govlake.llm.language.features import NUM_FEATURES, Vectors

UNDETERMINED = "und"
_EPOCHS = 8


def train_svm(
    examples: list[tuple[np.ndarray, np.ndarray]], labels: list[int], cost: float = 1.0
) -> np.ndarray:
    """Fit hinge-loss linear SVM weights to sparse unit vectors labelled +1 or -1.

    Uses dual coordinate descent (Hsieh et al., 2008). Class weights are balanced so that a common
    language does not dominate a rare one.
    """
    weights = np.zeros(NUM_FEATURES, np.float32)
    duals = [0.0] * len(labels)
    class_costs = {
        label: cost * len(labels) / (2 * labels.count(label)) for label in set(labels)
    }
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(labels)).tolist():
            (columns, values), label = examples[i], labels[i]
            current = weights.take(columns)
            residual = 1 - label * float(current @ values)
            dual = min(max(duals[i] + residual, 0.0), class_costs[label])
            if dual != duals[i]:
                weights[columns] = current + (dual - duals[i]) * label * values
                duals[i] = dual
    return weights


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A classifier over ``sides`` classes with one SVM per pair, in ``combinations`` order.

    A positive margin favours the first class of the pair.
    """

    sides: int
    machines: list[np.ndarray]

    def decide(self, vectors: Vectors) -> tuple[np.ndarray, np.ndarray]:
        """For each row, return the class with the largest minimum margin, and that margin."""
        min_margins = np.full((self.sides, len(vectors)), np.inf)
        for (first, second), weights in zip(
            combinations(range(self.sides), 2), self.machines
        ):
            margins = vectors.dot(weights)
            np.minimum(min_margins[first], margins, out=min_margins[first])
            np.minimum(min_margins[second], -margins, out=min_margins[second])
        return min_margins.argmax(axis=0), min_margins.max(axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """A hierarchical classifier that predicts the family, then the language within it.

    ``profiles`` holds each family's mean n-gram vector, centred so that random n-grams score 0 on
    average.
    """

    families: list[list[str]]
    profiles: list[np.ndarray]
    between: OneVsOneClassifier
    within: list[OneVsOneClassifier]

    def predict(self, vectors: Vectors) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's language and a score that nears 1 with large margins at both levels.

        Margins only rank the known languages, so the score is also scaled towards 0 for a text
        with low similarity to the predicted family's profile.
        """
        languages = np.full(len(vectors), UNDETERMINED, object)
        scores = np.zeros(len(vectors))
        rows = np.flatnonzero(np.diff(vectors.offsets))
        if self.families and len(rows):
            family_ids, family_margins = self.between.decide(vectors.take(rows))
            for family in np.unique(family_ids):
                mask = family_ids == family
                family_vectors = vectors.take(rows[mask])
                lang_ids, lang_margins = self.within[family].decide(family_vectors)
                similarity = np.tanh(
                    20 * family_vectors.dot(self.profiles[family]).clip(0)
                )
                languages[rows[mask]] = np.array(self.families[family], object)[
                    lang_ids
                ]
                scores[rows[mask]] = similarity * np.tanh(
                    2 * np.minimum(family_margins[mask], lang_margins).clip(0)
                )
        return languages, scores
