"""Hashed text features: whole words, plus stems to match word forms not seen in training."""

from dataclasses import dataclass

import numpy as np

from govlake.llm.common.arrays import distinct, search_sorted
from govlake.llm.common.words import NOT_ALPHANUMERIC, Words

STEM_LENGTHS = (4, 5, 6)
_SIEVE_BITS = 18


def hash_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of term hashes with one row per word, and the row offsets of each text."""
    words = Words.split(texts, NOT_ALPHANUMERIC)
    stems = (words.stem_hashes(length) for length in STEM_LENGTHS)
    return np.column_stack([words.hashes(), *stems]), words.offsets


@dataclass(frozen=True)
class Vocabulary:
    """The sorted term hashes that a model has weights for.

    ``sieve`` is a bitmap prefilter that cheaply rejects most out-of-vocabulary hashes.
    """

    hashes: np.ndarray
    sieve: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> "Vocabulary":
        prefilter = np.zeros(1 << _SIEVE_BITS, bool)
        prefilter[hashes & len(prefilter) - 1] = True
        return cls(distinct(hashes), prefilter)

    def present(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct vocabulary indices, concatenated, and the count per text."""
        terms, offsets = hash_terms(texts)
        candidates = np.flatnonzero(self.sieve.take(terms & len(self.sieve) - 1))
        found, term_indices = search_sorted(self.hashes, terms.take(candidates))
        text_indices = (
            np.searchsorted(offsets, candidates[found] // terms.shape[1], "right") - 1
        )
        pairs = distinct(text_indices << 32 | term_indices)
        return pairs.astype(np.int32), np.bincount(pairs >> 32, minlength=len(texts))
