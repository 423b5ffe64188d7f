"""A Bloom filter cascade for exact membership tests over a known universe of keys.

The first level stores the members. The second stores the first level's false positives from the
universe, the third stores the members that are false positives of the second, and so on until a
level has no false positives (Larisch et al., "CRLite", 2017). Spark builds each level; only its
bits are collected to the driver. Keys are 128-bit hashes in the long columns ``high`` and ``low``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.llm.common.arrays import mix64
from govlake.storage.scratch import materialize

MAX_BYTES = 256 << 20
_LATER_LEVEL_PROBES = 3


@dataclass(frozen=True)
class BloomFilter:
    """A single cascade level, with hash functions seeded by its depth."""

    depth: int
    probes: int
    words: np.ndarray

    def places(
        self, high: np.ndarray, low: np.ndarray, probe: int
    ) -> tuple[np.ndarray, ...]:
        """Return each key's word index and bit mask for one hash function."""
        hashed = mix64(mix64(mix64(high) + (self.depth << 8 | probe)) ^ low)
        return (hashed >> 6) % len(self.words), np.int64(1) << (hashed & 63)

    def passing(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the indices of the keys whose bits are all set."""
        candidates = np.arange(len(high))
        for probe in range(self.probes):
            word_indices, bit_masks = self.places(
                high[candidates], low[candidates], probe
            )
            candidates = candidates[self.words[word_indices] & bit_masks != 0]
        return candidates


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    def contains(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return a membership mask. A key is a member if it passes an odd number of levels."""
        is_member = np.zeros(len(high), bool)
        candidates = np.arange(len(high))
        for level in self.levels:
            candidates = candidates[level.passing(high[candidates], low[candidates])]
            is_member[candidates] ^= True
        return is_member


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES
) -> BloomCascade:
    """Build a cascade that encodes which keys of ``universe`` are in ``members``.

    The first level is sized to yield about as many false positives as there are members, so the
    cascade takes a few bytes per member and grows only logarithmically with the universe. Raises
    ``ValueError`` before collecting a level that would take the total size over ``max_bytes``.
    """
    included = materialize(members.distinct())
    excluded = universe
    levels: list[BloomFilter] = []
    while n_keys := included.count():
        probes = (
            _LATER_LEVEL_PROBES
            if levels
            else math.ceil(math.log2(2 + excluded.count() / n_keys))
        )
        n_words = math.ceil(n_keys * probes / math.log(2) / 64)
        if 8 * n_words + sum(level.words.nbytes for level in levels) > max_bytes:
            raise ValueError(
                f"The filter cascade needs more than max_bytes={max_bytes}."
            )
        level = _populate_filter(
            BloomFilter(len(levels), probes, np.zeros(n_words, np.int64)), included
        )
        matches = _filter_keys(level, excluded)
        included, excluded = (
            materialize(matches if levels else matches.subtract(included)),
            included,
        )
        levels.append(level)
    return BloomCascade(tuple(levels))


def _populate_filter(level: BloomFilter, keys: DataFrame) -> BloomFilter:
    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probe in range(level.probes):
                yield pa.record_batch(
                    list(level.places(*_key_halves_to_numpy(batch), probe)),
                    ["word", "bits"],
                )

    bit_masks = keys.mapInArrow(compute_bit_masks, "word long, bits long")
    nonzero_words = (
        bit_masks.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    words = level.words.copy()
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomFilter(level.depth, level.probes, words)


def _filter_keys(level: BloomFilter, keys: DataFrame) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(level.passing(*_key_halves_to_numpy(batch))) for batch in batches
        )

    return keys.mapInArrow(filter_batches, "high long, low long")


def _key_halves_to_numpy(keys: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return keys["high"].to_numpy(), keys["low"].to_numpy()
