"""Multi-pattern matching (Wu and Manber, 1994) over sequences of word IDs.

At each cursor position, the block of words that would end a pattern is hashed. The shift table gives
the distance the cursor can advance without missing a match. If the shift is zero, the block's hash
bucket lists the candidate patterns, which are verified word by word. The search is vectorized: the
text is split into lanes with one cursor each, and all cursors advance together.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from govlake.llm.common.arrays import segment_ids, concat_ranges, mix64

BLOCK_WORDS = 3
LANE_WORDS = 128
COMPARISON_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class Matcher:
    """Wu-Manber matcher for distinct, equal-length patterns, stored one per row.

    ``order`` holds the pattern indices sorted by ``keys``: first by the hash of the last block (the
    bucket), then by the hash of the first block.
    """

    patterns: np.ndarray
    shifts: np.ndarray
    keys: np.ndarray
    order: np.ndarray

    @classmethod
    def build(cls, patterns: np.ndarray) -> "Matcher":
        num_patterns, length = patterns.shape
        block_size = min(BLOCK_WORDS, length)
        shifts = np.full(
            1 << (32 * num_patterns).bit_length(),
            min(length - block_size + 1, 255),
            np.uint8,
        )
        word_ids = patterns.ravel()
        starts = np.arange(num_patterns) * length
        for shift in reversed(range(shifts[0])):
            shifts[
                _block_hash(
                    word_ids,
                    starts + length - block_size - shift,
                    block_size,
                    len(shifts),
                )
            ] = shift
        keys = _keys(word_ids, starts, length, len(shifts))
        order = np.argsort(keys)
        return cls(patterns, shifts, keys[order], order)

    def search(self, word_ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and pattern IDs of all matches, in batches of bounded size."""
        length = self.patterns.shape[1]
        starts = self.stops(word_ids)
        keys = _keys(word_ids, starts, length, len(self.shifts))
        key_offsets = np.searchsorted(self.keys, keys)
        candidate_counts = np.searchsorted(self.keys, keys, "right") - key_offsets
        split_points = (
            np.flatnonzero(
                np.diff(np.cumsum(candidate_counts) // COMPARISON_BATCH_SIZE)
            )
            + 1
        )
        for batch in np.split(np.arange(len(starts)), split_points):
            positions = starts[batch][segment_ids(candidate_counts[batch])]
            pattern_ids = self.order[
                concat_ranges(key_offsets[batch], candidate_counts[batch])
            ]
            for offset in range(length):
                is_match = (
                    word_ids[positions + offset] == self.patterns[pattern_ids, offset]
                )
                positions = positions[is_match]
                pattern_ids = pattern_ids[is_match]
            yield positions, pattern_ids

    def stops(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the candidate start positions that the shift table cannot rule out."""
        length = self.patterns.shape[1]
        block_size = min(BLOCK_WORDS, length)
        cursors = np.arange(0, len(word_ids) - length + 1, LANE_WORDS)
        lane_ends = np.minimum(cursors + LANE_WORDS, len(word_ids) - length + 1)
        candidates = [cursors[:0]]
        while len(cursors):
            suffix_hashes = _block_hash(
                word_ids, cursors + length - block_size, block_size, len(self.shifts)
            )
            shifts = self.shifts[suffix_hashes]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)


def _block_hash(
    word_ids: np.ndarray, starts: np.ndarray, block_size: int, num_buckets: int
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.int64)
    for offset in range(block_size):
        hashes = (hashes << 21) + word_ids[starts + offset]
    return mix64(hashes) & (num_buckets - 1)


def _keys(
    word_ids: np.ndarray, starts: np.ndarray, length: int, num_buckets: int
) -> np.ndarray:
    block_size = min(BLOCK_WORDS, length)
    bucket = _block_hash(
        word_ids, starts + length - block_size, block_size, num_buckets
    )
    return bucket << 24 | _block_hash(word_ids, starts, block_size, 1 << 24)
