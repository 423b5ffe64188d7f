"""Sparse feature vectors of hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from govlake.llm.common.arrays import run_start_mask, lengths_to_offsets, concat_ranges
from govlake.llm.common.words import iter_chunks

FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS
MAX_NGRAM_LENGTH = 4
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Vectors:
    """A sparse matrix in CSR format whose rows are L2-normalized or empty.

    Row ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``.
    """

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        split_points = self.offsets[1:-1]
        return zip(
            np.split(self.columns, split_points), np.split(self.values, split_points)
        )

    def take(self, indices: np.ndarray) -> "Vectors":
        """Select the rows at ``indices``, which must be strictly increasing."""
        if len(indices) == len(self):
            return self
        lengths = np.diff(self.offsets)[indices]
        entries = concat_ranges(self.offsets[indices], lengths)
        return Vectors(
            lengths_to_offsets(lengths), self.columns[entries], self.values[entries]
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector. Rows must not be empty."""
        return np.add.reduceat(
            weights.take(self.columns) * self.values, self.offsets[:-1]
        )


def vectorize(texts: pa.Array) -> Iterator[Vectors]:
    """Yield the square roots of each text's relative n-gram frequencies, in batches.

    Text is lowercased and each run of non-letters is collapsed to a single space. A text with no
    letters yields an empty row.
    """
    # Limit the batch size so that a text index and a feature index fit in one 32-bit key.
    for chunk in iter_chunks(texts, 1 << 32 - FEATURE_BITS):
        padded = [f" {text.decode(errors='replace').lower()} " for text in chunk]
        chars = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        row_prefixes = np.arange(len(chunk), dtype=np.uint32) << FEATURE_BITS
        prefixes = np.repeat(row_prefixes, [len(text) for text in padded])
        is_letter = np.strings.isalpha(chars.view("<U1"))
        mask = is_letter | np.roll(is_letter, 1) | run_start_mask(prefixes)
        chars = np.where(is_letter, chars, _SPACE)[mask]
        prefixes = prefixes[mask]
        is_letter = is_letter[mask]

        hashes = chars * _HASH_MULTIPLIER
        keys = [(prefixes | hashes >> 32 - FEATURE_BITS)[is_letter]]
        for step in range(1, MAX_NGRAM_LENGTH):
            hashes = ((hashes ^ hashes >> 15)[:-1] + chars[step:]) * _HASH_MULTIPLIER
            ngram_keys = prefixes[step:] | hashes >> 32 - FEATURE_BITS
            keys.append(ngram_keys[prefixes[step:] == prefixes[:-step]])
        keys = np.sort(np.concatenate(keys))
        run_starts = np.flatnonzero(run_start_mask(keys))
        bounds = np.append(np.searchsorted(keys, row_prefixes), len(keys))
        offsets = np.searchsorted(run_starts, bounds)
        freqs = np.diff(run_starts, append=len(keys)) / np.repeat(
            np.diff(bounds), np.diff(offsets)
        )
        yield Vectors(
            offsets,
            keys[run_starts].astype(np.uint16),
            np.sqrt(freqs, dtype=np.float32),
        )
