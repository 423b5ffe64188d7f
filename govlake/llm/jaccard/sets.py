"""Sets of hashed word shingles (tokens) and their Jaccard similarity."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from govlake.llm.common.arrays import (
    distinct,
    search_sorted,
    flatten_list_array,
    lengths_to_offsets,
    segment_ids,
    mix64,
)
from govlake.llm.common.words import WHITE_SPACE, Words, iter_chunks

MEMBERS_SCHEMA = "array<struct<node: binary, size: long, tokens: array<long>>>"
_COLUMN_BATCH_SIZE = 1 << 13


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    for chunk in iter_chunks(texts):
        words = Words.split(chunk, WHITE_SPACE)
        hashes = words.hashes()
        offsets = words.offsets.tolist()
        shingles = _hash_shingles(hashes, width)
        for start, end in zip(offsets, offsets[1:]):
            if end - start >= width:
                yield distinct(shingles[start : end - width + 1])
            else:
                yield _hash_shingles(hashes[start:end], end - start)


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = word_hashes
    for offset in range(1, width):
        hashes = mix64(hashes[:-1]) + word_hashes[offset:]
    return mix64(hashes)


@dataclass(frozen=True)
class Threshold:
    """Jaccard threshold: sets match if their intersection is at least ``percent`` of their union."""

    percent: int

    def least_overlap(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the minimum number of tokens a set of this size must share with a match."""
        return -(-self.percent * size // 100)

    def is_met(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (size + other_size - overlap)


@dataclass(frozen=True)
class Members:
    """A batch of token sets.

    ``tokens`` may omit tokens known to have no match; ``sizes`` still counts them.
    """

    nodes: pa.Array
    sizes: np.ndarray
    tokens: np.ndarray
    owners: np.ndarray

    @classmethod
    def read(cls, members: pa.StructArray) -> "Members":
        tokens, lengths = flatten_list_array(members.field("tokens"))
        sizes = members.field("size").to_numpy()
        return cls(members.field("node"), sizes, tokens, segment_ids(lengths))

    def write(self) -> pa.StructArray:
        offsets = pa.array(lengths_to_offsets(self.counts()), pa.int32())
        columns = [
            self.nodes,
            self.sizes,
            pa.ListArray.from_arrays(offsets, self.tokens),
        ]
        return pa.StructArray.from_arrays(columns, ["node", "size", "tokens"])

    def __len__(self) -> int:
        return len(self.sizes)

    def counts(self, token_mask: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the tokens in each set, optionally only those selected by ``token_mask``."""
        return np.bincount(self.owners[token_mask], minlength=len(self))

    def only(self, mask: np.ndarray) -> "Members":
        if mask.all():
            return self
        token_mask = mask[self.owners]
        owners = (np.cumsum(mask) - 1)[self.owners[token_mask]]
        return Members(
            self.nodes.filter(mask), self.sizes[mask], self.tokens[token_mask], owners
        )

    def links(
        self, group: "Members", union: np.ndarray, threshold: Threshold
    ) -> np.ndarray:
        """Return a boolean matrix of matches between these sets and the sets in ``group``.

        ``union`` is the sorted union of the group's tokens.
        """
        found, left_columns = search_sorted(union, self.tokens)
        left_rows = self.owners[found]
        right_columns = np.searchsorted(union, group.tokens)
        overlaps = np.zeros((len(self), len(group)), np.int64)
        for start in range(0, len(union), _COLUMN_BATCH_SIZE):
            width = min(_COLUMN_BATCH_SIZE, len(union) - start)
            left = _build_incidence_matrix(
                left_rows, left_columns - start, len(self), width
            )
            right = _build_incidence_matrix(
                group.owners, right_columns - start, len(group), width
            )
            overlaps += (left @ right.T).astype(np.int64)
        return threshold.is_met(overlaps, self.sizes[:, None], group.sizes)


def _build_incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, height: int, width: int
) -> np.ndarray:
    in_bounds = (columns >= 0) & (columns < width)
    matrix = np.zeros((height, width), np.float32)
    matrix[rows[in_bounds], columns[in_bounds]] = 1
    return matrix
