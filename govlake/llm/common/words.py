"""Vectorized word tokenization and hashing for batches of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from govlake.llm.common.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    mix64,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Intermediate arrays are many times larger than the input text and should fit in the CPU cache.
CHUNK_BYTES = 1 << 18
_SPACE = ord(" ")


def iter_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield whole texts from a non-null binary column in chunks of about ``chunk_bytes`` bytes."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text.as_py())
        size += len(chunk[-1]) + 1
        if size >= chunk_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


@dataclass(frozen=True)
class Words:
    """The ASCII-lowercased words of a batch of texts, stored as slices of one byte array.

    Text ``i`` has the words from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: list[bytes], separators: bytes) -> "Words":
        """Split UTF-8 texts on spaces and the given ASCII separators."""
        translation = bytes.maketrans(separators, b" " * len(separators)).lower()
        # The padding lets the last word be read eight bytes at a time.
        data = np.frombuffer(
            b" ".join([b"", *texts, b" " * 8]).translate(translation), np.uint8
        )
        in_word = data != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        return cls(data, starts, ends - starts, np.searchsorted(starts, text_starts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        buffers = [lengths_to_offsets(self.lengths), self.data[self.data != _SPACE]]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, *map(pa.py_buffer, buffers)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = mix64(self._read(self.starts, self.lengths)) + self.lengths
        long_words = np.flatnonzero(self.lengths > 8)
        extra_blocks = (self.lengths[long_words] - 1) // 8
        word_idx = long_words[segment_ids(extra_blocks)]
        offsets = 8 * concat_ranges(1, extra_blocks)
        blocks = self._read(
            self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        np.add.at(hashes, word_idx, mix64(mix64(blocks) + offsets))
        return hashes

    def stem_hashes(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of each word's first ``length`` bytes (at most eight)."""
        return mix64(self._read(self.starts, np.minimum(self.lengths, length))) - length

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes from each start offset as a 64-bit integer."""
        strided_view = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=1)
        return strided_view[starts] << (64 - 8 * np.minimum(lengths, 8))
