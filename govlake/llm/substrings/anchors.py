"""Anchor (minimizer) fingerprints for grouping identical windows of text.

A window's anchor is the minimum-hash substring among those starting at its first few positions
(winnowing; Schleimer, Wilkerson and Aiken, 2003). Identical windows have the same anchor, and
adjacent windows usually do too, so one anchor represents a whole run of windows. Hash collisions
only increase the amount of text to sort.
"""

from typing import NamedTuple

import numpy as np

from govlake.llm.common.arrays import run_start_mask, distinct, lengths_to_offsets

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_BITS = 18
_WINDOW_BATCH_SIZE = 1 << 15
_OCCURRENCES_PER_RUN = 8


class AnchorRuns(NamedTuple):
    """Runs of windows in a ``text`` that start in ``[start, stop)`` and share an ``anchor``.

    ``sightings`` is the number of distinct positions at which the anchor occurs in the run.
    """

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    sightings: np.ndarray


class AnchorSelector:
    """Selects the anchor of each ``length``-byte window from ``choices`` candidate substrings."""

    def __init__(self, length: int, choices: int):
        self._length, self._choices = length, choices
        size = _WINDOW_BATCH_SIZE + length
        self._powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        # Without this factor, a substring's first byte would not affect the high bits of its hash.
        self._inverses *= np.uint64(_HASH_BASE)

    def runs(self, texts: list[bytes]) -> AnchorRuns:
        """Return the anchor runs for all windows that do not cross a text boundary."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = lengths_to_offsets([len(text) for text in texts])
        stops = np.maximum(offsets[1:] - self._length + 1, offsets[:-1])
        batch_starts = range(0, len(data) - self._length + 1, _WINDOW_BATCH_SIZE)
        if not batch_starts:
            return AnchorRuns(*[np.zeros(0, np.int64)] * 5)
        starts, positions, anchors = map(
            np.concatenate, zip(*(self._picks(data, i) for i in batch_starts))
        )

        bounds = distinct(np.concatenate([starts, offsets, stops]))
        text_ids = np.searchsorted(offsets, bounds[:-1], "right") - 1
        in_text = bounds[:-1] < stops[text_ids]
        text_ids = text_ids[in_text]
        start = bounds[:-1][in_text]
        stop = bounds[1:][in_text]
        idx = np.searchsorted(starts, start, "right") - 1
        # Periodic text repeats the same anchor many times. Splitting it into runs with the same
        # number of periods makes nearly all of those runs identical.
        new_run = run_start_mask(text_ids) | run_start_mask(anchors[idx])
        new_pos = run_start_mask(positions[idx])
        occurrence = np.cumsum(new_pos)
        occurrence -= np.maximum.accumulate(occurrence * new_run)
        run_starts = np.flatnonzero(
            new_run | new_pos & (occurrence % _OCCURRENCES_PER_RUN == 1)
        )
        return AnchorRuns(
            text_ids[run_starts],
            start[run_starts] - offsets[text_ids[run_starts]],
            np.maximum.reduceat(stop, run_starts) - offsets[text_ids[run_starts]],
            anchors[idx[run_starts]],
            np.add.reduceat(new_pos | new_run, run_starts, dtype=np.int64),
        )

    def _picks(
        self, data: np.ndarray, offset: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window start, anchor position and hash at each anchor change in one batch."""
        data = data[offset : offset + _WINDOW_BATCH_SIZE + self._length - 1]
        width = self._length - self._choices + 1
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[width:] - prefix_sums[:-width]
        hashes *= self._inverses[: len(hashes)]
        hashes = hashes.view(np.int64)
        minima = hashes & (-1 << _POSITION_BITS)
        minima |= np.arange(len(hashes))
        covered = 1
        while covered < self._choices:
            step = min(covered, self._choices - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        starts = np.flatnonzero(run_start_mask(minima))
        positions = minima[starts] & ((1 << _POSITION_BITS) - 1)
        return offset + starts, offset + positions, hashes[positions]
