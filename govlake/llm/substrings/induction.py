"""Induce the order and longest common prefix (LCP) of all suffixes from a sorted sample.

A suffix is *S-type* if it is smaller than the next suffix in the text, and *L-type* otherwise. Its
key is twice its first symbol, plus one if it is S-type, which preserves lexicographic order.
Suffixes with the same key are ordered by their successors in the text. An ascending pass over the
S-type samples therefore visits every L-type suffix in order, and a descending pass then visits every
S-type suffix (Nong, Zhang and Chan, 2009). LCP values are induced the same way (Fischer, 2011).

Suffixes are held in a priority queue as tuples that include their preceding keys, so the text
itself is never read (Bingmann, Fischer and Osipov, 2013).
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np

from govlake.llm.substrings.tapes import (
    PriorityQueue,
    BlockReader,
    Store,
    Tape,
    first_column,
    stable_argsort,
)

# Tuple column indices. COMMON is the LCP with the previous suffix of the same key, RUN is the run
# length of the first symbol, and the columns from BEFORE onwards hold the preceding keys.
KEY, POSITION, COMMON, RUN, BEFORE = range(5)
# Maximum distance between samples. A tuple holds the keys back to just before the previous sample.
REACH = 3
TUPLE_WIDTH = BEFORE + REACH + 1
# Key of the sentinel symbol 0, which terminates a text and never matches. The adjacent key, 0, is
# unused and serves as tuple padding.
END = 1
FRONT_ROWS = 1 << 12
BATCH_ROWS = 1 << 13
SMALL_BATCH_ROWS = 48


def induce(store: Store, samples: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield the position and LCP of every suffix in sorted order, given the sorted sample tuples.

    End-of-text sentinels are excluded.
    """
    s_samples, l_samples = Tape(store), Tape(store)
    for rows in samples:
        is_l_type = _is_even(rows[:, KEY])
        s_samples.append(rows.compress(~is_l_type, 0))
        l_samples.append(rows.compress(is_l_type, 0))
    ascending = _induce_suffixes(store, s_samples, l_samples.drain(), END)
    l_suffixes = Tape(
        store, (rows.compress(_is_even(rows[:, KEY]), 0) for rows in ascending)
    )
    seeds = _reverse_with_lcp(l_suffixes, COMMON)
    refills = s_samples.drain(backwards=True)
    descending = _induce_suffixes(
        store, map(_invert_keys, seeds), map(_invert_keys, refills), ~END
    )
    yield from _reverse_with_lcp(
        Tape(store, (rows[:, POSITION : COMMON + 1] for rows in descending)), 1
    )


def _invert_keys(rows: np.ndarray) -> np.ndarray:
    """Invert all keys, swapping S- and L-types so the descending pass can run in ascending order."""
    key_mask = np.zeros(TUPLE_WIDTH, rows.dtype)
    key_mask[KEY] = key_mask[BEFORE:] = -1
    return rows ^ key_mask


def _induce_suffixes(
    store: Store,
    seeds: Iterable[np.ndarray],
    refills: Iterator[np.ndarray],
    end_key: int,
) -> Iterator[np.ndarray]:
    """Yield the seeds (odd keys) merged in sorted order with all induced suffixes (even keys).

    A tuple exhausts its preceding keys exactly at a sample. ``refills`` yields the samples with
    even keys in sorted order, so the next refill always matches the next exhausted tuple.
    """
    pad_key = end_key ^ 1
    queue = PriorityQueue(store, first_column, min(FRONT_ROWS, store.block_rows))
    for rows in seeds:
        queue.push(rows)
    samples = BlockReader(refills)
    lcp_state = _LcpState()
    batch_size = FRONT_ROWS
    while len(rows := queue.peek()[:batch_size]):
        keys = rows[:, KEY].copy()
        prev_keys = rows[:, BEFORE].copy()
        (sources,) = (_is_even(prev_keys) & (prev_keys != end_key)).nonzero()
        count = _count_ready_tuples(keys, prev_keys[sources])
        rows = queue.pop(count).copy()
        batch_size = min(max(4 * count, batch_size // 2, 256), BATCH_ROWS)
        if count < min(len(keys), SMALL_BATCH_ROWS) and _are_within_runs(rows):
            rows = _expand_runs(rows, samples, pad_key)
            keys, prev_keys = rows[:, KEY], rows[:, BEFORE]
            (sources,) = (
                _is_even(prev_keys) & (prev_keys != end_key) & (prev_keys != keys)
            ).nonzero()
        else:
            keys = keys[:count]
            sources = sources[: sources.searchsorted(count)]
            (exhausted,) = (rows[:, BEFORE + 1] == pad_key).nonzero()
            if len(exhausted):
                rows[exhausted, BEFORE:] = samples.read(len(exhausted))[:, BEFORE:]

        sources = sources[stable_argsort(prev_keys[sources])]
        lcp_state.settle(rows, keys)
        lcp = lcp_state.induce(rows[:, COMMON], sources, prev_keys[sources])
        if len(sources):
            queue.push_sorted(_induce_predecessors(rows.take(sources, 0), lcp, pad_key))
        yield rows


def _is_even(keys: np.ndarray) -> np.ndarray:
    return keys & 1 == 0


def _count_ready_tuples(keys: np.ndarray, induced_keys: np.ndarray) -> int:
    """Count the leading tuples that can be popped together, as no induced tuple precedes them."""
    return (
        keys.searchsorted(induced_keys.min(), "right")
        if len(induced_keys)
        else len(keys)
    )


def _are_within_runs(rows: np.ndarray) -> bool:
    """Check whether sorted tuples start with the same symbol run, and the first run extends left."""
    first, last = rows[0].tolist(), rows[-1].tolist()
    return (
        first[KEY] == first[BEFORE] == last[KEY]
        and first[RUN] == last[RUN]
        and _is_even(last[KEY])
    )


def _expand_runs(rows: np.ndarray, samples: BlockReader, pad_key: int) -> np.ndarray:
    """Return a key's last queued tuples, followed by all tuples they induce with the same key.

    The induced tuples are ordered by run length, so they can bypass the queue, where a long run
    would cost one full iteration per symbol.
    """
    level, expanded = rows.tolist(), []
    while level:
        next_level, min_lcp = [], level[0][RUN] - 1
        for row in level:
            if row[BEFORE + 1] == pad_key:
                row[BEFORE:] = samples.read(1)[0, BEFORE:].tolist()
            min_lcp = min(min_lcp, row[COMMON]) if next_level else min_lcp
            if row[BEFORE] == row[KEY]:
                predecessor = [row[KEY], row[POSITION] - 1, min_lcp + 1, row[RUN] + 1]
                next_level.append([*predecessor, *row[BEFORE + 1 :], pad_key])
                min_lcp = math.inf
        expanded += level
        level = next_level
    return np.array(expanded, rows.dtype)


def _induce_predecessors(rows: np.ndarray, lcp: np.ndarray, pad_key: int) -> np.ndarray:
    predecessors = np.empty_like(rows)
    predecessors.ravel()[:-1] = rows.ravel()[1:]
    predecessors[:, KEY] = rows[:, BEFORE]
    predecessors[:, POSITION] = rows[:, POSITION] - 1
    predecessors[:, COMMON] = lcp
    predecessors[:, RUN] = rows[:, RUN] * (rows[:, BEFORE] == rows[:, KEY]) + 1
    predecessors[:, -1] = pad_key
    return predecessors


class _LcpState:
    """State carried between the batches of a pass to induce LCP values.

    The LCP of two consecutive suffixes with the same key is one more than the minimum LCP over the
    range between the two suffixes that induced them. That running minimum is tracked per key, but
    only while it is positive; it drops to zero whenever the pass reaches a new first symbol.
    """

    def __init__(self) -> None:
        self._last_key = self._last_run = 0
        self._keys = self._minima = np.zeros(0, np.int8)

    def settle(self, rows: np.ndarray, keys: np.ndarray) -> None:
        """Correct LCPs in place at key boundaries, where only a run of one symbol can be shared."""
        lcp, run_lengths = rows[:, COMMON], rows[:, RUN]
        if keys[0] != self._last_key:
            lcp[0] = (
                min(run_lengths[0], self._last_run)
                if keys[0] ^ self._last_key == 1
                else 0
            )
        if keys[0] != keys[-1]:
            key_diff = keys[1:] ^ keys[:-1]
            lcp[1:] *= key_diff == 0
            (type_changes,) = (key_diff == 1).nonzero()
            lcp[1:][type_changes] = np.minimum(
                run_lengths[type_changes], run_lengths[1:][type_changes]
            )
        self._last_key, self._last_run = keys[-1], run_lengths[-1]

    def induce(
        self, lcp: np.ndarray, sources: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Return the LCPs of the suffixes induced by a batch's ``sources``, sorted by ``keys``."""
        # Prepend the tracked keys as virtual sources, each followed by its running minimum.
        num_tracked = len(self._keys)
        values = np.concatenate([self._minima, lcp, lcp[:1]])
        values[-1] = 1 << 8 * values.itemsize - 2
        range_starts = sources + (num_tracked + 1)
        if num_tracked:
            keys = np.concatenate([self._keys, keys])
            order = keys.argsort(kind="stable")
            keys = keys[order]
            range_starts = np.concatenate([np.arange(num_tracked), range_starts])[order]
        if not len(keys):
            return keys
        is_last = np.ones(len(keys), bool)
        np.not_equal(keys[1:], keys[:-1], out=is_last[:-1])
        induced_lcp = np.ones(len(keys), lcp.dtype)
        induced_lcp[1:] += (
            np.minimum.reduceat(values, range_starts)[:-1] * ~is_last[:-1]
        )

        zeros = (values == 0).nonzero()[0]
        active = (
            is_last & (range_starts > (zeros[-1] if len(zeros) else -1))
        ).nonzero()[0]
        active = active[range_starts[active].argsort()]
        range_minima = np.minimum.reduceat(values, range_starts[active])
        self._keys, self._minima = (
            keys[active],
            np.minimum.accumulate(range_minima[::-1])[::-1],
        )
        return induced_lcp[range_starts > num_tracked] if num_tracked else induced_lcp


def _reverse_with_lcp(tape: Tape, lcp_column: int) -> Iterator[np.ndarray]:
    """Drain the rows in reverse order, shifting each LCP to refer to the new previous row."""
    carry = 0
    for rows in tape.drain(backwards=True):
        rows, lcp = rows.copy(), rows[:, lcp_column]
        rows[0, lcp_column], rows[1:, lcp_column], carry = carry, lcp[:-1], lcp[-1]
        yield rows
