"""Build the suffix and longest common prefix (LCP) arrays of a set of texts in bounded memory.

Suffixes are sampled at LMS positions (an S-type suffix preceded by an L-type one), and at least
every ``REACH`` symbols in between. The substrings between samples are sorted and ranked, and the
ranks form a reduced text at most half as long. Sorting it recursively orders the samples, from which
the remaining suffixes are induced. Every step is a sequential tape scan or uses a priority queue.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np

from govlake.llm.common.arrays import run_start_mask
from govlake.llm.substrings.induction import (
    BEFORE,
    COMMON,
    END,
    KEY,
    POSITION,
    REACH,
    RUN,
    TUPLE_WIDTH,
    induce,
)
from govlake.llm.substrings.tapes import (
    BlockReader,
    Store,
    Tape,
    lookup_rows,
    first_column,
    sort,
)

# Column indices of a sample's lookahead row: its position, the run length at the last of its leading
# symbols, and the leading symbols themselves.
_AT, _LAST_RUN, _SYMBOLS = range(3)
_SUBSTRING_LENGTH = REACH + 1


def build_suffix_array(
    store: Store, texts: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield blocks of ``(position, LCP with the previous row)`` rows in suffix order.

    ``texts`` yields blocks of positive symbols, with each text terminated by a 0 sentinel. Sentinels
    sort first and never match. The integer dtype must hold four times the total length. Each text
    must fit in memory; the number of texts is limited only by disk space.
    """
    tuples = Tape(store)
    lookaheads = Tape(store)
    substrings = Tape(store)
    length = max_symbol = 0
    for symbols in _align_to_text_boundaries(texts):
        sampled = _extract_samples(symbols, length, len(tuples))
        for tape, rows in zip((tuples, lookaheads, substrings), sampled):
            tape.append(rows)
        length = length + len(symbols)
        max_symbol = max(max_symbol, int(symbols.max()))
    if max_symbol == 0:
        yield from (rows[:, POSITION : COMMON + 1] for rows in tuples.drain())
        return
    reduced = Tape(
        store,
        build_suffix_array(
            store, _rank_substrings(store, substrings, 2 * max_symbol + 1)
        ),
    )
    samples = Tape(store, _sort_samples(store, reduced, tuples, lookaheads))
    for rows in samples:
        if rows[0, KEY] != END:
            break
        yield rows[rows[:, KEY] == END, POSITION : COMMON + 1]
    yield from induce(store, samples.drain())


def _align_to_text_boundaries(blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Rechunk the symbols so that every block ends at a text boundary."""
    pending: list[np.ndarray] = []
    for block in blocks:
        ends = np.flatnonzero(block == 0)
        if len(ends):
            yield np.concatenate([*pending, block[: ends[-1] + 1]])
            pending, block = [], block[ends[-1] + 1 :]
        pending.append(block)


def _extract_samples(
    symbols: np.ndarray, offset: int, first_sample_id: int
) -> tuple[np.ndarray, ...]:
    """Return the sample tuples, lookaheads and indexed substrings for a block of complete texts."""
    dtype = symbols.dtype
    positions = np.arange(len(symbols), dtype=symbols.dtype)
    run_starts = np.flatnonzero(run_start_mask(symbols)).astype(dtype)
    run_lengths = np.diff(run_starts, append=positions[-1] + 1)
    run_symbols = symbols[run_starts]
    run_is_s_type = (run_symbols == 0) | (run_symbols < np.roll(run_symbols, -1))
    is_s_type = np.repeat(run_is_s_type, run_lengths)
    runs = (np.repeat(run_starts + run_lengths, run_lengths) - positions) * (
        symbols != 0
    )
    keys = 2 * symbols + is_s_type

    is_lms = is_s_type & ((symbols == 0) | ~np.roll(is_s_type, 1))
    lms_distance = positions + 1 - np.maximum.accumulate(is_lms * (positions + 1))
    idx = np.flatnonzero(lms_distance % REACH == 0)
    gap_before = np.diff(idx, prepend=-1)
    gap_after = np.roll(gap_before, -1) * (symbols[idx] != 0)

    tuples = np.zeros((len(idx), TUPLE_WIDTH), dtype)
    lookaheads = np.empty((len(idx), _SYMBOLS + _SUBSTRING_LENGTH), dtype)
    substrings = np.empty((len(idx), 1 + _SUBSTRING_LENGTH), dtype)
    tuples[:, KEY], tuples[:, POSITION], tuples[:, RUN] = (
        keys[idx],
        offset + idx,
        runs[idx],
    )
    lookaheads[:, _AT], lookaheads[:, _LAST_RUN] = offset + idx, runs.take(
        idx + REACH, mode="clip"
    )
    substrings[:, 0] = first_sample_id + np.arange(len(idx))
    for step in range(_SUBSTRING_LENGTH):
        next_keys = keys.take(idx + step, mode="clip")
        tuples[:, BEFORE + step] = keys.take(idx - step - 1, mode="wrap") * (
            step <= gap_before
        )
        lookaheads[:, _SYMBOLS + step] = next_keys >> 1
        substrings[:, 1 + step] = next_keys * (step <= gap_after)
    return tuples, lookaheads, substrings


def _rank_substrings(
    store: Store, substrings: Tape, max_key: int
) -> Iterator[np.ndarray]:
    """Return the dense rank of each substring, in text order. Sentinels get rank 0."""
    bits, ordered = max_key.bit_length(), substrings.drain()
    columns = range(1, 1 + _SUBSTRING_LENGTH)
    per_pass = max(62 // bits, 1)
    for start in reversed(range(0, _SUBSTRING_LENGTH, per_pass)):
        ordered = sort(
            store,
            ordered,
            partial(_pack_columns, columns[start : start + per_pass], bits),
        )

    def assign_ranks() -> Iterator[np.ndarray]:
        last_rank, previous = -1, 0
        for rows in ordered:
            is_new = np.logical_or.reduce(
                [run_start_mask(rows[:, column]) for column in columns]
            )
            is_new[0] = (rows[0, 1:] != previous).any()
            ranks = last_rank + np.cumsum(is_new, dtype=rows.dtype)
            last_rank, previous = ranks[-1], rows[-1, 1:]
            yield np.column_stack([rows[:, 0], ranks])

    return (rows[:, 1] for rows in sort(store, assign_ranks(), first_column))


def _pack_columns(columns: range, bits: int, rows: np.ndarray) -> np.ndarray:
    packed = np.zeros(len(rows), np.int64)
    for column in columns:
        packed = packed << bits | rows[:, column]
    return packed


def _sort_samples(
    store: Store, reduced: Tape, tuples: Tape, lookaheads: Tape
) -> Iterator[np.ndarray]:
    """Yield the sample tuples with their LCPs, ordered by the reduced text's suffix array.

    The common prefix of two adjacent samples covers their equal-rank substrings, plus part of the
    first pair that differs. That part is measured by comparing the lookahead rows of the pair.
    """

    def build_requests(for_lookaheads: bool) -> Iterator[np.ndarray]:
        rank = last_id = 0
        for rows in reduced.drain() if for_lookaheads else reduced:
            sample_ids, reduced_lcp = rows.T
            lookup_ids = sample_ids
            if for_lookaheads:
                prev_ids = np.roll(sample_ids, 1)
                prev_ids[0], last_id = last_id, sample_ids[-1]
                lookup_ids = np.column_stack(
                    [sample_ids + reduced_lcp, prev_ids + reduced_lcp]
                ).ravel()
            yield np.column_stack(
                [lookup_ids, np.arange(rank, rank + len(lookup_ids), dtype=rows.dtype)]
            )
            rank += len(lookup_ids)

    def fetch_rows(table: Tape, for_lookaheads: bool) -> Iterator[np.ndarray]:
        matches = lookup_rows(store, build_requests(for_lookaheads), table.drain())
        ranked = (np.column_stack([requests[:, 1], rows]) for requests, rows in matches)
        return (rows[:, 1:] for rows in sort(store, ranked, first_column))

    lookahead_reader = BlockReader(fetch_rows(lookaheads, for_lookaheads=True))
    for rows in fetch_rows(tuples, for_lookaheads=False):
        pairs = lookahead_reader.read(2 * len(rows))
        current, previous = pairs[::2], pairs[1::2]
        lcp = current[:, _AT] - rows[:, POSITION]
        is_match = np.ones(len(rows), bool)
        for column in range(_SYMBOLS, _SYMBOLS + _SUBSTRING_LENGTH):
            is_match &= (current[:, column] == previous[:, column]) & (
                current[:, column] != 0
            )
            lcp += is_match
        # Substrings with identical symbols differ in whether their last run is S-type or L-type.
        rows[:, COMMON] = lcp + is_match * (
            np.minimum(current[:, _LAST_RUN], previous[:, _LAST_RUN]) - 1
        )
        yield rows
