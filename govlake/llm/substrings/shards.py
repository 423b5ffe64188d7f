"""Find repeated windows in the text segments of a single partition."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from govlake.llm.common.arrays import lengths_to_offsets
from govlake.llm.substrings.suffix_array import build_suffix_array
from govlake.llm.substrings.tapes import Store, Tape, first_column, sort

# Upper bound on the bytes that sorting holds in its store per byte of input text.
_STORAGE_PER_INPUT_BYTE = 40


class Segment(NamedTuple):
    """A slice of text ``key`` at offset ``start``. Segments in one ``home`` bucket may share windows."""

    home: int
    key: object
    start: int
    text: bytes


def find_repeated_windows(
    batches: Iterable[pa.RecordBatch], length: int, spill_url: str, memory_bytes: int
) -> Iterator[list[tuple[object, int, int]]]:
    """Yield lists of ``(key, start, stop)`` for the repeated windows in segments sorted by ``home``.

    Buckets are combined into shards that fit in memory. An oversized bucket is sorted on disk.
    """
    segments = (Segment(**row) for batch in batches for row in batch.to_pylist())
    assignments = _assign_shards(segments, memory_bytes // _STORAGE_PER_INPUT_BYTE)
    for _, shard in groupby(assignments, key=lambda entry: entry[0]):
        with Store(spill_url, memory_bytes) as store:
            yield from _find_repeats_in_shard(
                store, (segment for _, segment in shard), length
            )


def _assign_shards(
    segments: Iterable[Segment], shard_bytes: int
) -> Iterator[tuple[int, Segment]]:
    shard_id = size = 0
    for _, bucket in groupby(segments, key=lambda segment: segment.home):
        if size >= shard_bytes:
            shard_id, size = shard_id + 1, 0
        for segment in bucket:
            size += len(segment.text)
            yield shard_id, segment


def _find_repeats_in_shard(
    store: Store, segments: Iterable[Segment], length: int
) -> Iterator[list[tuple[object, int, int]]]:
    origins, sizes, symbols = [], [], Tape(store)
    for segment in segments:
        origins.append((segment.key, segment.start))
        sizes.append(len(segment.text) + 1)
        shifted = np.frombuffer(segment.text + b"\0", np.uint8) + np.int16(1)
        shifted[-1] = 0
        symbols.append(shifted)
    offsets = lengths_to_offsets(sizes)
    dtype = np.int32 if offsets[-1] < 1 << 29 else np.int64
    suffixes = build_suffix_array(
        store, (block.astype(dtype) for block in symbols.drain())
    )
    for rows in sort(store, _repeated_suffix_positions(suffixes, length), first_column):
        positions = rows[:, 0]
        gaps = np.flatnonzero(np.diff(positions) > 1)
        starts = positions[np.append(0, gaps + 1)]
        stops = positions[np.append(gaps, -1)] + 1
        segment_ids = np.searchsorted(offsets, starts, "right") - 1
        spans = np.column_stack(
            [segment_ids, starts - offsets[segment_ids], stops - offsets[segment_ids]]
        )
        yield [
            (
                origins[segment_id][0],
                origins[segment_id][1] + start,
                origins[segment_id][1] + stop,
            )
            for segment_id, start, stop in spans.tolist()
        ]


def _repeated_suffix_positions(
    suffixes: Iterable[np.ndarray], length: int
) -> Iterator[np.ndarray]:
    """Yield the positions of suffixes whose LCP with an adjacent suffix is at least ``length``."""
    last_position = None
    for rows in suffixes:
        matches_prev = rows[:, 1] >= length
        if matches_prev[0]:
            yield last_position
        yield rows[matches_prev | np.append(matches_prev[1:], False), :1]
        last_position = rows[-1:, :1]
