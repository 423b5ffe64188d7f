"""Sequences and priority queues of integer tuples that spill to disk beyond a memory budget.

Tuples are the rows of two-dimensional arrays and are always processed a block at a time. Files are
only written and read in full, so any filesystem that Arrow supports can be used.
"""

import io
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyarrow import fs

FAN_OUT = 16


class SpilledBlock(NamedTuple):
    path: str
    rows: int


class Store:
    """Holds blocks in memory up to a budget and spills the rest to its own directory under ``url``."""

    def __init__(self, url: str, memory_bytes: int):
        # Processing a block needs a few hundred bytes per row in addition to the stored data.
        self.block_rows = max(memory_bytes >> 9, 16)
        self.spilled_bytes = 0
        self._free_bytes = memory_bytes
        self._url = f"{url.rstrip('/')}/spill-{uuid.uuid4().hex}"
        self._files: fs.FileSystem | None = None
        self._folder = ""

    def __enter__(self) -> "Store":
        return self

    def __exit__(self, *_) -> None:
        if self._files is not None:
            self._files.delete_dir(self._folder)

    def put(self, block: np.ndarray) -> np.ndarray | SpilledBlock:
        if block.nbytes <= self._free_bytes:
            self._free_bytes -= block.nbytes
            return block
        if self._files is None:
            self._files, self._folder = fs.FileSystem.from_uri(self._url)
            self._files.create_dir(self._folder)
        path = f"{self._folder}/{self.spilled_bytes}.npy"
        with self._files.open_output_stream(path) as file:
            np.save(file, block)
        self.spilled_bytes += block.nbytes
        return SpilledBlock(path, len(block))

    def read(self, handle: np.ndarray | SpilledBlock) -> np.ndarray:
        if not isinstance(handle, SpilledBlock):
            return handle
        with self._files.open_input_stream(handle.path) as file:
            return np.load(io.BytesIO(file.read()))

    def take(self, handle: np.ndarray | SpilledBlock) -> np.ndarray:
        """Read a block and release its storage."""
        block = self.read(handle)
        if isinstance(handle, SpilledBlock):
            self._files.delete_file(handle.path)
        else:
            self._free_bytes += block.nbytes
        return block


class Tape:
    """A spillable sequence of rows in insertion order."""

    def __init__(self, store: Store, blocks: Iterable[np.ndarray] = ()):
        self._store = store
        self._blocks: deque[np.ndarray | SpilledBlock] = deque()
        self._tail: list[np.ndarray] = []
        self._tail_rows = self._rows = 0
        for block in blocks:
            self.append(block)

    def __len__(self) -> int:
        return self._rows

    def __iter__(self) -> Iterator[np.ndarray]:
        self._flush()
        return map(self._store.read, self._blocks)

    def append(self, rows: np.ndarray) -> None:
        if count := len(rows):
            # Copy views, which would otherwise keep their entire base array in memory.
            self._tail.append(rows if rows.base is None else rows.copy())
            self._rows += count
            self._tail_rows += count
            if self._tail_rows * FAN_OUT >= self._store.block_rows:
                self._flush()

    def drain(self, backwards: bool = False) -> Iterator[np.ndarray]:
        """Remove and yield the rows block by block, in reverse order if ``backwards`` is set."""
        self._flush()
        while self._blocks:
            block = self._store.take(
                self._blocks.pop() if backwards else self._blocks.popleft()
            )
            self._rows -= len(block)
            yield block[::-1] if backwards else block

    def _flush(self) -> None:
        if self._tail:
            self._blocks.append(self._store.put(concat_blocks(self._tail)))
            self._tail, self._tail_rows = [], 0


class BlockReader:
    """Reads rows from a stream of blocks in batches of any size."""

    def __init__(self, blocks: Iterator[np.ndarray]):
        self._blocks = blocks
        self._rest = np.zeros(0)

    def read(self, count: int) -> np.ndarray:
        parts = []
        while count:
            if not len(self._rest):
                self._rest = next(self._blocks)
            parts.append(self._rest[:count])
            self._rest = self._rest[count:]
            count -= len(parts[-1])
        return concat_blocks(parts)


class PriorityQueue:
    """An external-memory queue that returns rows by ascending ``priority``, with ties in FIFO order.

    Only the front is kept sorted in memory. The remaining rows are range-partitioned by priority
    onto unsorted tapes, and a partition too large for the front is split when it is reached.
    """

    def __init__(
        self,
        store: Store,
        priority: Callable[[np.ndarray], np.ndarray],
        front_rows: int,
    ):
        self._store = store
        self._priority = priority
        self._front_rows = front_rows
        self._front = np.zeros(0)
        # Limit i is the inclusive lower bound of the priorities on tape i + 1.
        self._tapes = [Tape(store)]
        self._limits = np.zeros(0, np.int64)
        self._uniform: Tape | None = None

    def push(self, rows: np.ndarray) -> None:
        """Add rows in any order. Only valid before reading from the queue."""
        self._tapes[0].append(rows)

    def push_sorted(self, rows: np.ndarray) -> None:
        """Add sorted rows, none of which may sort before the last row popped."""
        if len(self._front):
            split = self._priority(rows).searchsorted(
                self._priority(self._front[-1:])[0]
            )
            if split:
                self._front, rows = (
                    self._sorted(concat_blocks([self._front, rows[:split]])),
                    rows[split:],
                )
        self._deal(rows, self._limits, self._tapes)

    def peek(self) -> np.ndarray:
        """Return the next sorted batch without removing it. It is empty only if the queue is."""
        while not len(self._front) and (self._tapes[0] or len(self._limits)):
            tape = self._tapes[0]
            if not tape:
                self._tapes, self._limits = self._tapes[1:], self._limits[1:]
            elif len(tape) <= self._front_rows:
                self._front = self._sorted(concat_blocks(list(tape.drain())))
            elif tape is self._uniform:
                self._front = next(tape.drain())
            else:
                self._divide(tape)
        return self._front

    def pop(self, count: int) -> np.ndarray:
        """Remove and return the first ``count`` rows of the batch returned by ``peek``."""
        rows, self._front = self._front[:count], self._front[count:]
        return rows

    def _divide(self, tape: Tape) -> None:
        extrema = [
            int(agg(keys))
            for keys in map(self._priority, tape)
            for agg in (np.min, np.max)
        ]
        low, high = min(extrema), max(extrema) + 1
        limits = np.array(
            sorted({high - (high - low) * n // FAN_OUT for n in range(FAN_OUT)})
        )
        partitions = [Tape(self._store) for _ in range(len(limits) + 1)]
        if high == low + 1:
            partitions[0] = self._uniform = tape
        else:
            for block in tape.drain():
                self._deal(self._sorted(block), limits, partitions)
        self._tapes, self._limits = partitions + self._tapes[1:], np.concatenate(
            [limits, self._limits]
        )

    def _deal(
        self, sorted_rows: np.ndarray, limits: np.ndarray, tapes: list[Tape]
    ) -> None:
        offsets = [
            0,
            *self._priority(sorted_rows).searchsorted(limits).tolist(),
            len(sorted_rows),
        ]
        for tape, start, stop in zip(tapes, offsets, offsets[1:]):
            if start < stop:
                tape.append(sorted_rows[start:stop])

    def _sorted(self, rows: np.ndarray) -> np.ndarray:
        return rows.take(stable_argsort(self._priority(rows)), 0)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort, packing key and index into one int64 for speed when they fit."""
    if keys.itemsize > 4:
        return keys.argsort(kind="stable")
    packed = keys.astype(np.int64) << 32 | np.arange(len(keys))
    packed.sort()
    return packed & 0xFFFFFFFF


def concat_blocks(blocks: list[np.ndarray]) -> np.ndarray:
    return blocks[0] if len(blocks) == 1 else np.concatenate(blocks)


def sort(
    store: Store, blocks: Iterable[np.ndarray], key: Callable[[np.ndarray], np.ndarray]
) -> Iterator[np.ndarray]:
    """Sort rows by ``key`` using a stable external sort."""
    queue = PriorityQueue(store, key, store.block_rows)
    for block in blocks:
        queue.push(block)
    while count := len(queue.peek()):
        yield queue.pop(count)


def lookup_rows(
    store: Store, requests: Iterable[np.ndarray], table: Iterable[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join each request to the table row indexed by its first column, in a single table scan."""
    blocks, block, start = iter(table), np.zeros(0), 0
    for rows in sort(store, requests, first_column):
        while len(rows):
            count = rows[:, 0].searchsorted(start + len(block))
            if count:
                yield rows[:count], block.take(rows[:count, 0] - start, 0)
                rows = rows[count:]
            else:
                start, block = start + len(block), next(blocks)
    deque(blocks, maxlen=0)


def first_column(rows: np.ndarray) -> np.ndarray:
    return rows[:, 0]
