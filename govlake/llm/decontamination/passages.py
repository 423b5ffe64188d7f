"""Benchmark contamination detection: find document passages that also appear in a benchmark.

The benchmark's word n-grams are compiled into Wu-Manber tables, which each task matches against its
own partition of documents. The corpus is read once and never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlake.llm.common.arrays import (
    distinct,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from govlake.llm.common.rows import pack_rows, unpack_rows, encode_utf8
from govlake.llm.common.spans import SPANS_ARROW_TYPE, SPANS_SCHEMA, merged
from govlake.llm.common.words import NOT_ALPHANUMERIC, Words, iter_chunks
from govlake.llm.decontamination.wu_manber import Matcher
from govlake.storage.scratch import materialize

BYTES_PER_PASS = 8 << 20
_MATCHES_SCHEMA = (
    f"struct<n_words: long, hit_spans: {SPANS_SCHEMA}, hit_items: array<string>>"
)
_MATCHES_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "hit_spans": SPANS_ARROW_TYPE,
        "hit_items": pa.list_(pa.string()),
    }
)


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    window: int = 10,
    bytes_per_pass: int = BYTES_PER_PASS,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` (matched word ranges) and ``hit_items`` (sorted item IDs).

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of digits, letters and
    non-ASCII characters, with A-Z lowercased. Any ``window`` consecutive words of an item count as
    a match; shorter items must match in full. A benchmark larger than ``bytes_per_pass`` is split
    into passes of about that size, which limits the data collected to the driver and sent to tasks.

    Null and empty texts have no words in either input. Items with a null ID still match but are
    omitted from ``hit_items``, and duplicate IDs are listed once. Each input row produces one
    output row, including duplicates and documents of any length. Either input may be empty. Output
    columns overwrite input columns of the same name.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), encode_utf8("text").alias("text")
    ).distinct()
    item_bytes = F.octet_length("text") + F.octet_length(encode_utf8("item_id")) + 1
    num_passes = math.ceil(
        (items.agg(F.sum(item_bytes)).first()[0] or 1) / bytes_per_pass
    )
    result = pack_rows(documents, found=F.lit(None).cast(_MATCHES_SCHEMA))
    for pass_idx in range(num_passes):
        pass_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_passes)) == pass_idx
        )
        index = BenchmarkIndex.build(pass_items.toArrow(), window)
        result = materialize(result) if pass_idx else result
        result = result.withColumn(
            "found", _search_index(index, encode_utf8(F.col("row")[text]))
        )
    return unpack_rows(
        result.select("row", "found.*"), "n_words", "hit_spans", "hit_items"
    )


@dataclass(frozen=True)
class WindowIndex:
    """Index of equal-length n-grams. Pattern ``p`` occurs in ``items[offsets[p]:offsets[p + 1]]``."""

    matcher: Matcher
    offsets: np.ndarray
    items: np.ndarray

    def items_with(self, pattern_ids: np.ndarray) -> np.ndarray:
        starts = self.offsets[pattern_ids]
        return distinct(
            self.items[concat_ranges(starts, self.offsets[pattern_ids + 1] - starts)]
        )


@dataclass(frozen=True)
class BenchmarkIndex:
    """N-gram index of benchmark items. Words are dictionary-encoded, so matches are exact."""

    vocabulary: pa.Array
    item_ids: list[str | None]
    # Short items get separate tables so they do not reduce the shift distance for longer patterns.
    by_length: dict[int, WindowIndex]

    @classmethod
    def build(cls, items: pa.Table, window: int) -> "BenchmarkIndex":
        words = Words.split(items["text"].to_pylist(), NOT_ALPHANUMERIC)
        encoded = words.spellings().dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        lengths = np.minimum(words.counts, window)
        by_length = {}
        for length in distinct(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            ngram_counts = words.counts[item_indices] - length + 1
            ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)
            patterns, pattern_ids = np.unique(
                ngrams[concat_ranges(words.offsets[item_indices], ngram_counts)],
                axis=0,
                return_inverse=True,
            )
            postings = item_indices[segment_ids(ngram_counts)][np.argsort(pattern_ids)]
            offsets = lengths_to_offsets(np.bincount(pattern_ids))
            by_length[length] = WindowIndex(Matcher.build(patterns), offsets, postings)
        return cls(encoded.dictionary, items["item_id"].to_pylist(), by_length)

    def hits(
        self, words: Words
    ) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """Yield matches as (text index, word spans, benchmark item IDs)."""
        word_ids = (
            pc.index_in(words.spellings(), self.vocabulary).fill_null(-1).to_numpy()
        )
        for length, window_index in self.by_length.items():
            for starts, pattern_ids in window_index.matcher.search(word_ids):
                text_indices = np.searchsorted(words.offsets, starts, "right") - 1
                valid_hits = np.flatnonzero(
                    starts + length <= words.offsets[text_indices + 1]
                )
                valid_hits = valid_hits[np.argsort(text_indices[valid_hits])]
                matched_texts, hit_offsets = np.unique(
                    text_indices[valid_hits], return_index=True
                )
                for text_idx, text_hits in zip(
                    matched_texts, np.split(valid_hits, hit_offsets[1:])
                ):
                    positions = (starts[text_hits] - words.offsets[text_idx]).tolist()
                    item_indices = window_index.items_with(
                        distinct(pattern_ids[text_hits])
                    )
                    ids = {self.item_ids[item_idx] for item_idx in item_indices} - {
                        None
                    }
                    yield text_idx, [
                        (position, position + length) for position in positions
                    ], ids


def _search_index(index: BenchmarkIndex, text: Column) -> Column:
    """Match ``text`` against the index and merge with earlier passes' results in ``found``."""

    # Each lookup rehashes the vocabulary, so chunks must be large enough to amortize that cost.
    chunk_bytes = max(1 << 20, 2 * index.vocabulary.nbytes)

    @F.arrow_udf(_MATCHES_SCHEMA)
    def search(texts: pa.Array, previous_matches: pa.Array) -> pa.Array:
        word_counts: list[int] = []
        previous_spans = pc.struct_field(previous_matches, "hit_spans").to_pylist()
        spans = [
            [(span["start"], span["end"]) for span in row_spans or ()]
            for row_spans in previous_spans
        ]
        item_ids = [
            set(ids or ())
            for ids in pc.struct_field(previous_matches, "hit_items").to_pylist()
        ]
        for chunk in iter_chunks(texts, chunk_bytes):
            words = Words.split(chunk, NOT_ALPHANUMERIC)
            for text_idx, new_spans, new_item_ids in index.hits(words):
                spans[len(word_counts) + text_idx] += new_spans
                item_ids[len(word_counts) + text_idx] |= new_item_ids
            word_counts += words.counts.tolist()
        return pa.array(
            list(zip(word_counts, map(merged, spans), map(sorted, item_ids))),
            _MATCHES_ARROW_TYPE,
        )

    return search(text, F.col("found"))
