"""Convert texts to token sets, using prefix filtering to store tokens only for possible matches.

Tokens take more space than the text itself, and most documents have no near duplicate. With tokens
sorted by hash, the first few common tokens of two matching sets fall within the prefixes of both. A
set therefore has no match if almost none of its prefix tokens appear in another set's prefix.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.llm.common.arrays import numpy_to_list_array
from govlake.llm.common.rows import digest, settle
from govlake.llm.jaccard.sets import Threshold, shingle_sets
from govlake.operators.dedupe import first_per_key
from govlake.operators.joins import join_dimension

# Extra prefix length, as a percentage of set size, beyond the tokens a matching set can be missing.
_MARGIN_PERCENT = 8
_SET_BATCH_SIZE = 512


def build_token_sets(texts: DataFrame, width: int, threshold: Threshold) -> DataFrame:
    """Return one row per distinct ``text`` with its ``node``, minimum ``id``, ``size`` and ``tokens``.

    ``tokens`` is empty for sets ruled out by the prefix filter. ``novelty`` is the fraction of a
    set's prefix tokens that appear in no other prefix.
    """
    texts = texts.withColumn("owner", F.xxhash64("text"))

    def get_prefix_length(size: int) -> int:
        return min(size, size - threshold.least_overlap(size) + _margin(size))

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _iter_shingled_batches(batches, width):
            prefixes = numpy_to_list_array(
                [tokens[: get_prefix_length(len(tokens))] for tokens in sets]
            )
            yield pa.record_batch({"owner": batch["owner"], "front": prefixes})

    def apply_prefix_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, sets in _iter_shingled_batches(batches, width):
            sizes = np.array([len(tokens) for tokens in sets])
            prefix_lengths = np.array([get_prefix_length(size) for size in sizes])
            unique_counts = batch["own"].fill_null(0).to_numpy()
            is_candidate = prefix_lengths - unique_counts >= _margin(
                threshold.least_overlap(sizes)
            )
            filtered = numpy_to_list_array(
                [
                    tokens if keep else tokens[:0]
                    for tokens, keep in zip(sets, is_candidate)
                ]
            )
            yield pa.record_batch(
                [
                    batch["node"],
                    batch["id"],
                    sizes,
                    unique_counts / np.maximum(prefix_lengths, 1),
                    filtered,
                ],
                ["node", "id", "size", "novelty", "tokens"],
            )

    unique_tokens = (
        texts.select("owner", "text")
        .mapInArrow(extract_prefixes, "owner long, front array<long>")
        .select("owner", F.explode("front").alias("token"))
        .groupBy("token")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last"))
        .where("owner = last")
    )
    with_counts = join_dimension(
        texts, settle(unique_tokens.groupBy("owner").count()), "owner", {"own": "count"}
    )
    token_sets = with_counts.withColumn("node", digest("text")).mapInArrow(
        apply_prefix_filter,
        "node binary, id long, size long, novelty double, tokens array<long>",
    )
    return settle(first_per_key(token_sets, ["node"], [F.asc_nulls_last("id")]))


def _margin(size: np.ndarray | int) -> np.ndarray | int:
    return -(-size * _MARGIN_PERCENT // 100)


def _iter_shingled_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, tuple[np.ndarray, ...]]]:
    for batch in batches:
        for chunk_idx, sets in enumerate(
            batched(shingle_sets(batch["text"], width), _SET_BATCH_SIZE)
        ):
            yield batch.slice(chunk_idx * _SET_BATCH_SIZE, len(sets)), sets
