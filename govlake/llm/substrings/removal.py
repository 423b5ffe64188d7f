"""Exact substring deduplication: remove every long byte string that is repeated in a corpus.

Identical windows of text are adjacent in a suffix array. A single array over the whole corpus would
be built by one task, so the corpus is sharded such that identical windows are co-located:

1. Fingerprint each text by the anchors of its windows. An anchor that occurs once has no duplicates.
2. Count identical runs of windows and keep one representative of each. This limits skew: a passage
   that appears in a third of all documents costs no more to sort than any other.
3. Assign all runs of an anchor to one bucket (the ``home`` column), that of the first text containing
   it. Adjacent runs usually share a bucket and are shuffled as one segment.
4. Build the suffix and LCP arrays for each shard of buckets by external induced sorting.

A skewed anchor, one with too many distinct runs, is not assigned a bucket. Its segments are
reprocessed with longer, more selective anchors, until the whole window is its own anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from govlake.llm.common.rows import pack_rows, settle, unpack_rows, encode_utf8
from govlake.llm.common.spans import SPANS_ARROW_TYPE, SPANS_SCHEMA, merged
from govlake.llm.common.words import iter_chunks
from govlake.llm.substrings.anchors import AnchorSelector
from govlake.llm.substrings.shards import find_repeated_windows
from govlake.operators.dedupe import first_per_key
from govlake.operators.joins import join_dimension
from govlake.storage.files import Location
from govlake.storage.scratch import materialize, scratch_folder

MEMORY_BYTES = 128 << 20
SKEW_THRESHOLD_RUNS = 2000
_BUCKET_BITS = 12


@dataclass(frozen=True)
class _SearchConfig:
    length: int
    choices: int
    crowded_runs: int
    memory_bytes: int


def remove_repeats(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    length: int = 400,
    memory_bytes: int = MEMORY_BYTES,
    crowded_runs: int = SKEW_THRESHOLD_RUNS,
) -> DataFrame:
    """Add ``repeated_spans`` (duplicated UTF-8 byte ranges) and ``kept`` (the remaining bytes).

    A byte is removed if it is part of a ``length``-byte substring that also occurs elsewhere in the
    input, including overlapping matches within the same text. All occurrences are removed, and
    matches never cross texts. ``kept`` is binary because a span can end in the middle of a character.

    Each task's sort holds ``memory_bytes`` in memory and spills the rest to ``spark.checkpoint.dir``.
    Neither that budget nor the skew threshold ``crowded_runs`` affects the result.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Keys may be null or
    non-unique. Duplicate rows count as separate occurrences and are all returned. Empty input gives
    empty output, and output columns overwrite input columns of the same name.
    """
    content = encode_utf8(text)
    join_key = F.struct(F.col(key).alias("id"), F.xxhash64(content).alias("content"))
    config = _SearchConfig(
        length, max(2 * length // 5, 1), max(crowded_runs, 1), memory_bytes
    )
    windows = _find_repeated_spans(
        documents.select(join_key.alias("key"), content.alias("text")), config
    )

    @F.arrow_udf(SPANS_SCHEMA)
    def merge_runs_to_spans(runs: pa.Array) -> pa.Array:
        spans = [merged((a, b + length - 1) for a, b in row.as_py()) for row in runs]
        return pa.array(spans, SPANS_ARROW_TYPE)

    runs = windows.groupBy("key").agg(
        F.collect_set(F.array("start", "stop")).alias("runs")
    )
    spans = settle(runs.select("key", merge_runs_to_spans("runs").alias("spans")))
    annotated = join_dimension(
        pack_rows(documents, key=join_key), spans, "key", ["spans"]
    )
    annotated = annotated.withColumn("repeated_spans", F.coalesce("spans", F.array()))
    deduplicated = _remove_spans(
        encode_utf8(F.col("row")[text]), F.col("repeated_spans")
    )
    return unpack_rows(annotated, "repeated_spans", kept=deduplicated)


def _find_repeated_spans(texts: DataFrame, config: _SearchConfig) -> DataFrame:
    """Return ``(key, start, stop)`` ranges of the start offsets of repeated windows in ``texts``."""
    runs = _find_shared_runs(texts, config)
    segments = settle(_extract_segments(texts, runs.where("open"), config.length))
    repeats = runs.where("copied").select("key", "start", "stop")
    repeats = repeats.union(_search_shards(segments.where("home IS NOT NULL"), config))
    skewed = segments.where("home IS NULL").select(
        F.struct("key", "start").alias("key"), "text"
    )
    if skewed.isEmpty():
        return repeats
    skewed_repeats = _find_repeated_spans(
        skewed, replace(config, choices=max(config.choices // 12, 1))
    )
    return repeats.union(
        skewed_repeats.selectExpr("key.key", "key.start + start", "key.start + stop")
    )


def _find_shared_runs(texts: DataFrame, config: _SearchConfig) -> DataFrame:
    """Return the runs whose anchor occurs more than once, flagging exact duplicates as ``copied``.

    If an anchor has any run without an exact duplicate, one representative of each of its distinct
    runs is flagged ``open`` for further search. ``home`` is the bucket, or null for a skewed anchor.
    """
    runs = materialize(_extract_runs(texts, config))
    shared_anchors = (
        runs.groupBy("anchor").agg(F.sum("sightings").alias("n")).where("n > 1")
    )
    # Order runs by the hash of their text block, which identifies a bucket, then by offset within it.
    block_hash = F.xxhash64("key", F.shiftright("start", _BUCKET_BITS))
    sort_key = (
        F.shiftleft(block_hash, _BUCKET_BITS) + F.col("start") % (1 << _BUCKET_BITS)
    ).alias("place")
    runs = settle(
        join_dimension(
            runs.drop("sightings"), shared_anchors, "anchor", [], how="inner"
        )
    )
    runs = runs.select("*", sort_key, F.struct("anchor", "content").alias("variant"))

    variants = runs.groupBy("anchor", "variant").agg(
        (F.count("*") > 1).alias("copied"), F.min("place").alias("first")
    )
    can_assign_bucket = (F.count("*") <= config.crowded_runs) | F.lit(
        config.choices == 1
    )
    anchors = variants.groupBy("anchor").agg(
        F.when(can_assign_bucket, F.shiftright(F.min("first"), _BUCKET_BITS)).alias(
            "home"
        ),
        F.bool_and("copied").alias("decided"),
    )
    variants = join_dimension(variants, anchors, "anchor", ["home", "decided"])
    runs = join_dimension(
        runs, variants, "variant", ["copied", "first", "home", "decided"]
    )
    needs_search = (~F.col("decided") & (F.col("place") == F.col("first"))).alias(
        "open"
    )
    return settle(runs.select("key", "start", "stop", "copied", needs_search, "home"))


def _extract_runs(texts: DataFrame, config: _SearchConfig) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        selector = AnchorSelector(config.length, config.choices)
        for batch in batches:
            row_offset = 0
            for chunk in iter_chunks(batch["text"], 1 << 20):
                runs = selector.runs(chunk)._asdict()
                text_ids = runs.pop("text")
                ends = runs["stop"] + config.length - 1
                spans = zip(text_ids.tolist(), runs["start"].tolist(), ends.tolist())
                hashes = [
                    xxh3_64_intdigest(chunk[i][start:end]) for i, start, end in spans
                ]
                content_hashes = np.array(hashes, np.uint64).view(np.int64)
                keys = batch["key"].take(text_ids + row_offset)
                yield pa.record_batch({"key": keys, **runs, "content": content_hashes})
                row_offset += len(chunk)

    columns = "start long, stop long, anchor long, sightings long, content long"
    return texts.mapInArrow(fingerprint_batches, _schema_with_key(texts, columns))


def _extract_segments(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Extract the text of each run, merging consecutive runs in one bucket that touch or overlap.

    Each window appears in at most one segment, so it cannot be reported as a duplicate of itself.
    """
    schema = _schema_with_key(texts, "home long, start long, text binary")
    row_type = to_arrow_type(schema)

    def slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments = []
            for row in batch.to_pylist():
                spans: list[list] = []
                for start, stop, bucket in row["runs"]:
                    if spans and spans[-1][0] == bucket and start <= spans[-1][2]:
                        spans[-1][2] = stop + length - 1
                    else:
                        spans.append([bucket, start, stop + length - 1])
                segments += [
                    (row["key"], bucket, a, row["text"][a:b]) for bucket, a, b in spans
                ]
            yield pa.RecordBatch.from_struct_array(pa.array(segments, row_type))

    sorted_runs = F.sort_array(F.collect_set(F.array("start", "stop", "home"))).alias(
        "runs"
    )
    joined = join_dimension(
        texts, runs.groupBy("key").agg(sorted_runs), "key", ["runs"], how="inner"
    )
    return first_per_key(
        joined.mapInArrow(slice_texts, schema), ["key", "start"], ["home"]
    )


def _search_shards(segments: DataFrame, config: _SearchConfig) -> DataFrame:
    spark = segments.sparkSession
    schema = _schema_with_key(segments, "start long, stop long")
    spill_url = Location(spark, scratch_folder(spark)).url()
    row_type = to_arrow_type(schema)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for repeats in find_repeated_windows(
            batches, config.length, spill_url, config.memory_bytes
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(repeats, row_type))

    # Prevent AQE from coalescing partitions: sorting costs far more per byte than it assumes.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned = segments.repartition(num_partitions, "home").sortWithinPartitions(
        "home"
    )
    return partitioned.mapInArrow(search_partition, schema)


def _schema_with_key(df: DataFrame, columns: str) -> StructType:
    return StructType([df.schema["key"], *StructType.fromDDL(columns)]).toNullable()


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans.end)
    ends = F.concat(spans.start, F.array(F.octet_length(content)))
    # Bind the content through a single-element array so it is not re-evaluated for every gap.
    gaps = F.transform(
        F.array(content),
        lambda data: F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        ),
    )
    return F.array_join(gaps[0], "").cast("binary")
