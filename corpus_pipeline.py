"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output. Every
stage except the last preserves the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlake.llm.common.rows import pack_rows, settle, unpack_rows
from govlake.llm.decontamination.passages import find_benchmark_passages
from govlake.llm.jaccard.join import drop_near_duplicates
from govlake.llm.language.identification import identify_languages, train_language_model
from govlake.llm.mixing.mixer import mix, word_count
from govlake.llm.settings import (
    MIN_LANGUAGE_SCORE,
    MIX,
    NUM_SHARDS,
    held_out_for_language,
    read_table,
    stored_size,
)
from govlake.llm.sharding import shard_by_size


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages.

    The model is trained on the documents' own labels, so the result is empty if none is labelled.
    """
    model = train_language_model(docs.where(~held_out_for_language()))
    scored_docs = identify_languages(pack_rows(docs, text=F.col("text")), model)
    return unpack_rows(scored_docs.where(F.col("score") >= MIN_LANGUAGE_SCORE))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id per cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    annotated_docs = find_benchmark_passages(
        pack_rows(docs, text=F.col("text")), benchmark
    )
    return unpack_rows(annotated_docs.where(F.size("hit_spans") == 0))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep their id."""
    return mix(
        docs,
        MIX,
        source=F.col("source"),
        size=word_count("text"),
        identity=F.col("doc_id"),
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, balancing the shards by size in bytes."""
    return shard_by_size(
        docs,
        NUM_SHARDS,
        size=stored_size("text"),
        group=F.col("text"),
        identity=F.col("doc_id"),
    )


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
