"""Queries that run each corpus operator on a full table with its production settings.

The data folder holds ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels`` as
Parquet. Results have one row per input row, with digests in place of long texts, for audits and
comparisons.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from govlake.llm.common.rows import encode_utf8
from govlake.llm.common.spans import total_length
from govlake.llm.decontamination.passages import find_benchmark_passages
from govlake.llm.embeddings.linking import link_embeddings
from govlake.llm.jaccard.join import link_near_duplicates
from govlake.llm.language.identification import identify_languages, train_language_model
from govlake.llm.mixing.mixer import plan_mix, word_count
from govlake.llm.settings import (
    MIX,
    NUM_SHARDS,
    TOXICITY_THRESHOLD,
    URL_RULES,
    held_out_for_language,
    held_out_for_toxicity,
    read_table,
    stored_size,
)
from govlake.llm.sharding import shard_by_size
from govlake.llm.substrings.removal import remove_repeats
from govlake.llm.toxicity.scoring import train_toxicity_model, score_toxicity
from govlake.llm.urls.filtering import apply_url_rules
from govlake.llm.web.templates import extract_main_text
from govlake.operators.frames import literal_frame
from govlake.storage.scratch import materialize


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings duplicated in the corpus."""
    return remove_repeats(_read_texts(spark, folder)).select(
        "doc_id",
        F.octet_length(encode_utf8("text")).cast("long").alias("n_bytes"),
        total_length("repeated_spans").alias("n_removed"),
        _array_size("repeated_spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    rules = literal_frame(spark, URL_RULES, "host string, path string, verdict string")
    verdicts = apply_url_rules(
        read_table(spark, folder, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and flag one to keep per cluster."""
    linked = link_embeddings(read_table(spark, folder, "embeddings"))
    is_representative = F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    return linked.select("vec_id", "n_links", "component_id", is_representative)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and shard assignments in the training mix."""
    documents = read_table(spark, folder, "documents")
    sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    planned = plan_mix(
        sizes, MIX, source=F.col("source"), size=F.col("size"), identity=F.col("doc_id")
    )
    sampled_words = (F.col("size") * F.size("draws")).alias("taken")
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "draws"
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts."""
    metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        stored_size("text").alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
        F.xxhash64(encode_utf8("text")).alias("content"),
    )
    sharded = shard_by_size(
        materialize(metadata),
        NUM_SHARDS,
        size=F.col("size"),
        group=F.col("content"),
        identity=F.col("doc_id"),
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(pages).select(
        "page_id", "url", "text", n_chars, "n_template"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_table(spark, folder, "documents")
    model = train_language_model(documents.where(~held_out_for_language()))
    predictions = identify_languages(_read_texts(spark, folder), model)
    held_out = held_out_for_language().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    matches = find_benchmark_passages(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        total_length("hit_spans").alias("n_hit"),
        _array_size("hit_items").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    linked = link_near_duplicates(_read_texts(spark, folder))
    return linked.select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the documents from training."""
    documents = _read_texts(spark, folder)
    labels = read_table(spark, folder, "labels").where(~held_out_for_toxicity())
    return score_toxicity(documents, train_toxicity_model(documents, labels)).select(
        "doc_id",
        held_out_for_toxicity().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _array_size(column: str) -> Column:
    return F.size(column).cast("long")
