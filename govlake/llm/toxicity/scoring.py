"""Train a toxicity classifier on labelled examples and use it to score a corpus.

Spark computes each hashed term's document frequency in toxic and non-toxic examples and selects the
most discriminative terms. This stops the thousands of neutral words in a long text from adding
noise, so an insult carries the same weight regardless of text length. A factorization machine is
then fitted on the selected terms.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlake.llm.common.arrays import (
    numpy_to_list_array,
    distinct,
    flatten_list_array,
    lengths_to_offsets,
)
from govlake.llm.common.rows import pack_rows, settle, unpack_rows, encode_utf8
from govlake.llm.common.words import iter_chunks
from govlake.llm.toxicity.factorization import (
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
)
from govlake.llm.toxicity.terms import Vocabulary, hash_terms
from govlake.operators.dedupe import first_per_key

# Critical value of the G-test at p = 0.001.
SIGNIFICANCE_THRESHOLD = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    machine: FactorizationMachine


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 40_000,
    max_terms: int = 2048,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on the documents whose ``key`` has a ``label`` of 0 or 1 in ``labels``.

    Samples up to ``max_examples`` by hash and selects up to ``max_terms`` terms as features. Only
    the featurized examples are collected to the driver. Other labels and null keys are ignored.
    Examples are deduplicated by key and by text, and are toxic if any duplicate is labelled toxic.
    With no examples, or only one class, the model gives every text the same score.
    """
    valid_labels = labels.select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("label")
    )
    valid_labels = valid_labels.where("key IS NOT NULL AND label IN (0, 1)")
    valid_labels = valid_labels.groupBy("key").agg(F.max("label").alias("label"))
    sampled_labels = valid_labels.orderBy(F.xxhash64("key")).limit(max_examples)
    texts = documents.select(F.col(key).alias("key"), encode_utf8(text).alias("text"))
    examples = texts.join(F.broadcast(sampled_labels), "key").withColumn(
        "key", F.xxhash64("text")
    )
    examples = settle(first_per_key(examples, ["key"], [F.desc("label")]))
    vocabulary = Vocabulary.of(_select_informative_terms(examples, max_terms))

    @F.arrow_udf("array<int>")
    def featurize(texts: pa.Array) -> pa.Array:
        terms, counts = map(
            np.concatenate, zip(*map(vocabulary.present, iter_chunks(texts)))
        )
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(counts), pa.int32()), terms
        )

    features = settle(examples.select("key", "label", featurize("text").alias("terms")))
    table = features.orderBy("key").limit(max_examples).toArrow()
    (terms, counts), targets = (
        flatten_list_array(table["terms"]),
        table["label"].to_numpy(),
    )
    machine = fit_factorization_machine(
        terms, counts, targets, len(vocabulary.hashes), training
    )
    return ToxicityModel(vocabulary, machine)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the toxicity probability (0 to 1), based only on the full text.

    Null or empty text gets the same score as text with no in-vocabulary terms. Returns one row per
    input row, including duplicates; empty input gives empty output. An existing ``score`` column is
    overwritten.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = map(model.vocabulary.present, iter_chunks(texts))
        return pa.array(
            np.concatenate([model.machine.probabilities(*chunk) for chunk in features])
        )

    return unpack_rows(pack_rows(documents, score=score(encode_utf8(text))), "score")


def _select_informative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Return the hashes of the terms most strongly associated with the label, using a G-test."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for chunk in iter_chunks(batch["text"]):
                terms, offsets = hash_terms(chunk)
                doc_terms = numpy_to_list_array(
                    [distinct(rows.ravel()) for rows in np.split(terms, offsets[1:-1])]
                )
                yield pa.record_batch(
                    {
                        "label": batch["label"].slice(start, len(chunk)),
                        "terms": doc_terms,
                    }
                )
                start += len(chunk)

    n_total, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    counts = (
        examples.mapInArrow(extract_terms, "label int, terms array<long>")
        .select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("all"), F.sum("label").alias("toxic"))
    )
    doc_freq = F.col("all")
    toxic_freq = F.col("toxic")
    split_loglik = _log_likelihood(toxic_freq, doc_freq) + _log_likelihood(
        n_toxic - toxic_freq, n_total - doc_freq
    )
    g_stat = 2 * (split_loglik - _log_likelihood(F.lit(n_toxic), F.lit(n_total)))
    top_terms = (
        counts.where(g_stat >= SIGNIFICANCE_THRESHOLD)
        .orderBy(g_stat.desc(), "term")
        .limit(max_terms)
    )
    return top_terms.select("term").toArrow()["term"].to_numpy()


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log-likelihood at the observed success rate."""
    parts = (
        F.when(n > 0, n * F.log(F.try_divide(n, trials)))
        for n in (successes, trials - successes)
    )
    return sum(F.coalesce(part, F.lit(0.0)) for part in parts)
