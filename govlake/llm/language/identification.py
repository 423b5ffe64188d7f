"""Train a language identification model and apply it to a corpus.

Languages with similar mean n-gram profiles form a family. One set of SVMs predicts the family, and
a second set, trained only on that family's languages, predicts the language. Each SVM is trained
in its own task; inference is a single pass with no shuffle.
"""

import math
from collections.abc import Mapping
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from govlake.llm.common.arrays import numpy_to_list_array
from govlake.llm.common.rows import pack_rows, unpack_rows, encode_utf8
from govlake.llm.language.features import NUM_FEATURES, vectorize
from govlake.llm.language.machines import OneVsOneClassifier, LanguageModel, train_svm
from govlake.operators.frames import literal_frame
from govlake.storage.scratch import materialize

_EXCERPT_WORDS = 8


def train_language_model(
    examples: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    families: Mapping[str, str] | None = None,
    per_language: int = 1500,
    max_languages: int = 100,
) -> LanguageModel:
    """Fit a model on at most ``per_language`` distinct texts per language, sampled by hash.

    ``families`` maps languages to families; an unmapped language forms its own family. If it is
    omitted, families are learned by clustering. Rows with a null language or no letters are
    ignored, and if no rows remain the model has no languages. Raises ``ValueError`` if there are
    more than ``max_languages`` languages, since the model is sent to every task.
    """
    valid = examples.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    labelled = valid.select(
        F.col(lang).cast("string").alias("lang"), encode_utf8(text).alias("text")
    )
    sample = _sample_per_language(labelled, per_language, max_languages)
    profiles = sample.groupBy("lang").applyInArrow(
        _build_profile, "lang string, profile array<float>"
    )
    profiles = profiles.toArrow().sort_by("lang")
    languages = profiles["lang"].to_pylist()
    profile_matrix = np.array(
        [profile.values.to_numpy() for profile in profiles["profile"]]
    )
    if families is None:
        groups = [
            [languages[i] for i in family]
            for family in _cluster_profiles(profile_matrix)
        ]
    else:
        keys = [(name not in families, families.get(name, name)) for name in languages]
        groups = [
            [name for name, k in zip(languages, keys) if k == key]
            for key in sorted(set(keys))
        ]

    class_sets = [groups, *([[name] for name in family] for family in groups)]
    class_pairs = [pair for classes in class_sets for pair in combinations(classes, 2)]
    svms = iter(_train_pairwise_svms(sample, class_pairs, per_language))
    family_classifier, *language_classifiers = (
        OneVsOneClassifier(len(classes), list(islice(svms, math.comb(len(classes), 2))))
        for classes in class_sets
    )
    centroids = [
        profile_matrix[np.isin(languages, family)].mean(axis=0) for family in groups
    ]
    return LanguageModel(
        groups,
        [row - row.mean() for row in centroids],
        family_classifier,
        language_classifiers,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, using the full text as the only input.

    Null texts and texts with no letters get ``und`` with score 0, as does every text if the model
    has no languages. Ties resolve to the first class. Every input row is returned once, including
    duplicates. Empty input yields empty output, and result columns overwrite input columns of the
    same name.
    """

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        languages, scores = map(
            np.concatenate, zip(*map(model.predict, vectorize(texts)))
        )
        columns = [pa.array(languages, pa.string()), scores]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    predicted = pack_rows(documents, prediction=identify(encode_utf8(text)))
    return unpack_rows(predicted.select("row", "prediction.*"), "lang_pred", "score")


def _sample_per_language(
    labelled: DataFrame, per_language: int, max_languages: int
) -> DataFrame:
    """Sample the distinct texts with the smallest hashes per language, adding their ``rank``."""
    hashed = labelled.withColumn("lot", F.xxhash64("text"))
    distinct_hashes = materialize(hashed.select("lang", "lot").distinct())
    counts = materialize(distinct_hashes.groupBy("lang").count())
    if counts.count() > max_languages:
        raise ValueError(
            f"There are more languages than max_languages={max_languages}."
        )
    # Hashes are uniformly distributed, so only the low end of the range needs to be ranked.
    is_candidate = (F.col("lot") / 2.0**64 + 0.5) * F.col(
        "count"
    ) <= 1.2 * per_language + 50
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    candidates = (
        hashed.join(F.broadcast(counts), "lang")
        .where(is_candidate)
        .drop("count")
        .distinct()
    )
    return materialize(
        candidates.withColumn("rank", rank).where(F.col("rank") <= per_language)
    )


def _build_profile(texts: pa.Table) -> pa.Table:
    total = np.zeros(NUM_FEATURES)
    for vectors in vectorize(texts.sort_by("rank")["text"]):
        total += np.bincount(vectors.columns, vectors.values, NUM_FEATURES)
    profile = (total / max(np.linalg.norm(total), 1e-9)).astype(np.float32)
    return pa.table(
        {"lang": texts["lang"][:1], "profile": numpy_to_list_array([profile])}
    )


def _cluster_profiles(profiles: np.ndarray) -> list[list[int]]:
    """Group n profiles into ceil(sqrt(n)) clusters by average-linkage agglomerative clustering."""
    clusters = [[i] for i in range(len(profiles))]
    similarity = profiles @ profiles.T
    while len(clusters) > math.ceil(math.sqrt(len(profiles))):
        pairs = combinations(clusters, 2)
        first, second = max(pairs, key=lambda pair: similarity[np.ix_(*pair)].mean())
        clusters.remove(second)
        first += second
    return clusters


def _train_pairwise_svms(
    sample: DataFrame, class_pairs: list[tuple[list[str], list[str]]], per_class: int
) -> list[np.ndarray]:
    """Train one SVM per class pair. Each class splits ``per_class`` texts among its languages."""
    assignments = (
        {
            "duel": pair_id,
            "lang": name,
            "sign": label,
            "texts": math.ceil(per_class / len(languages)),
        }
        for pair_id, pair in enumerate(class_pairs)
        for label, languages in zip((1, -1), pair)
        for name in languages
    )
    assignments = literal_frame(
        sample.sparkSession, assignments, "duel int, lang string, sign int, texts int"
    )
    examples = sample.join(F.broadcast(assignments), "lang").where("rank <= texts")
    examples = examples.repartitionById(max(len(class_pairs), 1), "duel")
    svms = examples.groupBy("duel").applyInArrow(
        _train_pair, "duel int, weights array<float>"
    )
    return [row.values.to_numpy() for row in svms.toArrow().sort_by("duel")["weights"]]


def _train_pair(duel: pa.Table) -> pa.Table:
    """Train the SVM for one class pair.

    Each full text is augmented with a few words from its middle to represent short inputs.
    """
    duel = duel.sort_by([("lang", "ascending"), ("rank", "ascending")])
    excerpts = []
    for text, rank in zip(duel["text"], duel["rank"].to_pylist()):
        words = text.as_py().split()
        excerpts.append(
            b" ".join(words[len(words) // 2 :][: 1 + rank % _EXCERPT_WORDS])
        )
    examples = [
        (row, label)
        for texts in (duel["text"], pa.array(excerpts))
        for row, label in zip(
            (r for batch in vectorize(texts) for r in batch), duel["sign"].to_pylist()
        )
        if len(row[0])
    ]
    weights = train_svm([row for row, _ in examples], [label for _, label in examples])
    return pa.table(
        {"duel": duel["duel"][:1], "weights": numpy_to_list_array([weights])}
    )
