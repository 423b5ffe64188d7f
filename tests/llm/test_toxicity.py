"""Toxicity model tests. All insults and target groups are fictional."""

import random

import numpy as np
import pytest

from govlake.llm.toxicity.factorization import FactorizationMachine
from govlake.llm.toxicity.scoring import train_toxicity_model, score_toxicity
from tests.llm.support import collect_checked, make_documents, make_df, random_text

LABEL_SCHEMA = "doc_id long, toxic int"
# Each insult is toxic for only one group (XOR), which a linear bag-of-words model cannot represent.
BIGRAM_LABELS = {
    "zorg blips": 1,
    "quax flurs": 1,
    "zorg flurs": 0,
    "quax blips": 0,
    "": 0,
    "nice": 0,
}


def make_examples(seed, count):
    rng = random.Random(seed)
    bigrams = rng.choices(list(BIGRAM_LABELS), k=count)
    texts = [
        f"{random_text(rng, 15)} ".join(f"{w} " for w in ["", *bigram.split()])
        for bigram in bigrams
    ]
    return list(enumerate(f"{text}{random_text(rng, 5)}" for text in texts)), [
        BIGRAM_LABELS[b] for b in bigrams
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = make_examples(1, 900)
    label_rows = [
        *enumerate(labels),
        (0, labels[0]),
        (None, 1),
        (1, None),
        (2, 7),
        (5000, 1),
        (-1, 0),
    ]
    return train_toxicity_model(
        make_documents(spark, [*rows, rows[0], (-1, None)]),
        make_df(spark, label_rows, LABEL_SCHEMA),
    )


def test_learns_feature_interactions(spark, model):
    rows, labels = make_examples(2, 300)
    scored = collect_checked(score_toxicity(make_documents(spark, rows), model))
    assert len(scored) == 300
    assert all((row["score"] >= 0.3) == labels[row["doc_id"]] for row in scored)


def test_edge_case_texts(spark, model):
    long_text = random_text(random.Random(3), 20_000)
    rows = [
        (0, None),
        (0, ""),
        (0, long_text),
        (1, f"ZORG, {long_text} blips!"),
        *[(1, "quax flurs")] * 2,
    ]
    scored = collect_checked(
        score_toxicity(make_documents(spark, [*rows, (None, "?")]), model)
    )
    assert len(scored) == 7
    assert all(0 <= row["score"] <= 1 for row in scored)
    assert all((row["score"] >= 0.3) == bool(row["doc_id"]) for row in scored)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = [rng.normal(size=shape) for shape in (1, 4, (2, 4))]
    fm = FactorizationMachine(*parameters)
    terms = np.array([0, 1, 3, 1, 2])
    counts = np.array([3, 0, 2])
    labels = np.array([1, 0, 0])

    def compute_loss():
        return -np.log(np.abs(1 - labels - fm.probabilities(terms, counts))).mean()

    for values, gradient in zip(parameters, fm.gradients(terms, counts, labels)):
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_empty_tables_and_single_class_labels(spark, model):
    assert collect_checked(score_toxicity(make_documents(spark, []), model)) == []
    df = make_documents(spark, [(1, "some words"), (2, "others")])
    for label_rows, expected in (([], 0.1), ([(1, 1), (2, 1)], 0.7)):
        scored = collect_checked(
            score_toxicity(
                df, train_toxicity_model(df, make_df(spark, label_rows, LABEL_SCHEMA))
            )
        )
        assert [row["score"] for row in scored] == pytest.approx([expected] * 2)
