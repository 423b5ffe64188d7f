import math
from collections import Counter

import numpy as np
import pytest

from govlake.llm.embeddings.linking import IndexSettings, link_embeddings
from govlake.llm.embeddings.quantizer import Quantizer
from tests.llm.support import collect_checked, make_df, min_id_per_component, tally

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def vectors():
    """Vector pairs above and below the similarity threshold, plus a cluster with 1/3 of the rows."""
    rng = np.random.default_rng(4)
    centres = normalize_rows(rng.normal(size=(500, 32)))
    neighbours = centres + rng.normal(size=centres.shape) * 0.035
    cluster = centres[0] + rng.normal(size=(500, 32)) * 0.024
    return np.concatenate([centres, neighbours, cluster]), np.arange(1500) % 500 % 2


@pytest.mark.parametrize(
    "index, least_recall",
    [
        (IndexSettings(sample_rows=600), 0.99),
        (IndexSettings(deviations=6, tile_rows=100), 1),
    ],
)
def test_recall_against_brute_force(spark, vectors, index, least_recall):
    matrix, labels = vectors
    adjacency = (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.98) & (
        labels[:, None] == labels
    )
    expected = adjacency.sum(axis=1) - 1
    df = make_df(
        spark, list(zip(range(len(labels)), matrix.tolist(), labels.tolist())), SCHEMA
    )
    rows = sorted(
        collect_checked(link_embeddings(df, index=index)), key=lambda row: row["vec_id"]
    )

    actual = np.array([row["n_links"] for row in rows])
    assert (actual <= expected).all()
    for subset in (slice(1, 500), slice(None)):
        assert actual[subset].sum() >= least_recall * expected[subset].sum() > 0
    if least_recall == 1:
        component_ids = min_id_per_component(
            list(range(len(rows))), zip(*np.nonzero(adjacency))
        )
        assert [row["component_id"] for row in rows] == component_ids


def test_quantizer_keeps_all_neighbours_and_prunes_most_other_pairs(vectors):
    points = normalize_rows(vectors[0][:1000]).astype(np.float32)
    quantizer = Quantizer.fit(points[::2], lists=1)
    _, codes, min_scores = quantizer.encode(points, radius=0.2)
    candidates = quantizer.scores(points, 0, codes) >= min_scores[:, None]
    assert candidates[points @ points.T >= 0.98].all()
    assert candidates.mean() < 0.01


def test_edge_case_rows(spark):
    cases = [
        ((1, [1.0, 2.0, 3.0], 1), 4, 1),
        ((1, [1.0, 2.0, 3.0], 1), 4, 1),
        ((2, [1e300, 2e300, 3e300], 1), 4, 1),
        ((3, [1e-300, 2e-300, 3e-300], 1), 4, 1),
        ((None, [2.0, 4.0, 6.1], 1), 4, 1),
        ((4, [1.0, 2.0, 3.0], 2), 0, 4),
        ((5, [1.0, 2.0, 3.0], None), 0, 5),
        ((6, [1.0, 2.0, 3.0], None), 0, 6),
        ((7, [1.0, 2.0, 3.0, 0.0], 1), 0, 7),
        ((8, [-1.0, -2.0, -3.0], 1), 0, 8),
        ((9, [1.0] * 5000, 1), 1, 9),
        ((10, [3.0] * 5000, 1), 1, 9),
        ((None, None, None), 0, None),
    ]
    for invalid_vector in (
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 3.0],
        [1.0, math.nan],
        [math.inf, 1.0],
    ):
        cases += [
            ((vec_id, invalid_vector, 1), 0, vec_id)
            for vec_id in (len(cases), len(cases) + 1)
        ]
    rows = collect_checked(
        link_embeddings(make_df(spark, [case[0] for case in cases], SCHEMA))
    )
    expected = Counter((row[0], *result) for row, *result in cases)
    assert tally(rows, "vec_id", "n_links", "component_id") == expected


def test_empty_table(spark):
    assert collect_checked(link_embeddings(make_df(spark, [], SCHEMA))) == []
