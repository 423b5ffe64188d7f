import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from govlake.llm.jaccard.groups import group_similar_sets
from govlake.llm.jaccard.join import drop_near_duplicates, link_near_duplicates
from govlake.llm.jaccard.matrix import find_cross_family_edges
from govlake.llm.jaccard.screening import build_token_sets
from govlake.llm.jaccard.sets import Threshold
from tests.llm.support import (
    collect_checked,
    make_documents,
    min_id_per_component,
    random_text,
    tally,
    words,
)


def brute_force(rows):
    """Return the expected document ID, shingle count and component ID for each row."""
    tokenized = [tuple((text or "").encode().lower().split()) for _, text in rows]
    shingles = [
        {tokens[i : i + 5] for i in range(max(len(tokens) - 4, 1))} - {()}
        for tokens in tokenized
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    ids = [doc_id for doc_id, _ in rows]
    return list(zip(ids, map(len, shingles), min_id_per_component(ids, edges)))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(9)

    def mutate(original, num_edits):
        tokens = list(original)
        for i in rng.sample(range(len(tokens)), num_edits):
            tokens[i] = rng.choice(["one", "other"])
        return " ".join(tokens)

    base_words, chain_words, boundary_words, long_doc_words = (
        words(rng, count) for count in (100, 400, 104, 20_000)
    )
    passage = random_text(rng, 40)
    texts = [mutate(base_words, rng.randint(1, 4)) for _ in range(150)]
    texts += [" ".join(chain_words[i : i + 80]) for i in range(0, 320, 8)]
    texts += [f"{passage} {random_text(rng, rng.randint(1, 30))}" for _ in range(60)]
    for _ in range(60):
        original = words(rng, rng.randint(20, 90))
        texts += [" ".join(original), mutate(original, rng.randint(1, 3))]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:79]),
        " ".join(boundary_words[26:]),
    ]
    texts += [
        " ".join(long_doc_words),
        mutate(long_doc_words, 300),
        None,
        "",
        " \n",
        "",
        "A b",
        "a\tB ",
        "É",
        "é",
    ]
    texts += ["la " * 5, "la " * 500, "la " * 4, "a\u00a0b"]
    rng.shuffle(texts)
    duplicate_text = random_text(rng, 30)
    null_id_text = random_text(rng, 30)
    return [
        *enumerate(texts),
        (900, duplicate_text),
        (900, duplicate_text),
        (None, duplicate_text),
        (None, null_id_text),
    ]


@pytest.mark.parametrize("group_sets", [3, 256])
def test_matches_brute_force(spark, corpus, group_sets):
    rows = collect_checked(
        link_near_duplicates(make_documents(spark, corpus), group_sets=group_sets)
    )
    assert tally(rows, "doc_id", "n_shingles", "component_id") == Counter(
        brute_force(corpus)
    )


def test_keeps_one_row_per_component(spark, corpus):
    deduplicated = collect_checked(drop_near_duplicates(make_documents(spark, corpus)))
    assert tally(deduplicated, "doc_id") == Counter(
        {(min_id,) for *_, min_id in brute_force(corpus)}
    )


def test_large_component_forms_one_family_with_bounded_group_size(spark):
    base_text = random_text(random.Random(1), 200)
    texts = spark.range(3000).select(
        "id", F.concat(F.lit(f"{base_text} "), "id").cast("binary").alias("text")
    )
    groups = group_similar_sets(
        build_token_sets(texts, 5, Threshold(75)), Threshold(75), group_sets=100
    )
    num_families, max_group_size, num_links = groups.select(
        F.count_distinct("family"), F.max(F.size("members")), F.sum(F.size("links"))
    ).first()
    assert num_families == 1 and max_group_size < 150 and num_links < 3100
    assert find_cross_family_edges(groups, Threshold(75)).isEmpty()


def test_empty_table(spark):
    assert collect_checked(link_near_duplicates(make_documents(spark, []))) == []
