import random
import re
from collections import Counter

import numpy as np
import pytest

from govlake.llm.decontamination.passages import find_benchmark_passages
from govlake.llm.decontamination.wu_manber import Matcher
from tests.llm.support import (
    collect_checked,
    make_documents,
    make_df,
    random_text,
    tally,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(text, items, window_size):
    tokens = tokenize_words(text)
    hit_positions = set()
    hit_ids = set()
    for item_id, item_text in items:
        item_tokens = tokenize_words(item_text)
        width = min(len(item_tokens), window_size)
        ngrams = {
            item_tokens[i : i + width] for i in range(len(item_tokens) - width + 1)
        }
        for i in range(len(tokens) - width + 1 if width else 0):
            if tokens[i : i + width] in ngrams:
                hit_positions.update(range(i, i + width))
                hit_ids.add(item_id)
    return (
        len(tokens),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in hit_ids - {None}),
    )


@pytest.mark.parametrize("options", [{}, {"bytes_per_pass": 400}])
def test_matches_brute_force(spark, options):
    rng = random.Random(8)

    def make_repetitive_text(count):
        return " ".join(rng.choices(["a", "B,", "é"], k=count))

    question = random_text(rng, 30)
    items = [
        (item_id, make_repetitive_text(rng.choice([4, 7, 10, 14])))
        for item_id in range(12)
    ]
    items += [
        (100, question),
        (20, question),
        (20, "Solo"),
        (None, "two words"),
        (5, None),
        (6, "?"),
    ]
    question_words = question.split()
    texts = [make_repetitive_text(rng.randint(0, 300)) for _ in range(40)] + [
        None,
        "",
        "solo!",
        "É solos two-WORDS",
        "...".join(question_words[3:13]),
        " ".join(question_words[:9]),
        " ".join(question_words[9:18]),
        f"{random_text(rng, 30_000)} {question}",
    ]
    rows = [*enumerate(texts), (None, question), (1, question), (1, question)]
    benchmark = make_df(spark, items, BENCHMARK_SCHEMA)
    actual = collect_checked(
        find_benchmark_passages(make_documents(spark, rows), benchmark, **options)
    )
    assert tally(actual, "doc_id", "text") == Counter(rows)
    for row in actual:
        hit_positions = [
            i for span in row["hit_spans"] for i in range(span["start"], span["end"])
        ]
        assert (row["n_words"], hit_positions, row["hit_items"]) == brute_force(
            row["text"], items, 10
        )


def test_shift_table_skips_most_positions():
    rng = np.random.default_rng(0)
    patterns = rng.integers(0, 500, (300, 10))
    text = rng.integers(0, 500, 100_000)
    text[127:137], text[-10:] = patterns[5], patterns[9]
    matcher = Matcher.build(patterns)
    matches = {pair for batch in matcher.search(text) for pair in zip(*batch)}
    assert matches == {(127, 5), (99_990, 9)}
    assert len(matcher.stops(text)) < 500


def test_empty_tables(spark):
    one_row, no_rows = [(1, "some words")], []
    assert not collect_checked(
        find_benchmark_passages(
            make_documents(spark, no_rows), make_df(spark, one_row, BENCHMARK_SCHEMA)
        )
    )
    (row,) = collect_checked(
        find_benchmark_passages(
            make_documents(spark, one_row), make_df(spark, no_rows, BENCHMARK_SCHEMA)
        )
    )
    assert (row["n_words"], row["hit_spans"], row["hit_items"]) == (2, [], [])
