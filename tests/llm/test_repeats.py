import random
import re
from collections import Counter

import pytest

from govlake.llm.substrings.removal import remove_repeats
from tests.llm.support import collect_checked, make_documents, random_text


def brute_force(texts, length):
    """Yield the removed spans and remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    windows = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(window for text_windows in windows for window in text_windows)
    for text, text_windows in zip(texts, windows):
        removal_mask = bytearray(len(text))
        for i, window in enumerate(text_windows):
            if counts[window] > 1:
                removal_mask[i : i + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield spans, bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )


def assert_equals_brute_force(spark, rows, length, **options):
    actual = Counter(
        (
            row["doc_id"],
            tuple((s["start"], s["end"]) for s in row["repeated_spans"]),
            row["kept"],
        )
        for row in collect_checked(
            remove_repeats(make_documents(spark, rows), length=length, **options)
        )
    )
    expected = brute_force([text for _, text in rows], length)
    assert actual == Counter(
        (doc_id, *result) for (doc_id, _), result in zip(rows, expected)
    )


def test_edge_case_rows_at_production_window_length(spark):
    rng = random.Random(1)
    passage = random_text(rng, 120)
    long_text = random_text(rng, 30_000)
    intra_doc_repeat = random_text(rng, 70)
    exact_window = "".join(rng.choices("abcdef", k=400))
    texts = [
        None,
        "",
        "short",
        "short",
        long_text,
        f"{long_text[9000:15000]}!{long_text[15001:21000]}",
        f"{random_text(rng, 50)} {passage} {random_text(rng, 20)}",
        f"{passage}ä",
        f"{passage}ö",
        f"{intra_doc_repeat}|{random_text(rng, 30)}#{intra_doc_repeat}",
        f"<{exact_window}>",
        f"({exact_window})",
        f"<{exact_window.upper()[1:]}>",
        f"({exact_window.upper()[1:]})",
        "z" * 400,
        "y" * 401,
        "la " * 20_000,
        exact_window[::-1][:250],
        exact_window[::-1][250:],
        exact_window[::-1],
    ]
    duplicate_text = random_text(rng, 90)
    rows = [
        *enumerate(texts),
        (99, duplicate_text),
        (99, duplicate_text),
        (99, random_text(rng, 90)),
    ]
    assert_equals_brute_force(spark, [*rows, (None, f"x{passage}"), (None, None)], 400)


@pytest.mark.parametrize("options", [{"crowded_runs": 3}, {"memory_bytes": 1 << 17}])
def test_finds_frequent_passage_with_skew_splitting_or_disk_spill(spark, options):
    rng = random.Random(2)
    passage = random_text(rng, 14)
    texts = [
        random_text(rng, 8) + passage[n % 7 :] + random_text(rng, 8) for n in range(150)
    ]
    texts += ["".join(rng.choices(["ab" * 9, "a" * 20, "c"], k=20)) for _ in range(12)]
    assert_equals_brute_force(spark, list(enumerate(texts)), 64, **options)


def test_empty_table(spark):
    assert collect_checked(remove_repeats(make_documents(spark, []))) == []
