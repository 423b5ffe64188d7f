"""Language identification tests on two synthetic families, each with two near-identical alphabets."""

import random

import pytest

from govlake.llm.language.identification import identify_languages, train_language_model
from tests.llm.support import collect_checked, make_df, tally, words

SCHEMA = "text string, lang string, score string"
ALPHABETS = {"north": "aeioklmnst" * 3 + "åø", "south": "aeioklmnst" * 3 + "ñç"}
ALPHABETS |= {"east": "абвгдежзик" * 3 + "ыэ", "west": "абвгдежзик" * 3 + "їє"}


def make_examples(seed, count):
    rng = random.Random(seed)
    return [
        (" ".join(words(rng, 40, alphabet)), lang, "stale")
        for lang, alphabet in ALPHABETS.items()
        for _ in range(count * (5 if lang == "north" else 1))
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, "north", None),
        ("123", "digits", None),
        ("unlabelled", None, None),
    ]
    return train_language_model(
        make_df(spark, make_examples(1, 60) * 2 + invalid_rows, SCHEMA),
        per_language=100,
    )


def test_learns_language_families(model):
    assert sorted(map(sorted, model.families)) == [["east", "west"], ["north", "south"]]


def test_held_out_accuracy(spark, model):
    rows = collect_checked(
        identify_languages(make_df(spark, make_examples(2, 40), SCHEMA), model)
    )
    assert all(
        row["lang_pred"] == row["lang"] and 0 < row["score"] <= 1 for row in rows
    )


def test_edge_case_texts(spark, model):
    rng = random.Random(3)
    north_text, west_text = (
        " ".join(words(rng, 2000, ALPHABETS[lang])) for lang in ("north", "west")
    )
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 + 3 … ²", "und"),
        (west_text.upper(), "west"),
    ] * 2
    cases.append((north_text + f" {west_text}" * 40, "west"))
    df = make_df(
        spark, [(*case, None) for case in [*cases, ("漢字だけ", "other")]], SCHEMA
    )
    rows = collect_checked(identify_languages(df, model))
    assert len(rows) == len(cases) + 1
    for row in rows:
        if row["lang"] == "other":
            assert row["lang_pred"] in ALPHABETS and row["score"] < 0.1
        else:
            assert row["lang_pred"] == row["lang"]
            assert (row["score"] == 0) == (row["lang"] == "und")


def test_explicit_families_and_max_languages(spark):
    df = make_df(spark, make_examples(1, 10), SCHEMA)
    custom_model = train_language_model(
        df, families={"east": "slavic", "west": "slavic"}
    )
    assert custom_model.families == [["east", "west"], ["north"], ["south"]]
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(df, max_languages=3)


def test_single_language_and_empty_table(spark, model):
    single_lang_df = make_df(spark, [("a", "only", None)], SCHEMA)
    empty_df = make_df(spark, [], SCHEMA)
    for train_df, expected in (
        (single_lang_df, ("only", 1.0)),
        (empty_df, ("und", 0.0)),
    ):
        rows = collect_checked(
            identify_languages(single_lang_df, train_language_model(train_df))
        )
        assert tally(rows, "lang_pred", "score") == {expected: 1}
    assert collect_checked(identify_languages(empty_df, model)) == []
