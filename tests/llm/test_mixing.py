import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from govlake.llm.mixing.mixer import Recipe, mix, plan_mix, word_count
from govlake.llm.mixing.splitting import hypergeometric, split_quotas
from govlake.llm.mixing.targets import (
    weights_by_name,
    round_robin_weights,
    with_targets,
)
from tests.llm.support import collect_checked, make_df, tally

SCHEMA = "doc_id long, text string, source string"
RECIPE = Recipe(round_robin_weights([5, 2, 1]), block_size=200, shard_size=3000)


def columns():
    return {
        "source": F.col("source"),
        "size": word_count("text"),
        "identity": F.col("doc_id"),
    }


def expected_capped_targets(sizes, weights, max_epochs=3):
    """Compute targets by capping them and redistributing the excess until none exceeds its cap."""
    capped = {}
    while True:
        uncapped_weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        newly_capped = {
            name: max_epochs * sizes[name]
            for name in uncapped_weights
            if targets[name] > max_epochs * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    sources = (
        ["hot"] * 600
        + ["Zebra"] * 5
        + ["é"] * 150
        + [None] * 80
        + ["b"] * 200
        + [""] * 60
    )
    rows = [
        (n, "word\t" * rng.randint(1, 40), source) for n, source in enumerate(sources)
    ]
    edge_cases = [
        (None, "no id", "b"),
        (-1, None, "b"),
        (-2, "", "blank"),
        (-3, "a\u00a0b c\n", "é"),
    ]
    return [*rows, *edge_cases, *[rows[0]] * 50]


def test_plan_approximates_source_targets_and_mix_matches_plan(spark, corpus):
    rows = collect_checked(
        plan_mix(make_df(spark, corpus, SCHEMA), RECIPE, **columns())
    )
    assert tally(rows, "doc_id", "text", "source") == Counter(corpus)
    sizes = Counter()
    sampled_sizes = Counter()
    copy_counts = defaultdict(set)
    draws = Counter()
    for row in rows:
        size = len((row["text"] or "").encode().split())
        sizes[row["source"]] += size
        sampled_sizes[row["source"]] += size * len(row["draws"])
        copy_counts[row["source"]].add(len(row["draws"]))
        draws[(row["doc_id"],)] += len(row["draws"])
    source_order = ["", "Zebra", "b", "blank", "hot", "é", None]
    targets = expected_capped_targets(
        sizes, dict(zip(source_order, [5, 2, 1, 5, 2, 1, 5]))
    )
    for row in rows:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= 20
        assert max(copy_counts[source]) <= min(3, min(copy_counts[source]) + 1)

    mixed = mix(make_df(spark, corpus[::-1], SCHEMA), RECIPE, **columns())
    assert "Python" not in mixed._jdf.queryExecution().executedPlan().toString()
    assert tally(collect_checked(mixed), "doc_id") == +draws


def test_one_shard_per_partition_when_counts_match(spark):
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = make_df(
        spark, [(n, "word", "a") for n in range(1000 * num_partitions)], SCHEMA
    )
    mixed = mix(
        df,
        Recipe(round_robin_weights([1]), block_size=20, shard_size=1000),
        **columns(),
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in mixed.select(F.spark_partition_id()).collect()
    )
    assert list(partition_sizes.values()) == pytest.approx(
        [1000] * num_partitions, rel=0.15
    )


def test_very_long_text_is_not_split(spark):
    df = make_df(spark, [(1, "w " * 300_000, "a")], SCHEMA)
    (row,) = collect_checked(
        plan_mix(df, Recipe(round_robin_weights([1]), share=2), **columns())
    )
    assert (row["source_size"], [draw["epoch"] for draw in row["draws"]]) == (
        300_000,
        [0, 1],
    )


def test_named_weights_and_infeasible_share(spark):
    sources = make_df(
        spark, [("a", 10), ("b", 100), (None, 50)], "source string, source_size long"
    )
    for share, expected in ((0.5, {"a": 20, "b": 60}), (9, {"a": 20, "b": 200})):
        rows = with_targets(
            sources, weights_by_name({"a": 1, "b": 1}), share, max_epochs=2
        ).collect()
        assert {row.source: row.target for row in rows} == {**expected, None: 0}


def test_splits_quotas_exactly_and_evenly(spark):
    quotas = {0: 100_000, 1: 1, 2: 777, 3: 50_000}
    df = spark.createDataFrame(list(quotas.items()), "number int, count long")
    offsets, shard_totals = Counter(), Counter()
    for row in split_quotas(df, 101, seed=1).orderBy("first").collect():
        assert row["first"] == offsets[row.number]
        offsets[row.number] += row["count"]
        shard_totals[row.shard] += row["count"]
        assert row.number != 0 or abs(row["count"] - 990) < 100
    assert offsets == quotas
    assert sorted(shard_totals) == list(range(101))
    assert set(shard_totals.values()) == {1492, 1493}


def test_samples_follow_hypergeometric_distribution(spark):
    params = (F.lit(value).cast("long") for value in (30, 12, 22))
    counts = dict(
        spark.range(20_000)
        .groupBy(hypergeometric(*params, F.col("id")))
        .count()
        .collect()
    )
    assert set(counts) <= set(range(4, 13))
    for successes in range(4, 13):
        probability = (
            math.comb(12, successes) * math.comb(18, 22 - successes) / math.comb(30, 22)
        )
        assert counts.get(successes, 0) / 20_000 == pytest.approx(
            probability, abs=0.012
        )


def test_raises_when_max_sources_exceeded(spark, corpus):
    with pytest.raises(ValueError, match="max_sources"):
        plan_mix(
            make_df(spark, corpus, SCHEMA),
            Recipe(round_robin_weights([1]), max_sources=3),
            **columns(),
        )


def test_empty_table(spark):
    assert collect_checked(mix(make_df(spark, [], SCHEMA), RECIPE, **columns())) == []
