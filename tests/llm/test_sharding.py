import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from govlake.llm.settings import stored_size
from govlake.llm.sharding import shard_by_size
from tests.llm.support import collect_checked, make_documents, random_text, tally


def shard_and_validate(spark, rows, num_shards):
    """Return the sharded rows, asserting all rows are preserved and slots are contiguous."""
    options = {
        "size": stored_size("text"),
        "group": F.col("text"),
        "identity": F.col("doc_id"),
    }
    sharded_rows = collect_checked(
        shard_by_size(make_documents(spark, rows), num_shards, **options)
    )
    assert tally(sharded_rows, "doc_id", "text") == Counter(rows)
    slots_by_shard = defaultdict(list)
    for row in sharded_rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sharded_rows


def assert_balanced(sharded_rows, num_shards):
    sizes = [len((row["text"] or "").encode()) + 16 for row in sharded_rows]
    shard_totals = Counter()
    for row, size in zip(sharded_rows, sizes):
        shard_totals[row["shard"]] += size
    target_size = sum(sizes) / num_shards
    assert all(
        abs(shard_totals[n] - target_size) <= max(0.01 * target_size, max(sizes))
        for n in range(num_shards)
    )


def make_corpus(count):
    rng = random.Random(6)
    return [(doc_id, random_text(rng, rng.randint(1, 30))) for doc_id in range(count)]


def test_balances_shards_and_colocates_identical_texts(spark):
    rows = make_corpus(5000)
    rows += [(doc_id + 10_000, text) for doc_id, text in rows] + [
        (None, None),
        (-1, ""),
        rows[0],
    ]
    sharded_rows = shard_and_validate(spark, rows, 3)
    assert_balanced(sharded_rows, 3)
    assert len(tally(sharded_rows, "text", "shard")) == len(tally(sharded_rows, "text"))


def test_shard_assignment_is_independent_of_partitioning(spark):
    rows = make_corpus(2000)
    baseline = shard_and_validate(spark, rows, 5)
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 37)
    columns = ("doc_id", "shard", "slot")
    assert tally(shard_and_validate(other_session, rows[::-1], 5), *columns) == tally(
        baseline, *columns
    )


def test_spreads_skewed_text_and_duplicate_rows_across_shards(spark):
    rows = (
        make_corpus(1000)
        + [(n, "same " * 20) for n in range(1000)]
        + [(7, "again " * 20)] * 1000
    )
    assert_balanced(shard_and_validate(spark, rows, 20), 20)


def test_fewer_rows_than_shards_with_oversized_row(spark):
    assert_balanced(
        shard_and_validate(spark, [(1, "x" * 1_000_000), (2, "b"), (3, None)], 40), 40
    )


def test_empty_table(spark):
    assert shard_and_validate(spark, [], 4) == []
