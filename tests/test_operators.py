"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from collections import deque
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from govlake.functions.times import add_seconds
from govlake.operators.dedupe import earliest_rows_per_key
from govlake.operators.graph import connected_components, reachable_pairs
from govlake.operators.joins import range_join, join_dimension
from govlake.operators.ordered import top_n, with_previous_value
from govlake.operators.salting import Salting
from govlake.operators.trailing import trailing_counts
from tests.support import (
    assert_same_rows,
    day,
    get_executed_plan,
    fetch_time,
    make_df,
    settings,
    collect_tuples,
)

EDGES_SCHEMA = "source string, target string"
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def generate_random_edges(node_count, edge_count):
    rng = random.Random(node_count)
    return [
        tuple(f"n{rng.randrange(node_count)}" for _ in "st") for _ in range(edge_count)
    ]


GRAPHS = {
    "empty": [],
    "only loops and nulls": [("a", "a"), ("a", None)],
    "long chain": list(pairwise(f"n{number:03d}" for number in range(70))),
    "cycle with shortcut": [*pairwise("abcdefghia"), ("b", "g"), ("b", "g")],
    "hub": [(f"in{n}", "hub") for n in range(9)]
    + [("hub", f"out{n}") for n in range(300)],
    "sparse": generate_random_edges(200, 150),
    "dense": generate_random_edges(25, 80),
}


def compute_shortest_distances(edges):
    adjacency = {}
    for source, target in edges:
        if target is not None:
            adjacency.setdefault(source, set()).add(target)
    distances = {}
    for start in adjacency:
        hops, queue = {start: 0}, deque([start])
        while queue:
            node = queue.popleft()
            for target in adjacency.get(node, set()) - hops.keys():
                hops[target] = hops[node] + 1
                queue.append(target)
        distances[start] = hops
    return distances


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_reachable_pairs_match_breadth_first_search(spark, edges):
    expected = [
        (s, t, n)
        for s, hops in compute_shortest_distances(edges).items()
        for t, n in hops.items()
        if n
    ]
    assert_same_rows(reachable_pairs(make_df(spark, EDGES_SCHEMA, edges)), expected)


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_connected_components_match_breadth_first_search(spark, edges):
    undirected_edges = [
        pair for edge in edges if None not in edge for pair in (edge, edge[::-1])
    ]
    expected = {
        tuple(sorted(hops))
        for hops in compute_shortest_distances(undirected_edges).values()
        if len(hops) > 1
    }
    nodes_by_component = {}
    for node, component in collect_tuples(
        connected_components(make_df(spark, EDGES_SCHEMA, edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert {tuple(sorted(nodes)) for nodes in nodes_by_component.values()} == expected
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("max_window_rows", [10, 10_000], ids=["sliced", "one window"])
@pytest.mark.parametrize("descending", [False, True])
def test_previous_value_carries_across_partitions_but_not_keys(
    spark, max_window_rows, descending
):
    rng = random.Random(4)
    keys = ["hot"] * 8 + ["a", "z", None]
    rows = [
        (rng.choice(keys), n, None if 150 < n < 450 or rng.random() < 0.5 else n)
        for n in range(600)
    ]
    latest_by_key, expected = {}, []
    for key, position, value in rows[::-1] if descending else rows:
        expected.append((key, position, value, latest_by_key.get(key)))
        latest_by_key[key] = latest_by_key.get(key) if value is None else value
    order_by = [F.desc("position") if descending else "position"]
    df = make_df(spark, "key string, position int, value int", rows)
    with settings(spark, NO_PARTITION_COALESCING):
        result_df = with_previous_value(
            df, "before", F.col("value"), ["key"], order_by, max_window_rows
        )
        assert_same_rows(result_df, expected)


def test_previous_value_is_null_exactly_once_for_duplicate_rows(spark):
    duplicates_df = spark.range(400, numPartitions=8).selectExpr(
        "'hot' AS key", "7 AS value"
    )
    with settings(spark, NO_PARTITION_COALESCING):
        result_df = with_previous_value(
            duplicates_df, "before", F.col("value"), ["key"], ["value"], 10
        )
        assert_same_rows(result_df.groupBy("before").count(), [(None, 1), (7, 399)])


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_distributes_hot_keys_and_matches_unsalted_join(spark, how):
    keys = ["hot"] * 40 + [None] * 20 + ["a", "a", "", "lonely"]
    left_df = make_df(
        spark, "key string, id int", [(key, n) for n, key in enumerate(keys)]
    )
    right_rows = [("hot", 1), ("hot", 1), ("a", 2), ("", 3), (None, 4)]
    right_df = make_df(spark, "key string, role int", right_rows)
    salting = Salting.measure(left_df, "key", spread_by=["id"], rows_per_salt=7)
    assert_same_rows(salting.salts.select("_down", "_across"), [(6, 1), (3, 1)])
    bucket_sizes_df = (
        salting.scatter(left_df, F.col("key"), "salt").groupBy("key", "salt").count()
    )
    assert max(size for (size,) in collect_tuples(bucket_sizes_df, "count")) < 15
    salted_df = join_dimension(
        left_df, right_df, "key", ["role"], salting=salting, how=how
    )
    assert_same_rows(salted_df, left_df.join(right_df, "key", how))


def test_salting_splits_all_hot_keys(spark):
    df = spark.range(100_000).selectExpr("id", "id % 200 AS key")
    salting = Salting.measure(df, "key", spread_by=["id"], rows_per_salt=100)
    bucket_sizes_df = (
        salting.scatter(df, F.col("key"), "salt").groupBy("key", "salt").count()
    )
    bucket_count, max_size, total_rows = bucket_sizes_df.selectExpr(
        "count(*)", "max(count)", "sum(count)"
    ).first()
    assert (bucket_count, total_rows) == (1000, 100_000) and max_size < 150


@pytest.mark.parametrize(("count", "partner_count"), [(300, 300), (2, 45_000)])
def test_salting_splits_hot_key_by_join_output_size(spark, count, partner_count):
    left_df = spark.range(count).selectExpr("id", "'hub' AS key")
    right_df = spark.range(partner_count).selectExpr("id AS other", "'hub' AS key")
    salting = Salting.measure(
        left_df, "key", ["id"], partners=right_df, rows_per_salt=500
    )
    joined_df = join_dimension(
        left_df, right_df, "key", ["other"], salting=salting, how="inner"
    )
    joined_rows = collect_tuples(
        joined_df.select("id", "other", F.spark_partition_id())
    )
    assert len(joined_rows) == len({row[:2] for row in joined_rows}) == 90_000
    assert (
        max(Counter(partition_id for *_, partition_id in joined_rows).values())
        < 90_000 / 4
    )


@pytest.mark.parametrize("slot_seconds", [7, 60, 3600])
def test_range_join_matches_nested_loop_join(spark, slot_seconds):
    rng = random.Random(slot_seconds)

    def generate_timestamped_rows(count):
        offsets = rng.choices(range(-300, 300, 10), k=count)
        times = [fetch_time(1) + timedelta(seconds=offset) for offset in offsets]
        return [(rng.choice(["a", "b", None]), time) for time in [*times, None]]

    intervals = generate_timestamped_rows(20)
    events = generate_timestamped_rows(100)
    expected = [
        (key, start, time)
        for key, start in intervals
        for event_key, time in events
        if key
        and key == event_key
        and start
        and time
        and 0 <= (time - start).total_seconds() <= 60
    ]
    joined_df = range_join(
        make_df(spark, "key string, start timestamp", intervals),
        make_df(spark, "key string, time timestamp", events),
        "key",
        start=F.col("start"),
        end=add_seconds("start", 60),
        time="time",
        slot_seconds=slot_seconds,
    )
    assert_same_rows(joined_df, expected)


@pytest.mark.parametrize("window_seconds", [100, 1000])
def test_trailing_counts_match_brute_force_lookback(spark, window_seconds):
    rng = random.Random(window_seconds)
    times = [fetch_time(1) + timedelta(seconds=offset) for offset in range(0, 4000, 50)]

    def generate_timestamped_rows(count):
        keys = rng.choices(["a", "a", "b", None], k=count)
        return list(zip(keys, rng.choices([*times, None], k=count), strict=True))

    probes = [*generate_timestamped_rows(60), ("quiet", times[9]), ("a", None)]
    events = [(*row, f"e{rng.randrange(40)}") for row in generate_timestamped_rows(200)]
    window = timedelta(seconds=window_seconds)
    expected = []
    for key, end in probes:
        key_events = [
            (time, event_id)
            for event_key, time, event_id in events
            if key and key == event_key and time
        ]
        window_events = [
            (time, event_id)
            for time, event_id in key_events
            if end and end - window <= time < end
        ]
        expected.append(
            (
                key,
                end,
                len({event_id for _, event_id in window_events}),
                max(window_events, default=[None])[0],
            )
        )
    counts_df = trailing_counts(
        make_df(spark, "key string, time timestamp", probes),
        make_df(spark, "key string, time timestamp, event_id string", events * 2),
        "key",
        window_seconds,
    )
    assert_same_rows(counts_df, expected)


def test_as_of_join_uses_half_open_validity_intervals(spark):
    versions_df = make_df(
        spark,
        "key string, name string, valid_from date, valid_to date",
        [
            ("k", "first", day(2), day(4)),
            ("k", "brief", day(4), day(4)),
            ("k", "last", day(4), None),
            (None, "nobody", day(1), None),
        ],
    )
    expected = [
        ("k", day(1), None),
        ("k", day(2), "first"),
        ("k", day(4), "last"),
        ("k", None, None),
        (None, day(4), None),
    ]
    df = make_df(spark, "key string, day date", [row[:2] for row in expected])
    assert_same_rows(
        join_dimension(df, versions_df, "key", ["name"], as_of="day"), expected
    )


def test_earliest_rows_per_key_keeps_ties_and_skips_known_keys(spark):
    df = make_df(
        spark,
        "time int, key string",
        [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (1, "c")],
    )
    known_keys_df = make_df(spark, "key string", [("c",), ("c",)])
    assert_same_rows(
        earliest_rows_per_key(df, "key", "time", known_keys_df),
        [(1, "a"), (1, "a"), (2, "b")],
    )


@pytest.mark.parametrize("max_window_rows", [3, 1000])
def test_earliest_rows_per_key_returns_same_rows_with_and_without_hot_keys(
    spark, max_window_rows
):
    rng = random.Random(5)
    times, keys = [None, 1, 2, 3], [None, *"abcdefgh"]
    rows = [(rng.choice(times), rng.choice(keys), n % 3) for n in range(120)]
    eligible_rows = [row for row in rows if row[0] and row[1] not in (None, "c")]
    expected = [
        row
        for row in eligible_rows
        if row[0] == min(t for t, key, _ in eligible_rows if key == row[1])
    ]
    df = make_df(spark, "time int, key string, value int", rows)
    known_keys_df = make_df(spark, "key string", [("c",), (None,)])
    earliest_df = earliest_rows_per_key(
        df, "key", "time", known_keys_df, max_window_rows
    )
    assert_same_rows(earliest_df, expected)
    assert ("Window" in get_executed_plan(earliest_df)) == (max_window_rows == 1000)


def test_earliest_rows_per_key_shuffles_once_without_hot_keys(spark):
    df = spark.range(100, numPartitions=4).selectExpr("id % 10 AS key", "id AS time")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            get_executed_plan(earliest_rows_per_key(df, "key", "time")).count(
                "Exchange"
            )
            == 1
        )


def test_top_n_returns_ranked_rows(spark):
    assert collect_tuples(top_n(spark.range(100), [F.desc("id")], 3)) == [
        (1, 99),
        (2, 98),
        (3, 97),
    ]
