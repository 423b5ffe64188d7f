"""Tests for audit event deduplication and item enrichment. All events are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from govlake.layers import silver
from govlake.operators.salting import ROWS_PER_SALT
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    fetch_time,
    make_df,
    settings,
    collect_tuples,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
EVENTS_SCHEMA = """
    event_id string, object_id string, result_status string, raw_json string,
    ingestion_ts timestamp"""


@pytest.fixture(scope="module")
def items(spark):
    schema = (
        "item_id string, item_type string, workspace_name string, is_current boolean"
    )
    rows = [
        ("a", "Report", "Old", False),
        ("a", "Report", "Sales", True),
        ("b", "App", "HR", True),
    ]
    return make_df(spark, schema, rows)


def generate_events(
    spark, num_rows, event_id_expr="string(id)", object_id_expr="string(id % 97)"
):
    return spark.range(num_rows, numPartitions=4).selectExpr(
        f"{event_id_expr} AS event_id",
        f"{object_id_expr} AS object_id",
        "'Succeeded' AS result_status",
        "'{}' AS raw_json",
        "timestamp_seconds(id % 3) AS ingestion_ts",
    )


def test_events_and_items_are_each_shuffled_and_sorted_once(spark, items):
    with settings(spark, NO_BROADCAST):
        plan = get_executed_plan(
            silver.activity_events(generate_events(spark, 500), items)
        )
    assert (plan.count("Exchange"), plan.count("Sort [")) == (2, 2)


def test_deduplication_keeps_earliest_record_regardless_of_object_id(spark, items):
    rows = [
        ("again", "a", "Failed", "first", fetch_time(1)),
        ("again", "a", "Failed", "first", fetch_time(1)),
        ("again", "a", "Succeeded", "later", fetch_time(2)),
        ("moved", "a", None, "later", fetch_time(2)),
        ("moved", "b", None, "first", fetch_time(1)),
        ("named late", None, "ok", "first", fetch_time(1)),
        ("named late", "a", "ok", "later", fetch_time(2)),
        ("emptied", None, "ok", "first", fetch_time(1)),
        ("emptied", "", "ok", "later", fetch_time(2)),
        ("unknown", "A", "ok", "first", fetch_time(2)),
        (None, "a", "ok", "later", fetch_time(3)),
        (None, "b", "ok", "first", fetch_time(2)),
    ]
    events_df = silver.activity_events(make_df(spark, EVENTS_SCHEMA, rows), items)
    assert_same_rows(
        events_df.select(
            "event_id", "raw_json", "item_type", "workspace_name", "is_failure"
        ),
        [
            ("again", "first", "Report", "Sales", True),
            ("moved", "first", "App", "HR", None),
            ("named late", "first", None, None, False),
            ("emptied", "first", None, None, False),
            ("unknown", "first", None, None, False),
            (None, "first", "App", "HR", False),
        ],
    )


def test_skewed_item_is_salted_and_skewed_event_is_deduplicated(spark, items):
    num_distinct = 6 * ROWS_PER_SALT
    event_id_expr = f"IF(id < {2 * num_distinct}, string(id DIV 2), 'hot')"
    bronze_df = generate_events(
        spark, 2 * num_distinct + ROWS_PER_SALT + 1, event_id_expr, "'a'"
    )
    with settings(spark, NO_BROADCAST):
        events_df = silver.activity_events(bronze_df, items)
        counts_df = events_df.groupBy(F.spark_partition_id()).agg(
            F.count("item_type").alias("rows")
        )
        partition_sizes = [
            num_rows for (num_rows,) in collect_tuples(counts_df, "rows")
        ]
    assert sum(partition_sizes) == num_distinct + 1
    assert max(partition_sizes) < num_distinct / 2


def test_partition_count_scales_with_event_count(spark, items, monkeypatch):
    monkeypatch.setattr(silver, "EVENTS_PER_TASK", 10)
    num_events = 25 * spark.sparkContext.defaultParallelism
    events_df = silver.activity_events(generate_events(spark, num_events), items)
    assert events_df.rdd.getNumPartitions() == math.ceil(num_events / 10)
