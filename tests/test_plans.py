"""Tests for the physical plan properties required to run at scale."""

import re
import threading

import pytest
from pyspark.sql import DataFrameWriter

from govlake.layers import silver
from govlake.plans.catalog import TABLES
from govlake.plans.daily import run_daily
from govlake.plans.lakehouse import Lakehouse, open_tables
from govlake.queries import expected
from govlake.queries.defaults import RUN_DATE
from govlake.queries.index import REPORTS, entry_points
from govlake.sources.feeds import FeedFolder
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    expected_result,
    settings,
    run_checks_concurrently,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|Broadcast|Python|Pandas"
)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sample_folder):
    return open_tables(spark, sample_folder, RUN_DATE)


@pytest.fixture(scope="module")
def all_stages():
    """Yield a helper that builds a DataFrame and returns it with its plan and all intermediate write plans."""
    captured = threading.local()
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args):
        getattr(captured, "plans", []).append(get_physical_plan(writer._df))
        original_write(writer, *args)

    def build_with_plans(build_df):
        captured.plans = []
        result_df = build_df()
        return result_df, "\n".join([*captured.plans, get_physical_plan(result_df)])

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        yield build_with_plans


@pytest.mark.parametrize("name", TABLES)
def test_tables_require_no_broadcast_cross_join_or_python_udf(
    spark, tables, all_stages, name
):
    with settings(spark, NO_BROADCAST):
        assert not UNSCALABLE_OPERATOR_PATTERN.search(
            all_stages(lambda: tables[name].select("*"))[1]
        )


@pytest.fixture(scope="module")
def runs_without_broadcast(spark, unruly_folder, all_stages, request):
    def check(name):
        result_df, plans = all_stages(
            lambda: entry_points(REPORTS)[name](spark, unruly_folder)
        )
        assert not UNSCALABLE_OPERATOR_PATTERN.search(plans)
        if name in expected.definitions():
            assert_same_rows(result_df, expected_result(unruly_folder, name))

    with settings(spark, {**NO_BROADCAST, "spark.sql.ansi.enabled": False}):
        return run_checks_concurrently(request, check)


def test_events_are_partially_deduplicated_before_single_shuffle(tables):
    plan = get_physical_plan(tables["fact_activity"])
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_scans_prune_unused_columns(spark, tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(tables["dim_user"].select("*"))
    assert (
        "ReadSchema: struct<event_id:string,ingestion_ts:timestamp,user_id:string>"
        in plan
    )


@pytest.mark.parametrize(
    "name",
    ["bronze_item_users", "bronze_workspace_roles", "bronze_job_history", "job_runs"],
)
def test_json_bodies_are_parsed_once(spark, sample_folder, all_stages, name):
    assert (
        all_stages(lambda: open_tables(spark, sample_folder)[name])[1].count(
            "from_json"
        )
        == 1
    )


def test_audit_event_json_is_shuffled_once(spark, tables):
    def count_json_shuffles(node):
        is_json_shuffle = (
            node.nodeName() == "Exchange" and "raw_json" in node.schema().toDDL()
        )
        children = node.children()
        return is_json_shuffle + sum(
            count_json_shuffles(children.apply(n)) for n in range(children.size())
        )

    with settings(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": False}):
        events_df = silver.activity_events(
            tables["bronze_activity_events"], tables["placed_items"]
        )
        assert count_json_shuffles(events_df._jdf.queryExecution().executedPlan()) == 1


def test_date_filter_prunes_log_table_partitions(spark, unruly_folder, tmp_path):
    lakehouse = Lakehouse(spark, str(tmp_path))
    run_daily(FeedFolder(spark, unruly_folder), lakehouse, only=["bronze_item_metrics"])
    filtered_df = lakehouse.read("bronze_item_metrics").where(
        f"ingestion_date = '{RUN_DATE}'"
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*ingestion_date", get_physical_plan(filtered_df)
    )


def test_audit_records_are_sorted_by_day_before_json_serialization(
    spark, unruly_folder, all_stages, tmp_path
):
    name = "bronze_activity_events"
    target = Lakehouse(spark, str(tmp_path)).table(name)

    def load_table():
        TABLES[name].load(open_tables(spark, unruly_folder), target)
        return target.read()

    assert re.search(r"AS raw_json.*\n.*Sort \[", all_stages(load_table)[1])


def test_history_referenced_three_times_is_scanned_once(spark, sample_folder):
    plan = get_executed_plan(entry_points()["refresh_kpis"](spark, sample_folder))
    assert len(re.findall(r"FileScan parquet \[item_id.*display_name", plan)) == 1


def test_lookup_against_derived_dimension_uses_skew_join(spark, tables):
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 'hot', string(id)) AS item_id", "md5(string(id)) AS payload"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, {**NO_BROADCAST, **skew_join_conf}):
        items_df = tables["bronze_items"].selectExpr("*", "NULL AS workspace_name")
        assert "SortMergeJoin(skew=true)" in get_executed_plan(
            silver.with_item_names(facts_df, items_df)
        )
