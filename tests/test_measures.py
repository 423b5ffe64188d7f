"""Test measures with groupings, filters and optional relationships against hand-written SQL."""

import pytest
from govlake.measures.evaluation import evaluate
from govlake.measures.relationships import RELATIONSHIPS
from govlake.plans.daily import run_daily
from govlake.plans.lakehouse import Lakehouse, open_tables
from govlake.queries.defaults import RUN_DATE
from govlake.queries.measures import measure_query
from govlake.sources.feeds import FeedFolder
from tests.support import records, collect_tuples

CASES = {
    "filter two dimensions away": (
        {
            "measures": ["total_refreshes"],
            "by": ["dim_item.item_type"],
            "where": {"dim_capacity": "capacity_id != 'c0'"},
        },
        """SELECT item_type, count(*) AS total_refreshes
           FROM fact_refresh JOIN dim_item USING (item_id) JOIN dim_workspace USING (workspace_id)
           JOIN dim_capacity USING (capacity_id) WHERE capacity_id != 'c0' GROUP BY ALL""",
    ),
    "two facts do not multiply each other": (
        {
            "measures": ["total_refreshes", "total_cu_item_trend"],
            "by": ["dim_item.state"],
        },
        """SELECT state, count(refresh_id) AS total_refreshes, sum(sum_cu) AS total_cu_item_trend
           FROM (SELECT item_id, refresh_id FROM fact_refresh
                 UNION ALL BY NAME SELECT item_id, sum_cu FROM fact_capacity_consumption)
           LEFT JOIN dim_item USING (item_id) GROUP BY ALL""",
    ),
    "the calendar does not reach the item trend": (
        {
            "measures": ["total_cu_item_trend", "total_cu_item_by_date"],
            "where": {"dim_date": "month = 3"},
        },
        """SELECT sum(sum_cu) AS total_cu_item_trend,
                  sum(sum_cu) FILTER (month(date_id) = 3) AS total_cu_item_by_date
           FROM fact_capacity_consumption""",
    ),
    "an unreached measure repeats": (
        {"measures": ["total_refreshes"], "by": ["dim_date.year_month"]},
        """SELECT DISTINCT year_month, (SELECT count(*) FROM fact_refresh) AS total_refreshes
           FROM dim_date""",
    ),
    "a partly reached measure repeats within its group": (
        {
            "measures": ["total_refreshes", "total_items"],
            "by": ["dim_item.item_id", "fact_refresh.status"],
        },
        """SELECT i.item_id, status, count(*) AS total_refreshes,
                  count(DISTINCT i.item_id) AS total_items
           FROM fact_refresh r LEFT JOIN dim_item i ON i.item_id = r.item_id GROUP BY ALL""",
    ),
    "unrelated dimensions combine freely": (
        {
            "measures": ["total_refreshes"],
            "by": ["dim_item.item_type", "dim_date.year_month"],
        },
        """SELECT item_type, year_month, count(refresh_id) AS total_refreshes
           FROM fact_refresh FULL JOIN dim_item USING (item_id)
           CROSS JOIN (SELECT DISTINCT year_month FROM dim_date) GROUP BY ALL""",
    ),
    "an optional link relates them": (
        {
            "measures": ["total_refreshes"],
            "by": ["dim_item.item_type", "dim_date.year_month"],
            "links": ["fact_refresh.date_id"],
        },
        """SELECT item_type, year_month, count(*) AS total_refreshes
           FROM fact_refresh LEFT JOIN dim_item USING (item_id) LEFT JOIN dim_date USING (date_id)
           GROUP BY ALL""",
    ),
    "an optional date link": (
        {
            "measures": ["failed_refreshes"],
            "by": ["dim_date.day_name"],
            "links": ["fact_refresh.date_id"],
        },
        """SELECT day_name, count(*) FILTER (is_failure) AS failed_refreshes
           FROM fact_refresh LEFT JOIN dim_date USING (date_id) GROUP BY ALL""",
    ),
    "the workspace of the item": (
        {"measures": ["distinct_publishers"], "by": ["dim_workspace.workspace_id"]},
        """SELECT w.workspace_id, count(DISTINCT [user_id]) AS distinct_publishers
           FROM fact_activity LEFT JOIN dim_item i USING (item_id)
           LEFT JOIN dim_workspace w ON w.workspace_id = i.workspace_id GROUP BY ALL""",
    ),
    "the workspace of the event": (
        {
            "measures": ["distinct_publishers"],
            "by": ["dim_workspace.state", "dim_item.state", "dim_date.date_id"],
            "where": {"dim_user": "user_email LIKE '%@%'"},
            "links": ["fact_activity.workspace_id"],
        },
        """SELECT w.state AS dim_workspace_state, i.state AS dim_item_state, date_id,
                  count(DISTINCT user_id) AS distinct_publishers
           FROM fact_activity a LEFT JOIN dim_item i USING (item_id)
           LEFT JOIN dim_workspace w ON w.workspace_id = a.workspace_id
           WHERE user_id LIKE '%@%' GROUP BY ALL""",
    ),
    "a shared sku counts once per group and once in the total": (
        {
            "measures": ["total_cu"],
            "by": ["dim_capacity.capacity_id"],
            "where": {"dim_capacity": "state = 'Active'"},
            "links": ["fact_capacity_utilization.sku"],
            "with_total": True,
        },
        """SELECT false AS is_total, capacity_id, sum(sum_cu) AS total_cu
           FROM fact_capacity_utilization JOIN dim_capacity USING (sku)
           WHERE state = 'Active' GROUP BY ALL
           UNION ALL SELECT true, NULL, sum(sum_cu) FROM fact_capacity_utilization
           WHERE sku IN (SELECT sku FROM dim_capacity WHERE state = 'Active')""",
    ),
    "the last refresh of the group and of the selection": (
        {
            "measures": ["days_since_refresh", "days_since_any_refresh"],
            "by": ["fact_refresh.item_id"],
            "where": {"fact_refresh": "refresh_type = 'Scheduled'"},
        },
        """SELECT item_id,
                  min(DATE '2025-04-13' - end_time::DATE) FILTER (is_failure IS NOT true)
                      AS days_since_refresh,
                  min(days_since_refresh) OVER () AS days_since_any_refresh
           FROM fact_refresh WHERE refresh_type = 'Scheduled' GROUP BY item_id""",
    ),
}


@pytest.fixture(scope="module", params=["sample_folder", "unruly_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def star(spark, folder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("star"))
    table_names = {
        table
        for relationship in RELATIONSHIPS
        for table in (relationship.table, relationship.dimension)
    }
    run_daily(
        FeedFolder(spark, folder), Lakehouse(spark, path), RUN_DATE, only=table_names
    )
    return open_tables(spark, path)


@pytest.mark.parametrize("further", ["distinct_publishers", "total_cu"])
def test_adding_a_measure_preserves_existing_measure_values(star, further):
    query_options = {
        "by": ["dim_item.item_type", "dim_date.year_month"],
        "with_total": True,
    }
    combined_df = evaluate(star, ["total_refreshes", further], **query_options)
    single_measure_df = evaluate(star, ["total_refreshes"], **query_options)
    assert set(collect_tuples(single_measure_df)) <= set(
        collect_tuples(combined_df.drop(further))
    )


def test_measures_on_empty_input(spark, empty_folder):
    (total,) = records(measure_query(spark, empty_folder))
    assert (
        total["total_refreshes"]
        == total["distinct_publishers"]
        == total["tracked_items"]
        == 0
    )
    assert (
        total["success_rate_pct"]
        is total["interactive_pct"]
        is total["total_cu"]
        is None
    )
    assert (total["background_pct"], total["idle_cost_usd"]) == (100, 7776)
    assert total["confidence_label"] == " — "


def test_monthly_cost_is_configurable(star):
    assert records(evaluate(star, ["monthly_cost_usd"], monthly_cost=10)) == [
        {"monthly_cost_usd": 10.0}
    ]


@pytest.mark.parametrize(
    "question",
    [
        {"measures": ["no_such_measure"]},
        {"measures": ["total_items"], "by": ["item_type"]},
        {"measures": ["total_items"], "where": {"dim_items": "true"}},
        {"measures": ["total_items"], "links": ["dim_item.state"]},
        {"measures": ["days_since_refresh"]},
    ],
)
def test_invalid_query_raises_value_error(question):
    with pytest.raises(ValueError):
        evaluate({}, **question)
