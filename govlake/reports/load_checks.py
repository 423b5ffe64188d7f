"""Load validation: monitoring summaries and data quality checks that fail a table's load."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.functions.text import mentions_failure
from govlake.functions.times import (
    DAYS_PER_WEEK,
    SECONDS_PER_DAY,
    add_seconds,
    parse_time,
    utc_date,
    week_start,
)
from govlake.layers.bronze_history import ACCESS_RIGHT_FIELDS
from govlake.layers.silver import distinct_events
from govlake.measures.relationships import Relationship
from govlake.operators.dedupe import first_per_key
from govlake.operators.frames import union_by_name
from govlake.operators.history import current
from govlake.sources.responses import call_failed, parsed_body

# The feed that stores the API calls for each lookup.
LOOKUP_FEEDS = {
    "datasources": "datasource_lookups",
    "roles": "role_lookups",
    "shares": "share_lookups",
    "jobs": "job_lookups",
}

# The item types that each per-item lookup applies to. Roles are looked up per workspace.
LOOKUP_ITEM_TYPES = {
    "datasources": ("SemanticModel",),
    "shares": tuple(ACCESS_RIGHT_FIELDS),
    "jobs": ("Notebook", "DataPipeline"),
}

# Lookback window of the refresh counts reported in a poll.
POLL_STATISTICS_DAYS = 7

_SUM_TOLERANCE = 1e-9


def counts_by(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows grouped by ``columns``."""
    return rows.groupBy(*columns).agg(F.expr("count(*) AS row_count"))


def current_counts_by(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count current versions grouped by ``columns``."""
    return counts_by(current(history), columns)


def days_and_items(fact: DataFrame, time: str) -> DataFrame:
    """Return ``row_count`` per day and the latest ``time`` per item as separate grouping sets."""
    return fact.groupingSets([["date_id"], ["item_id"]], "date_id", "item_id").agg(
        F.when(F.grouping("date_id") == 0, F.count("*")).alias("row_count"),
        F.when(F.grouping("item_id") == 0, F.max(time)).alias(time),
    )


def version_counts(history: DataFrame, weight: str = "1") -> DataFrame:
    """Count total and current versions. ``weight`` is a SQL expression for versions per row."""
    return history.selectExpr(
        f"coalesce(sum({weight}), 0) AS versions",
        f"coalesce(sum({weight}) FILTER (WHERE is_current), 0) AS current_rows",
    )


def history_summary(
    history: DataFrame, keys: Sequence[str], table_name: str
) -> DataFrame:
    """Count versions, entities and retired entities. Fail if a key has multiple current rows."""
    entities = history.groupBy(*keys).agg(
        F.expr("count(*) AS all_versions"),
        F.expr("count_if(is_current) AS open_versions"),
        F.expr("count_if(valid_to = valid_from) AS brief_versions"),
    )
    error_expr = f"raise_error('{table_name} has several current versions of one key')"
    return entities.selectExpr(
        f"'{table_name}' AS table_name",
        "coalesce(sum(all_versions), 0) AS versions",
        f"IF(max(open_versions) > 1, {error_expr}, coalesce(sum(open_versions), 0)) AS current_rows",
        "count(*) AS entities",
        "count_if(open_versions = 0) AS retired_entities",
        "coalesce(sum(brief_versions), 0) AS same_day_versions",
    )


def activity_counts(bronze_events: DataFrame) -> DataFrame:
    """Count loaded rows and first-seen events per ingestion date, activity and outcome."""
    group_keys = ["ingestion_date", "activity", "is_failure"]
    loaded = bronze_events.withColumn("is_failure", mentions_failure("result_status"))
    combined = union_by_name(
        loaded.selectExpr(*group_keys, "true AS loaded"),
        distinct_events(bronze_events).selectExpr(*group_keys, "true AS new"),
    )
    return combined.groupBy(*group_keys).agg(
        F.count("loaded").alias("rows_loaded"), F.count("new").alias("new_events")
    )


def previous_day_activity(activity_log: DataFrame) -> DataFrame:
    """Count each audit fetch's events that fall before, within and after the requested UTC day."""
    requested_date = F.date_sub(utc_date("ingestion_ts"), 1)
    day_offset = F.datediff(utc_date(parse_time("creation_time")), requested_date)
    events = activity_log.select(
        "ingestion_ts", "event_id", day_offset.alias("days_off")
    )
    return events.groupBy("ingestion_ts").agg(
        requested_date.alias("window_date"),
        F.expr("count(*) AS fetched"),
        F.expr("count_if(days_off = 0) AS in_window"),
        F.expr("count_if(days_off < 0) AS late"),
        F.expr("count_if(days_off > 0) AS early"),
        F.expr("count_if(days_off IS NULL) AS undated"),
        F.expr("count(DISTINCT event_id) AS distinct_events"),
    )


def lookup_targets(
    items: DataFrame, workspaces: DataFrame, calls: Mapping[str, DataFrame]
) -> DataFrame:
    """List the lookups required for current items and workspaces, with the latest attempt."""
    required_lookups = F.array_compact(
        F.array(
            *(
                F.when(F.col("item_type").isin(*item_types), lookup)
                for lookup, item_types in LOOKUP_ITEM_TYPES.items()
            )
        )
    )
    targets = union_by_name(
        items.select(
            F.explode(required_lookups).alias("lookup"),
            F.col("item_id").alias("parent_id"),
        ),
        workspaces.selectExpr("'roles' AS lookup", "workspace_id AS parent_id"),
    )
    latest_calls = (
        _all_calls(calls)
        .groupBy("lookup", "parent_id")
        .agg(
            F.max("ingestion_ts").alias("last_asked_ts"),
            F.max_by("status_code", "ingestion_ts").alias("last_status_code"),
        )
    )
    return targets.join(latest_calls, ["lookup", "parent_id"], "left")


def lookup_failures(calls: Mapping[str, DataFrame]) -> DataFrame:
    """Count successful, skipped and unparseable calls per lookup, fetch and status code."""
    responses = _all_calls(calls).withColumns(
        {"is_skipped": call_failed(), "answer": F.when(~call_failed(), parsed_body())}
    )
    return responses.groupBy("lookup", "ingestion_ts", "status_code", "is_skipped").agg(
        F.expr("count(*) AS calls"),
        F.expr("count_if(NOT is_skipped AND answer IS NULL) AS unreadable"),
        F.expr("coalesce(sum(array_size(answer.value)), 0) AS records"),
    )


def _all_calls(calls: Mapping[str, DataFrame]) -> DataFrame:
    """Union the calls from all lookup feeds. Each feed's first column must be the parent id."""
    return union_by_name(
        *(
            feed.selectExpr(
                f"'{lookup}' AS lookup",
                f"{feed.columns[0]} AS parent_id",
                "ingestion_ts",
                "status_code",
                "body",
            )
            for lookup, feed in calls.items()
        )
    )


def run_stats(runs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and average duration of refreshes or jobs, grouped by ``columns``."""
    return runs.groupBy(*columns).agg(
        F.expr("count(*) AS runs"), F.expr("avg(duration_seconds) AS avg_duration_s")
    )


def job_run_stats(jobs: DataFrame) -> DataFrame:
    """Summarize job runs by status and by the item's name and type at the time of the run."""
    return run_stats(jobs, ["item_name", "item_type", "status", "is_failure"])


def refresh_status_counts(refreshes: DataFrame) -> DataFrame:
    """Count refreshes per status."""
    return refreshes.groupBy("status").agg(F.expr("count(*) AS refreshes"))


def refresh_coverage(polls: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Compare the refresh counts in each dataset's latest poll with the stored history.

    A poll returns only the latest refresh, so the history has gaps for datasets that refresh more
    often than they are polled.
    """
    latest_polls = first_per_key(
        polls, ["dataset_id"], [F.desc("ingestion_ts")]
    ).selectExpr(
        "dataset_id AS item_id",
        "ingestion_ts AS polled_at",
        "try_cast(refresh_count AS bigint) AS reported_refreshes",
        "try_cast(refresh_failures AS bigint) AS reported_failures",
    )
    window_start = add_seconds("polled_at", -POLL_STATISTICS_DAYS * SECONDS_PER_DAY)
    is_in_window = F.col("start_time").between(window_start, F.col("polled_at"))
    comparison = (
        latest_polls.join(refreshes, "item_id", "left")
        .groupBy(*latest_polls.columns)
        .agg(
            F.count_if(is_in_window).alias("stored_refreshes"),
            F.count_if(is_in_window & F.col("is_failure")).alias("stored_failures"),
        )
    )
    return comparison.where("reported_refreshes IS NOT NULL").selectExpr(
        "*",
        "greatest(reported_refreshes, stored_refreshes) - stored_refreshes AS missed_refreshes",
    )


def snapshot_totals(metrics: DataFrame) -> DataFrame:
    """Return the row count and total rolling CU usage of each item metrics snapshot."""
    return metrics.groupBy("ingestion_date").agg(
        F.expr("count(*) AS items"), F.expr("sum(sum_cu) AS total_cu")
    )


def bucket_totals(buckets: DataFrame) -> DataFrame:
    """Return the bucket count and total CU usage per UTC day."""
    return buckets.groupBy(utc_date("window_start_time").alias("date_id")).agg(
        F.expr("count(*) AS buckets"), F.expr("sum(cus) AS total_cu")
    )


def count_unmatched_keys(
    rows: DataFrame, dimension: DataFrame, relationship: Relationship
) -> DataFrame:
    """Count the rows with a null foreign key and those with no match in the dimension."""
    key_counts = rows.groupBy(F.col(relationship.column).alias("key")).count()
    dimension_keys = dimension.selectExpr(
        f"{relationship.key} AS key", "true AS found"
    ).distinct()
    return key_counts.join(dimension_keys, "key", "left").selectExpr(
        f"'{relationship.name}' AS relationship",
        f"'{relationship.dimension}' AS dimension",
        "coalesce(sum(count), 0) AS row_count",
        "coalesce(sum(count) FILTER (WHERE key IS NULL), 0) AS without_key",
        "coalesce(sum(count) FILTER (WHERE key IS NOT NULL AND found IS NULL), 0) AS unmatched",
    )


def unreconciled_weeks(
    weekly: DataFrame, daily: DataFrame, buckets: DataFrame | None = None
) -> DataFrame:
    """Return each SKU's weeks whose totals differ between the weekly, daily and bucket grains."""
    grains = {
        "weekly": weekly.selectExpr(
            "sku", "week_start_date AS date_id", "cu_actual AS weekly"
        ),
        "daily": daily.selectExpr("sku", "date_id", "sum_cu AS daily"),
    }
    if buckets is not None:
        dated_buckets = buckets.withColumn("date_id", utc_date("window_start_time"))
        grains["buckets"] = dated_buckets.selectExpr("sku", "date_id", "cus AS buckets")
    grain_columns = ", ".join(grains)
    totals = (
        union_by_name(*grains.values())
        .groupBy("sku", week_start("date_id").alias("week_start_date"))
        .agg(
            F.expr(f"sum(abs(coalesce({grain_columns}))) AS magnitude"),
            *(F.expr(f"coalesce(sum({grain}), 0) AS {grain}") for grain in grains),
        )
    )
    return totals.where(
        f"greatest({grain_columns}) - least({grain_columns}) > {_SUM_TOLERANCE} * magnitude"
    )


def broken_forecast_series(forecast: DataFrame) -> DataFrame:
    """Return SKUs whose forecast weeks do not run consecutively from the last observed week."""
    boundaries = forecast.groupBy("sku").agg(
        F.expr("max(week_start_date) FILTER (WHERE NOT is_forecast) AS last_observed"),
        F.expr("min(week_start_date) FILTER (WHERE is_forecast) AS first_projected"),
        F.expr("max(week_start_date) FILTER (WHERE is_forecast) AS last_projected"),
        F.expr("count_if(is_forecast) AS projected"),
    )
    return boundaries.where(
        f"""NOT (datediff(first_projected, last_observed) <=> {DAYS_PER_WEEK}
                 AND datediff(last_projected, last_observed) <=> {DAYS_PER_WEEK} * projected)"""
    )
