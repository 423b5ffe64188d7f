"""Reports on capacity utilization, throttling, forecasts and sizing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from govlake.functions.times import add_seconds, utc_date, week_start
from govlake.layers.forecast import BUCKET_SECONDS
from govlake.measures.definitions import PLANNING_MEASURES
from govlake.measures.evaluation import evaluate
from govlake.operators.frames import literal_frame, union_by_name
from govlake.reports.cost import latest_snapshot

THROTTLED_ABOVE_PCT = 100
PERCENTILE_ACCURACY = 10_000
# Capacities are sold in powers of two, starting at this number of units.
SMALLEST_SIZE_UNITS = 2
COVERAGE_PCT = 99

_SCORECARD_COUNTS = (
    "workspaces",
    "total_items",
    "total_refreshes",
    "failed_refreshes",
    "activity_events",
)


def planning_kpis(summary: DataFrame, capacities: DataFrame) -> DataFrame:
    """Return saturation, headroom, growth and confidence per capacity name, with a tenant total."""
    return evaluate(
        {"capacity_planning_summary": summary, "dim_capacity": capacities},
        list(PLANNING_MEASURES.measures),
        ["dim_capacity.capacity_name"],
        with_total=True,
    )


def forecast_by_week(forecast: DataFrame) -> DataFrame:
    """Sum actual usage, forecast, forecast bounds and capacity limit per week across SKUs."""
    metric_columns = [
        "cu_actual",
        "cu_forecast",
        "cu_forecast_lower",
        "cu_forecast_upper",
        "capacity_weekly_cu_limit",
    ]
    weekly_totals = forecast.groupBy("week_start_date").agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )
    return weekly_totals.orderBy("week_start_date")


def capacity_scorecard(
    capacities: DataFrame,
    workspaces: DataFrame,
    items: DataFrame,
    refreshes: DataFrame,
    activity: DataFrame,
    usage: DataFrame,
) -> DataFrame:
    """Summarize the workload per capacity, with one extra row for unmatched records.

    Metrics are rolled up one level at a time, from item to workspace to capacity, so each full
    outer join has unique keys on both sides and no records are dropped.
    """

    def sum_metrics(df: DataFrame, *keys: str) -> DataFrame:
        metrics = [
            name for name in (*_SCORECARD_COUNTS, "latest_cu") if name in df.columns
        ]
        return df.groupBy(*keys).agg(
            *(F.expr(f"sum({name}) AS {name}") for name in metrics)
        )

    def roll_up(
        df: DataFrame, dimension: DataFrame, key: str, *columns: str
    ) -> DataFrame:
        return sum_metrics(df, key).join(
            dimension.selectExpr(key, *columns), key, "full"
        )

    facts = union_by_name(
        refreshes.selectExpr(
            "item_id", "1 AS total_refreshes", "int(is_failure) AS failed_refreshes"
        ),
        activity.selectExpr("item_id", "1 AS activity_events"),
        latest_snapshot(usage, "date_id").selectExpr("item_id", "sum_cu AS latest_cu"),
    )
    by_item = roll_up(facts, items, "item_id", "workspace_id", "1 AS total_items")
    by_workspace = roll_up(
        by_item, workspaces, "workspace_id", "capacity_id", "1 AS workspaces"
    )
    attributes = ["capacity_name", "is_trial_sku"]
    by_capacity = roll_up(
        by_workspace, capacities, "capacity_id", "capacity_id AS known", *attributes
    )
    unassigned = literal_frame(facts.sparkSession, [{"known": None}], "known string")
    return sum_metrics(
        union_by_name(by_capacity, unassigned), "known", *attributes
    ).selectExpr(
        "known AS capacity_id",
        *attributes,
        *(f"coalesce({name}, 0) AS {name}" for name in _SCORECARD_COUNTS),
        "latest_cu",
    )


def throttling_episodes(buckets: DataFrame) -> DataFrame:
    """Return the contiguous throttling periods for each SKU.

    Episodes are first merged within each day. Only those at a midnight boundary, at most two per
    day, are then merged across days for the same SKU.
    """
    peak_pct = F.greatest(
        "interactive_delay_pct", "interactive_rejection_pct", "background_rejection_pct"
    )
    throttled = buckets.where(peak_pct > THROTTLED_ABOVE_PCT).select(
        "sku",
        utc_date("window_start_time").alias("day"),
        F.col("window_start_time").alias("episode_start"),
        add_seconds("window_start_time", BUCKET_SECONDS).alias("episode_end"),
        F.lit(1).alias("buckets"),
        peak_pct.alias("peak_pct"),
        F.col("cus").alias("sum_cu"),
    )
    previous_bucket_date = utc_date(add_seconds("episode_start", -BUCKET_SECONDS))
    partition_day = F.when(
        previous_bucket_date == utc_date("episode_end"), F.col("day")
    )
    daily_episodes = _merge_adjacent_episodes(throttled, ["sku", "day"]).withColumn(
        "day", partition_day
    )
    return _merge_adjacent_episodes(daily_episodes, ["sku", "day"]).drop("day")


def _merge_adjacent_episodes(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("episode_start")
    is_new_episode = F.col("episode_start") > F.lag("episode_end").over(window)
    with_episode_id = intervals.withColumn("after_gap", is_new_episode).withColumn(
        "episode", F.count_if("after_gap").over(window)
    )
    episodes = with_episode_id.groupBy(*keys, "episode").agg(
        F.expr("min(episode_start) AS episode_start"),
        F.expr("max(episode_end) AS episode_end"),
        F.expr("sum(buckets) AS buckets"),
        F.expr("max(peak_pct) AS peak_pct"),
        F.expr("sum(sum_cu) AS sum_cu"),
    )
    return episodes.drop("episode")


def approx_cu_percentiles(
    buckets: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Return the p50, p95, p99 and maximum 30-second CU usage per SKU and week.

    Percentiles are approximate, with a relative rank error of at most 1/``accuracy``.
    """
    week = week_start(utc_date("window_start_time")).alias("week_start_date")
    weekly_stats = (
        buckets.where("cus IS NOT NULL")
        .groupBy("sku", week)
        .agg(
            F.count("*").alias("buckets"),
            F.max("cus").alias("max_cu"),
            F.percentile_approx("cus", [0.5, 0.95, 0.99], accuracy).alias("quantiles"),
        )
    )
    return weekly_stats.selectExpr(
        "* EXCEPT (quantiles)",
        "quantiles[0] AS p50_cu",
        "quantiles[1] AS p95_cu",
        "quantiles[2] AS p99_cu",
    )


def capacity_rightsizing(
    buckets: DataFrame, coverage_pct: float = COVERAGE_PCT
) -> DataFrame:
    """Recommend the smallest capacity size that covers ``coverage_pct`` of each SKU's buckets.

    A histogram of required sizes gives the exact result with only a few rows per SKU.
    """
    required_units = f"greatest(cus / {BUCKET_SECONDS}, {SMALLEST_SIZE_UNITS})"
    next_power_of_two = f"shiftleft(1L, length(bin(ceil({required_units}) - 1)))"
    size_reported_at = "IF(base_capacity_units IS NULL, NULL, window_start_time)"
    size_histogram = (
        buckets.where("cus IS NOT NULL")
        .groupBy("sku", F.expr(f"{next_power_of_two} AS needed_units"))
        .agg(
            F.expr("count(*) AS buckets"),
            F.expr(f"max({size_reported_at}) AS sized_at"),
            F.expr(f"max_by(base_capacity_units, {size_reported_at}) AS base_units"),
        )
    )
    cumulative_coverage = size_histogram.selectExpr(
        "*",
        """100 * sum(buckets) OVER (PARTITION BY sku ORDER BY needed_units)
               / sum(buckets) OVER (PARTITION BY sku) AS covered_pct""",
    )
    coverage_filter = f"FILTER (WHERE covered_pct >= {coverage_pct})"
    recommendations = cumulative_coverage.groupBy("sku").agg(
        F.expr("sum(buckets) AS buckets"),
        F.expr("max_by(base_units, sized_at) AS current_units"),
        F.expr(f"min(needed_units) {coverage_filter} AS recommended_units"),
        F.expr(f"min(covered_pct) {coverage_filter} AS covered_pct"),
    )
    return recommendations.selectExpr(
        "*",
        """CASE WHEN recommended_units < current_units THEN 'shrink'
                WHEN recommended_units = current_units THEN 'keep'
                WHEN recommended_units > current_units THEN 'grow' END AS advice""",
    )
