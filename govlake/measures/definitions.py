"""Report measures defined as Spark SQL aggregates.

Measures are built from base aggregates (``figures``): sums, minima and maxima over a single table.
These support partial aggregation, so fact tables are pre-aggregated before any dimension join.

Counts are 0 for empty input, and percentages use a 0 to 100 scale. The ``{run_date}`` and
``{monthly_cost}`` placeholders are substituted when a measure is evaluated.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from govlake.functions.times import SECONDS_PER_DAY
from govlake.layers.gold import ACTIVE, CLEANUP_CANDIDATE, INACTIVE, NO_ACTIVITY

# Monthly capacity cost in US dollars.
MONTHLY_COST_USD = 7776

# Status colours for the report cards.
GREEN = "#45B499"
AMBER = "#DCB35A"
RED = "#C76A5F"
GREY = "#A89C86"

# Item types by category. Other types, including Dataflow, count only towards the total.
COMPUTE_TYPES = ("Notebook", "DataPipeline")
DATA_TYPES = ("Lakehouse", "SQLEndpoint", "Warehouse", "SQLDatabase")
PRESENTATION_TYPES = ("Report", "SemanticModel", "App")


@dataclass(frozen=True)
class Aggregate:
    """An aggregate function ``combine`` (sum, min or max) over the row expression ``value``."""

    combine: str
    value: str


@dataclass(frozen=True, eq=False)
class MeasureGroup:
    """Measures that are computed from the same rows."""

    table: str
    figures: Mapping[str, Aggregate]
    measures: Mapping[str, str]
    per: Mapping[str, str] = field(default_factory=dict)
    """Grain columns (alias to source column). Measures see exactly one row per distinct value."""
    links: Sequence[str] = ()
    """Optional relationships that these measures always follow."""
    ignores_grouping: bool = False


def _count_if(condition: str = "true") -> Aggregate:
    return Aggregate("sum", f"IF({condition}, 1L, 0L)")


def _build_count_measures(**conditions: str) -> dict[str, Mapping]:
    """Build the base aggregates and measures that count the rows matching each condition."""
    return {
        "figures": {
            f"n_{name}": _count_if(condition) for name, condition in conditions.items()
        },
        "measures": {name: f"coalesce(sum(n_{name}), 0)" for name in conditions},
    }


_SUCCESS_RATE = "try_divide(100 * sum(refreshes - failures), sum(refreshes))"
_LAST_SUCCESS_DAY = Aggregate(
    "max", f"IF(is_failure, NULL, floor(unix_seconds(end_time) / {SECONDS_PER_DAY}))"
)
_DAYS_SINCE = "int(unix_date(DATE '{run_date}') - max(%s))"

# A refresh whose outcome is unknown counts as a success.
REFRESHES = MeasureGroup(
    "fact_refresh",
    figures={
        "refreshes": _count_if(),
        "failures": _count_if("is_failure"),
        "timed_refreshes": _count_if("duration_seconds IS NOT NULL"),
        "refresh_seconds": Aggregate("sum", "duration_seconds"),
        "success_day": _LAST_SUCCESS_DAY,
    },
    measures={
        "total_refreshes": "coalesce(sum(refreshes), 0)",
        "failed_refreshes": "coalesce(sum(failures), 0)",
        "success_rate_pct": _SUCCESS_RATE,
        "avg_duration_s": "try_divide(sum(refresh_seconds), sum(timed_refreshes))",
        "days_since_refresh": _DAYS_SINCE % "success_day",
        "failed_color": f"IF(sum(failures) > 0, '{RED}', '{GREEN}')",
        "rate_color": f"""
            CASE WHEN {_SUCCESS_RATE} >= 90 THEN '{GREEN}'
                 WHEN {_SUCCESS_RATE} >= 70 THEN '{AMBER}'
                 ELSE '{RED}' END""",
    },
)

# Ignores grouping: every group uses the latest successful refresh that matches the filters.
SELECTED_REFRESH_MEASURES = MeasureGroup(
    "fact_refresh",
    figures={"any_success_day": _LAST_SUCCESS_DAY},
    measures={"days_since_any_refresh": _DAYS_SINCE % "any_success_day"},
    ignores_grouping=True,
)

# Counts all users with any activity, not only publishers. Null user IDs count as a single user.
USER_MEASURES = MeasureGroup(
    "fact_activity",
    figures={"user_events": _count_if()},
    measures={"distinct_publishers": "count(user_events)"},
    per={"acting_user": "user_id"},
)

ITEM_MEASURES = MeasureGroup(
    "dim_item",
    **_build_count_measures(
        total_items="true",
        compute_items=f"item_type IN {COMPUTE_TYPES}",
        data_items=f"item_type IN {DATA_TYPES}",
        presentation_items=f"item_type IN {PRESENTATION_TYPES}",
    ),
)

# Rolling 14-day totals. Summing them across days indicates a trend, not actual consumption.
ITEM_TREND_MEASURES = MeasureGroup(
    "fact_capacity_consumption",
    figures={"rolling_cu": Aggregate("sum", "sum_cu")},
    measures={"total_cu_item_trend": "sum(rolling_cu)"},
)

ITEM_TREND_BY_DATE_MEASURES = MeasureGroup(
    "fact_capacity_consumption",
    figures={"dated_rolling_cu": Aggregate("sum", "sum_cu")},
    measures={"total_cu_item_by_date": "sum(dated_rolling_cu)"},
    links=["fact_capacity_consumption.date_id"],
)

_INTERACTIVE_PCT = """
    max_by(try_divide(100 * interactive, interactive + coalesce(background, 0)), usage_date)"""
# Divides CU per 30-second bucket by base units per second, so 3000 means full utilization.
_CU_PCT_OF_BASE = """
    try_divide(100 * try_divide(sum(bucket_cu), sum(days_with_bucket_cu)),
               try_divide(sum(base_units), sum(days_with_base_units)))"""

UTILIZATION_MEASURES = MeasureGroup(
    "fact_capacity_utilization",
    figures={
        "daily_cu": Aggregate("sum", "sum_cu"),
        "days_with_cu": _count_if("sum_cu IS NOT NULL"),
        "bucket_cu": Aggregate("sum", "avg_cu"),
        "days_with_bucket_cu": _count_if("avg_cu IS NOT NULL"),
        "base_units": Aggregate("sum", "double(base_capacity_units)"),
        "days_with_base_units": _count_if("base_capacity_units IS NOT NULL"),
        "interactive": Aggregate("sum", "avg_interactive"),
        "background": Aggregate("sum", "avg_background"),
    },
    measures={
        "total_cu": "sum(daily_cu)",
        "avg_daily_cu": "try_divide(sum(daily_cu), sum(days_with_cu))",
        "interactive_pct": _INTERACTIVE_PCT,
        "background_pct": f"100 - coalesce({_INTERACTIVE_PCT}, 0)",
        "cu_pct_of_base": _CU_PCT_OF_BASE,
        "monthly_cost_usd": "double({monthly_cost})",
        "idle_cost_usd": f"double({{monthly_cost}}) * (100 - coalesce({_CU_PCT_OF_BASE}, 0)) / 100",
    },
    per={"usage_date": "date_id"},
)

LIFECYCLE_MEASURES = MeasureGroup(
    "fact_item_lifecycle",
    **_build_count_measures(
        tracked_items="true",
        active_items=f"lifecycle_status = '{ACTIVE}'",
        inactive_items=f"lifecycle_status = '{INACTIVE}'",
        cleanup_candidates=f"lifecycle_status = '{CLEANUP_CANDIDATE}'",
        no_signal_items=f"lifecycle_status = '{NO_ACTIVITY}'",
    ),
)


def _min_max_aggregates(*columns: str) -> dict[str, Aggregate]:
    """Build min and max aggregates for each column, wrapped in a struct so nulls are not skipped."""
    return {
        f"{agg_func}_{column}": Aggregate(agg_func, f"struct({column} AS value)")
        for column in columns
        for agg_func in ("min", "max")
    }


def _single_value_or_null(column: str) -> str:
    """Build SQL that returns the column's value if it is the same in all rows, otherwise null."""
    return f"IF(min(min_{column}) = max(max_{column}), min(min_{column}).value, NULL)"


# Projections are not additive across capacities, so a value is shown only if all rows share it.
PLANNING_MEASURES = MeasureGroup(
    "capacity_planning_summary",
    figures=_min_max_aggregates(
        "projected_saturation_date",
        "weeks_to_saturation",
        "current_headroom_pct",
        "growth_pct_per_week",
        "forecast_confidence",
        "confidence_caveat",
    ),
    measures={
        "projected_saturation_date": _single_value_or_null("projected_saturation_date"),
        "weeks_to_saturation": _single_value_or_null("weeks_to_saturation"),
        "current_headroom_pct": _single_value_or_null("current_headroom_pct"),
        "weekly_cu_growth_pct": _single_value_or_null("growth_pct_per_week"),
        "confidence_label": f"""
            concat(coalesce({_single_value_or_null("forecast_confidence")}, ''), ' — ',
                   coalesce({_single_value_or_null("confidence_caveat")}, ''))""",
        "confidence_color": f"""
            CASE {_single_value_or_null("forecast_confidence")}
                 WHEN 'High' THEN '{GREEN}'
                 WHEN 'Medium' THEN '{AMBER}'
                 WHEN 'Low' THEN '{RED}'
                 ELSE '{GREY}' END""",
    },
)

MEASURES: dict[str, MeasureGroup] = {
    name: group
    for group in (
        REFRESHES,
        SELECTED_REFRESH_MEASURES,
        USER_MEASURES,
        ITEM_MEASURES,
        ITEM_TREND_MEASURES,
        ITEM_TREND_BY_DATE_MEASURES,
        UTILIZATION_MEASURES,
        LIFECYCLE_MEASURES,
        PLANNING_MEASURES,
    )
    for name in group.measures
}
