"""Workload reports: refresh and job concurrency per capacity, and the impact of throttling.

Each run is attributed to its item's capacity as of the run date, not the current capacity.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from govlake.functions.times import SECONDS_PER_DAY, utc_date
from govlake.operators.joins import join_dimension
from govlake.reports.capacity import THROTTLED_ABOVE_PCT


def with_capacity_of_the_day(
    runs: DataFrame, item_versions: DataFrame, workspace_versions: DataFrame
) -> DataFrame:
    """Add the ``capacity_id`` of each run's item as of ``date_id``, or null if it had none."""
    with_workspace = join_dimension(
        runs, item_versions, "item_id", ["workspace_id"], as_of="date_id"
    )
    return join_dimension(
        with_workspace,
        workspace_versions,
        "workspace_id",
        ["capacity_id"],
        as_of="date_id",
    )


def run_concurrency(runs: DataFrame) -> DataFrame:
    """Return peak concurrency and when it was first reached, per capacity and day with active runs.

    Run intervals exclude their end second, and runs with no end are ignored. Each run contributes
    +1 at its start and -1 at its end. These deltas are summed within each day and then carried
    across days, so a window partition has at most one row per second of a day or per calendar day.
    """
    deltas = runs.where("duration_seconds > 0").selectExpr(
        "capacity_id",
        """stack(2, unix_seconds(start_time), 1, unix_seconds(start_time) + duration_seconds, -1)
           AS (second, step)""",
    )
    per_second = deltas.groupBy(
        "capacity_id", F.timestamp_seconds("second").alias("time")
    ).agg(F.sum("step").alias("net"), F.count_if(F.col("step") > 0).alias("starts"))
    intraday_window = Window.partitionBy("capacity_id", "date_id").orderBy("time")
    per_day = (
        per_second.withColumn("date_id", utc_date("time"))
        .withColumn("rise", F.sum("net").over(intraday_window))
        .groupBy("capacity_id", "date_id")
        .agg(
            F.expr("sum(net) AS net"),
            F.expr("sum(starts) AS runs_started"),
            F.expr("min(struct(-rise, time, rise)) AS peak"),
            F.expr("min(time) AS first_step"),
        )
    )
    capacity_window = "OVER (PARTITION BY capacity_id ORDER BY date_id)"
    midnight = f"timestamp_seconds(unix_date(day) * {SECONDS_PER_DAY}L)"
    # The count carried over from the previous day may be the peak. On days with no deltas, it
    # always is.
    return (
        per_day.selectExpr(
            "*",
            f"sum(net) {capacity_window} AS open",
            f"lead(date_id) {capacity_window} AS next",
        )
        .selectExpr(
            "*", "explode(sequence(date_id, IF(open > 0, next - 1, date_id))) AS day"
        )
        .selectExpr(
            "*",
            "day = date_id AS stepped",
            "open - IF(day = date_id, net, 0) AS carried",
        )
        .withColumn(
            "rose", F.expr(f"stepped AND (peak.rise > 0 OR first_step = {midnight})")
        )
        .selectExpr(
            "capacity_id",
            "day AS date_id",
            "IF(stepped, runs_started, 0) AS runs_started",
            "carried + IF(rose, peak.rise, 0) AS peak_runs",
            f"IF(rose, peak.time, {midnight}) AS peak_time",
        )
        .where("peak_runs > 0")
    )


def throttling_impact(
    runs: DataFrame, capacity_versions: DataFrame, utilization: DataFrame
) -> DataFrame:
    """Compare each SKU's run failure rate and duration on throttled and unthrottled days.

    ``was_throttled`` is null when telemetry is missing.
    """
    per_day = runs.groupBy("capacity_id", "date_id").agg(
        F.expr("count(*) AS runs"),
        F.expr("count_if(is_failure) AS failures"),
        F.expr("count(duration_seconds) AS timed_runs"),
        F.expr("sum(duration_seconds) AS seconds"),
    )
    peak_pct = F.greatest(
        "max_interactive_delay_pct",
        "max_interactive_rejection_pct",
        "max_background_rejection_pct",
    )
    throttling = utilization.select(
        "sku", "date_id", (peak_pct > THROTTLED_ABOVE_PCT).alias("was_throttled")
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("runs", "failures", "timed_runs", "seconds")
    ]
    return (
        join_dimension(
            per_day, capacity_versions, "capacity_id", ["sku"], as_of="date_id"
        )
        .groupBy("sku", "date_id")
        .agg(*sum_exprs)
        .join(throttling, ["sku", "date_id"], "left")
        .groupBy("sku", "was_throttled")
        .agg(F.count("date_id").alias("days"), *sum_exprs)
        .selectExpr(
            "* EXCEPT (timed_runs, seconds)",
            "100 * failures / runs AS failure_rate_pct",
            "try_divide(seconds, timed_runs) AS avg_duration_s",
        )
    )
