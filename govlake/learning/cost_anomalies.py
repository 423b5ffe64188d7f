"""Detect spikes in an item's rolling capacity usage relative to its own recent baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASELINE_SNAPSHOTS = 28
MIN_BASELINE_SNAPSHOTS = 7
ANOMALY_THRESHOLD = 6.0
# Volatility floor as a fraction of median usage, so small changes in stable items are not flagged.
MIN_RELATIVE_VOLATILITY = 0.1

# 90% of normally distributed values lie within this many standard deviations of the mean.
_Z_SCORE_90 = 1.645


def score_usage_changes(
    usage: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
    window_size: int = BASELINE_SNAPSHOTS,
) -> DataFrame:
    """Score each snapshot against the previous ``window_size`` for its item and billing type.

    ``score`` is the change divided by daily volatility, which is estimated from a quantile so that
    an earlier spike does not mask the next. Only increases are anomalies: a decrease is just a spike
    leaving the 14-day window. The score is null until a series has a week of changes.
    """
    # Duplicate rows would look like a doubling, and a null like a drop to zero.
    series = (
        usage.where("sum_cu IS NOT NULL")
        .groupBy("item_id", "billing_type", "date_id")
        .agg(F.max("sum_cu").alias("sum_cu"))
    )
    window_spec = "PARTITION BY item_id, billing_type ORDER BY date_id"
    changes = series.selectExpr(
        "*",
        f"sum_cu - lag(sum_cu) OVER ({window_spec}) AS change_cu",
        f"datediff(date_id, lag(date_id) OVER ({window_spec})) AS days",
    ).selectExpr("*", "change_cu / sqrt(days) AS daily_change")
    baseline_window = (
        f"OVER ({window_spec} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
    )
    with_baseline = changes.selectExpr(
        "*",
        f"sort_array(collect_list(sum_cu) {baseline_window}) AS levels",
        f"sort_array(collect_list(abs(daily_change)) {baseline_window}) AS swings",
    ).selectExpr("*", f"{_quantile('levels', 0.5)} AS usual_cu")
    volatility_sql = f"""
        IF(size(swings) < {MIN_BASELINE_SNAPSHOTS}, NULL,
           greatest({_quantile("swings", 0.9)} / {_Z_SCORE_90},
                    {MIN_RELATIVE_VOLATILITY} * greatest(abs(usual_cu), 1)))"""
    return (
        with_baseline.selectExpr("*", f"{volatility_sql} AS usual_swing")
        .selectExpr(
            *series.columns,
            "change_cu",
            "usual_cu",
            "usual_swing",
            "daily_change / usual_swing AS score",
        )
        .withColumn("is_anomaly", (F.col("score") >= threshold).eqNullSafe(True))
    )


def _quantile(sorted_array: str, probability: float) -> str:
    return f"get({sorted_array}, int({probability} * (size({sorted_array}) - 1)))"
