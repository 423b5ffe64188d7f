"""Predict the probability that a refresh fails, using only data available at its start time."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.functions.times import SECONDS_PER_DAY, time_bucket
from govlake.operators.frames import union_by_name

# Prefixes of audit activities that modify an item.
EDIT_ACTIVITIES = "^(Edit|Update|TakeOver|Publish)"
RECENT_EDIT_SECONDS = SECONDS_PER_DAY

FEATURES = (
    "last_failed",
    "failure_log_odds",
    "recently_edited",
    "edited_while_failing",
)

# Pseudocounts that smooth each dataset's failure odds, so a few runs cannot dominate them.
_PRIOR_FAILURES = 1
_PRIOR_SUCCESSES = 7
_REGULARIZATION = 0.001


def refresh_features(refreshes: DataFrame, activity: DataFrame) -> DataFrame:
    """Build the ``failed`` label and point-in-time ``FEATURES`` for each started refresh.

    Starts, outcomes and edits form one timeline per dataset, and features use only events strictly
    before the start. An outcome is available once its run has both started and ended. Only the first
    edit per hour is kept, which does not depend on later events. A poll returns one refresh per
    dataset, so even the busiest timeline grows only with elapsed time.
    """
    runs = refreshes.where("start_time IS NOT NULL").selectExpr(
        "refresh_id",
        "item_id",
        "start_time",
        "end_time",
        "is_failure <=> true AS failed",
    )
    starts_and_outcomes = runs.selectExpr(
        "*",
        """stack(2, start_time, NULL,
                    IF(end_time IS NULL, NULL, greatest(start_time, end_time)), failed
           ) AS (time, outcome)""",
    )
    edits = (
        activity.where(F.col("activity").rlike(EDIT_ACTIVITIES))
        .groupBy("item_id", time_bucket("creation_time", 3600))
        .agg(F.min("creation_time").alias("time"))
        .selectExpr("item_id", "time", "time AS edit_time")
    )
    timeline = union_by_name(starts_and_outcomes, edits).where("time IS NOT NULL")

    history_window = """OVER (PARTITION BY item_id ORDER BY unix_micros(time)
                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    with_history = timeline.selectExpr(
        "*",
        f"count_if(outcome) {history_window} AS failures",
        f"count_if(NOT outcome) {history_window} AS successes",
        f"max(IF(outcome IS NULL, NULL, struct(time, outcome))) {history_window} AS last_run",
        f"max(edit_time) {history_window} AS last_edit",
    ).where("refresh_id IS NOT NULL AND outcome IS NULL")
    odds = f"(failures + {_PRIOR_FAILURES}) / (successes + {_PRIOR_SUCCESSES})"
    seconds_since_edit = "unix_seconds(start_time) - unix_seconds(last_edit)"
    return with_history.selectExpr(
        "refresh_id",
        "item_id",
        "start_time",
        "failed",
        "IF(last_run.outcome, 1D, 0D) AS last_failed",
        f"IF(last_run.outcome, 0D, round(ln({odds}), 1)) AS failure_log_odds",
        f"IF({seconds_since_edit} <= {RECENT_EDIT_SECONDS}, 1D, 0D) AS recently_edited",
    ).selectExpr("*", "last_failed * recently_edited AS edited_while_failing")


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression on ``FEATURES``. Without weights it always predicts ``base_rate``."""

    base_rate: float
    intercept: float = 0.0
    weights: tuple[float, ...] = ()

    @classmethod
    def train(cls, examples: DataFrame) -> "RiskModel":
        """Fit the model to the output of ``refresh_features``.

        The features have low cardinality, so identical examples are first aggregated into weighted
        rows, which makes each optimizer iteration very cheap.
        """
        base_rate = examples.selectExpr("avg(int(failed))").first()[0] or 0.0
        if base_rate in (0.0, 1.0):
            return cls(base_rate)
        weighted = examples.groupBy(
            *FEATURES, F.expr("double(failed) AS label")
        ).count()
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        regression = LogisticRegression(
            weightCol="count", regParam=_REGULARIZATION, tol=1e-4
        )
        model = regression.fit(assembler.transform(weighted))
        return cls(base_rate, model.intercept, tuple(map(float, model.coefficients)))

    def predict(self, examples: DataFrame) -> DataFrame:
        """Replace the feature columns with ``risk``, the probability of failure."""
        if not self.weights:
            return examples.withColumn("risk", F.lit(self.base_rate)).drop(*FEATURES)
        terms = (
            F.col(name) * weight
            for name, weight in zip(FEATURES, self.weights, strict=True)
        )
        log_odds = sum(terms, F.lit(self.intercept))
        return examples.withColumn("risk", 1 / (1 + F.exp(-log_odds))).drop(*FEATURES)

    def errors(self, predictions: DataFrame) -> DataFrame:
        """Compute the mean squared error (Brier score) of the model and the constant base rate."""
        label = F.col("failed").cast("double")
        return predictions.agg(
            F.count("*").alias("refreshes"),
            F.avg((F.col("risk") - label) ** 2).alias("model_error"),
            F.avg((self.base_rate - label) ** 2).alias("constant_error"),
        )
