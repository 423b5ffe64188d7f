"""Queries for refresh and job health metrics and failure analysis."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from govlake.functions.times import utc_date
from govlake.layers import silver
from govlake.learning import failure_messages
from govlake.learning.failure_risk import RiskModel, refresh_features
from govlake.plans.lakehouse import open_tables
from govlake.queries.defaults import RUN_DATE, TRAINING_CUTOFF
from govlake.reports import failures, refreshes
from govlake.storage.scratch import materialize

log = logging.getLogger(__name__)


def refresh_kpis(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    item_types: Collection[str] = (),
) -> DataFrame:
    """Return refresh KPIs and distinct user counts per item type, with a tenant total."""
    tables = open_tables(spark, folder)
    return refreshes.refresh_kpis(
        tables["fact_refresh"],
        tables["fact_activity"],
        tables["dim_item"],
        run_date,
        item_types,
    )


def failures_by_item(
    spark: SparkSession, folder: str, item_types: Collection[str] = ()
) -> DataFrame:
    """Rank item names by failed refresh count."""
    tables = open_tables(spark, folder)
    return refreshes.failures_by_item(
        tables["fact_refresh"], tables["dim_item"], item_types
    )


def refresh_health(
    spark: SparkSession, folder: str, item_types: Collection[str] = ()
) -> DataFrame:
    """Return refresh and failure counts, success rate and duration per item and workspace."""
    tables = open_tables(spark, folder)
    return refreshes.refresh_health(
        tables["fact_refresh"],
        tables["dim_item"],
        tables["current_workspaces"],
        item_types,
    )


def refresh_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the refresh count and mean duration by dataset name and status."""
    tables = open_tables(spark, folder)
    return refreshes.refresh_run_stats(tables["fact_refresh"], tables["dim_item"])


def refresh_names_at_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return each refresh with the names as of its load date and the current dataset name."""
    tables = open_tables(spark, folder)
    return silver.refresh_names_at_load(
        tables["bronze_refresh_history"], tables["placed_items"]
    )


def changes_before_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dataset's audit events and users in the 24 hours before each failed refresh."""
    tables = open_tables(spark, folder)
    return failures.changes_before_failure(
        tables["fact_refresh"], tables["fact_activity"]
    )


def failures_by_gateway(spark: SparkSession, folder: str) -> DataFrame:
    """Return each failed refresh with the status of its gateways as of the failure date."""
    tables = open_tables(spark, folder)
    return failures.failures_by_gateway(
        tables["fact_refresh"], tables["bronze_datasources"], tables["bronze_gateways"]
    )


def refresh_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each on-demand refresh to the requesting user in the audit log."""
    tables = open_tables(spark, folder)
    return failures.refresh_attribution(tables["fact_refresh"], tables["fact_activity"])


def failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return streaks of consecutive refresh or job failures per item, with their end times."""
    return failures.failure_streaks(_load_runs(spark, folder))


def failure_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate refresh and job failures by error code and week."""
    return failures.failure_causes(_load_runs(spark, folder))


def failures_by_problem(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each failed refresh or job to a problem group based on its error message."""
    failed_runs = _load_runs(spark, folder).where("is_failure")
    return failure_messages.assign_problems(
        failed_runs.select(
            "run_kind", "run_id", "item_id", "start_time", "error_code", "message"
        )
    )


def failure_message_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the failure message groups with counts of affected runs and items."""
    return failure_messages.summarize_problems(failures_by_problem(spark, folder))


def refresh_failure_risk(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on refreshes before ``cutoff`` and predict failure probability from that date on."""
    model, predictions = _predict_holdout_risk(spark, folder, cutoff)
    log.info(
        "Mean squared error on held-out refreshes: %s",
        model.errors(predictions).first(),
    )
    return predictions


def refresh_risk_accuracy(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Compare the risk model's error on held-out refreshes with a constant baseline."""
    model, predictions = _predict_holdout_risk(spark, folder, cutoff)
    return model.errors(predictions)


def _load_runs(spark: SparkSession, folder: str) -> DataFrame:
    tables = open_tables(spark, folder)
    return failures.all_runs(tables["fact_refresh"], tables["fact_item_job_history"])


def _predict_holdout_risk(
    spark: SparkSession, folder: str, cutoff: date
) -> tuple[RiskModel, DataFrame]:
    tables = open_tables(spark, folder)
    features = materialize(
        refresh_features(tables["fact_refresh"], tables["fact_activity"])
    )
    is_training = utc_date("start_time") < cutoff
    model = RiskModel.train(features.where(is_training))
    return model, model.predict(features.where(~is_training))
