"""Read raw API response pages from landed JSON files into feed rows.

A page is an admin API response plus the ``ingestion_ts`` of its fetch. Pages are parsed on the
executors, so the driver does not limit their size or number.

Inventory pages should also include a 1-based ``page`` number. Every page but the last has the API's
``continuationToken``, so snapshot completeness can be checked from the files alone.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructField, StructType

from govlake.functions.text import empty_to_null
from govlake.functions.times import parse_time
from govlake.sources.fetches import fetched_at
from govlake.sources.schemas import FEED_SCHEMAS
from govlake.storage.tables import ValidationError


@dataclass(frozen=True)
class PageLayout:
    """The location of a page's records and the mapping from feed columns to record fields."""

    envelope: str
    """The page schema, with a ``%s`` placeholder for the record type."""
    records: str
    fields: Mapping[str, str]
    other_fields: str | None = None
    """The column that stores unmapped fields as JSON. If None, they are ignored."""
    is_snapshot: bool = False
    """Whether records absent from a fetch count as deleted, which makes every page required."""


def _list_layout(
    array_field: str, other_fields: str | None = None, **fields: str
) -> PageLayout:
    return PageLayout(f"{array_field} array<%s>", array_field, fields, other_fields)


def _snapshot_layout(array_field: str, **fields: str) -> PageLayout:
    return replace(_list_layout(array_field, **fields), is_snapshot=True)


def _query_result_layout(table: str, **fields: str) -> PageLayout:
    return PageLayout(
        "results array<struct<tables: array<struct<rows: array<%s>>>>>",
        "get(get(results, 0).tables, 0).rows",
        {column: f"{table}[{field}]" for column, field in fields.items()},
    )


# Source field names used by the admin API and the capacity metrics queries.
PAGE_LAYOUTS = {
    "capacity_scans": _snapshot_layout(
        "value",
        capacity_id="id",
        display_name="displayName",
        sku="sku",
        region="region",
        state="state",
    ),
    "workspace_scans": _snapshot_layout(
        "workspaces",
        workspace_id="id",
        workspace_name="name",
        workspace_type="type",
        capacity_id="capacityId",
        state="state",
    ),
    "item_scans": _snapshot_layout(
        "itemEntities",
        item_id="id",
        workspace_id="workspaceId",
        item_name="name",
        display_name="displayName",
        item_type="type",
        state="state",
        description="description",
    ),
    "activity_log": _list_layout(
        "activityEventEntities",
        other_fields="extra_json",
        event_id="Id",
        creation_time="CreationTime",
        activity="Activity",
        user_id="UserId",
        workspace_id="WorkspaceId",
        item_name="ItemName",
        object_id="ObjectId",
        dataset_id="DatasetId",
        report_id="ReportId",
        refresh_type="RefreshType",
        result_status="ResultStatus",
        status="Status",
    ),
    "refresh_polls": _list_layout(
        "value",
        dataset_id="id",
        listed_name="name",
        refresh_count="refreshCount",
        refresh_failures="refreshFailures",
        average_duration="averageDuration",
        last_refresh="lastRefresh",
        request_id="requestId",
        refresh_type="refreshType",
        start_time="startTime",
        end_time="endTime",
        status="status",
        service_exception_json="serviceExceptionJson",
    ),
    "item_metrics": _query_result_layout(
        "MetricsByItem",
        item_id="ItemId",
        artifact_kind="ArtifactKind",
        workspace_id="WorkspaceId",
        premium_capacity_id="PremiumCapacityId",
        billing_type="Billing type",
        sum_cu="sum_CU",
        sum_duration="sum_duration",
        avg_duration_ms="avg_DurationMs",
        percentile_duration_ms_50="percentile_DurationMs_50",
        percentile_duration_ms_90="percentile_DurationMs_90",
        throttling_min="Throttling (min)",
        count_operations="count_operations",
        count_successful_operations="count_successful_operations",
        count_failure_operations="count_failure_operations",
        count_cancelled_operations="count_cancelled_operations",
        count_rejected_operations="count_rejected_operations",
        count_inprogress_operations="count_InProgress_operations",
        count_invalid_operations="count_Invalid_operations",
        count_users="count_users",
    ),
    "cu_buckets": _query_result_layout(
        "CUDetail",
        sku="SKU",
        window_start_time="WindowStartTime",
        window_end_time="WindowEndTime",
        start_of_hour="StartOfHour",
        start_of_6min="StartOf6min",
        cus="CUs",
        interactive="Interactive",
        background="Background",
        interactive_preview="InteractivePreview",
        background_preview="BackgroundPreview",
        base_capacity_units="BaseCapacityUnits",
        autoscale_capacity_units="AutoScaleCapacityUnits",
        cu_limit="CU Limit",
        threshold="Threshold",
        interactive_delay_pct="Interactive Delay %",
        interactive_rejection_pct="Interactive Rejection %",
        background_rejection_pct="Background Rejection %",
        peak6min_interactive="Peak6minInteractive",
        peak6min_background="Peak6minBackground",
        peak6min_interactive_preview="Peak6minInteractivePreview",
        peak6min_background_preview="Peak6minBackgroundPreview",
        peak6min_interactive_delay_pct="Peak6min Interactive Delay %",
        peak6min_interactive_rejection_pct="Peak6min Interactive Rejection %",
        peak6min_background_rejection_pct="Peak6min Background Rejection %",
    ),
}


def read_pages(
    spark: SparkSession,
    path: str,
    feed: str,
    *,
    page_per_file: bool = False,
    keep_other_fields: bool = True,
    expected_records: int | None = None,
    whole_fetches: Collection[int] | None = None,
) -> DataFrame:
    """Read ``path`` recursively and return one row per record, in the schema of ``feed``.

    Files contain one page per line unless ``page_per_file`` is set. Skipping a snapshot page would
    mark its records as deleted, so a malformed page raises an error. So does an inventory page with
    no records array, such as an API error response; other feeds treat that page as empty. If the
    collector supplied ``expected_records``, a count mismatch also raises. If ``whole_fetches`` is
    given, only those fetch timestamps are read, and failed attempts within them are ignored.

    Preserving unmapped fields requires parsing each record twice. With ``keep_other_fields=False``
    they are ignored and their column is null.
    """
    layout = PAGE_LAYOUTS[feed]
    schema = StructType.fromDDL(FEED_SCHEMAS[feed])
    record_type = _lenient_parse_type(schema, layout)
    read_as_text = keep_other_fields and layout.other_fields is not None
    envelope = layout.envelope % ("string" if read_as_text else record_type)
    pages_df = _read_raw_pages(spark, path, envelope, page_per_file)
    records = F.expr(layout.records)
    if whole_fetches is not None:
        pages_df = pages_df.where(fetched_at(whole_fetches))
    elif layout.is_snapshot:
        error_message = F.lit(
            f"{path} holds an error page; land again or remove the fetch of "
        )
        records = F.coalesce(
            records, F.raise_error(F.concat_ws("", error_message, "fetch_label"))
        )
    records_df = pages_df.select("ingestion_ts", F.explode(records).alias("record"))
    records_df = records_df.where("record IS NOT NULL")
    if (
        expected_records is not None
        and (actual_count := records_df.count()) != expected_records
    ):
        raise ValidationError(
            f"{path}: {expected_records} records landed, {actual_count} were read"
        )

    parsed_cols = {"other_fields": F.lit(None).cast("string")}
    if read_as_text:
        parsed_cols = {
            "other_fields": _unmapped_fields_json(layout),
            "record": F.from_json("record", record_type),
        }
    output_cols = (
        _extract_column(column, layout).alias(column.name) for column in schema
    )
    return records_df.withColumns(parsed_cols).select(*output_cols)


def snapshot_states(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Return each landed inventory snapshot with the ``reason`` it is incomplete, or null.

    A snapshot is complete when its successful pages run from first to last without gaps. Duplicate
    pages are allowed, and a successful retry supersedes an error with the same page number. For
    unnumbered pages, only an error or a missing last page can be detected.
    """
    layout = PAGE_LAYOUTS[feed]
    envelope = (
        f"page long, continuationToken string, {layout.envelope % 'struct<id: string>'}"
    )
    is_valid = F.expr(layout.records).isNotNull()
    attempts_by_page = _read_raw_pages(spark, path, envelope).groupBy(
        "ingestion_ts", "page"
    )
    pages_df = attempts_by_page.agg(
        F.when(F.isnull("page"), F.bool_and(is_valid))
        .otherwise(F.bool_or(is_valid))
        .alias("good"),
        F.bool_or(is_valid & F.isnull(empty_to_null("continuationToken"))).alias(
            "is_last"
        ),
    )
    reason_sql = """
        CASE WHEN NOT bool_and(good) THEN 'error page'
             WHEN NOT max(struct(page, is_last)).is_last THEN 'last page missing'
             WHEN min(page) != 1 OR max(page) != count(page) THEN 'page missing' END"""
    return pages_df.groupBy("ingestion_ts").agg(F.expr(reason_sql).alias("reason"))


def _read_raw_pages(
    spark: SparkSession, path: str, envelope: str, page_per_file: bool = False
) -> DataFrame:
    reader = spark.read.options(
        multiLine=page_per_file, mode="FAILFAST", recursiveFileLookup=True
    )
    pages_df = reader.json(path, f"ingestion_ts string, {envelope}")
    invalid_ts_error = F.raise_error(
        F.lit(f"A page in {path} has no valid ingestion_ts")
    )
    parsed_ts = F.coalesce(parse_time("ingestion_ts"), invalid_ts_error)
    return pages_df.withColumns(
        {"fetch_label": F.col("ingestion_ts"), "ingestion_ts": parsed_ts}
    )


def _lenient_parse_type(data_type: DataType, layout: PageLayout) -> str:
    """Return a DDL type for parsing a field that accepts ``64``, ``64.0`` and ``"64"`` alike."""
    if isinstance(data_type, StructType):
        mapped = (field for field in data_type if field.name in layout.fields)
        fields = (
            f"`{layout.fields[f.name]}`: {_lenient_parse_type(f.dataType, layout)}"
            for f in mapped
        )
        return f"struct<{', '.join(fields)}>"
    # Parsing as a string would round a large count with a fractional part to double precision.
    return "variant" if data_type == LongType() else "string"


def _unmapped_fields_json(layout: PageLayout) -> Column:
    """Return the unmapped fields of a raw record as a JSON object."""
    all_fields = F.from_json("record", "map<string, variant>")
    mapped_names = list(layout.fields.values())
    return F.to_json(F.map_filter(all_fields, lambda name, _: ~name.isin(mapped_names)))


def _extract_column(column: StructField, layout: PageLayout) -> Column:
    if column.name == "ingestion_ts":
        return F.col("ingestion_ts")
    if column.name == layout.other_fields:
        return F.col("other_fields")
    return _cast_value(
        F.col("record")[layout.fields[column.name]], column.dataType, layout
    )


def _cast_value(value: Column, data_type: DataType, layout: PageLayout) -> Column:
    if isinstance(data_type, StructType):
        nested_cols = (
            _cast_value(value[layout.fields[field.name]], field.dataType, layout).alias(
                field.name
            )
            for field in data_type
        )
        return F.when(value.isNotNull(), F.struct(*nested_cols))
    if data_type.typeName() == "timestamp":
        return parse_time(value)
    if data_type == LongType():
        value = value.try_cast("decimal(38, 18)")
    return value.try_cast(data_type.simpleString())
