"""Schemas of the twelve admin feeds. They are never inferred, since a column may be all null.

``ingestion_ts`` is the timestamp of the fetch that produced the row.
"""

FEED_SCHEMAS = {
    "capacity_scans": """
        capacity_id string, ingestion_ts timestamp, display_name string, sku string,
        region string, state string""",
    "workspace_scans": """
        workspace_id string, ingestion_ts timestamp, workspace_name string, workspace_type string,
        capacity_id string, state string""",
    "item_scans": """
        item_id string, ingestion_ts timestamp, workspace_id string, item_name string,
        display_name string, item_type string, state string, description string""",
    "gateway_pages": "ingestion_ts timestamp, status_code int, body string",
    "datasource_lookups": "dataset_id string, ingestion_ts timestamp, status_code int, body string",
    "role_lookups": "workspace_id string, ingestion_ts timestamp, status_code int, body string",
    "share_lookups": """
        item_id string, ingestion_ts timestamp, item_type string, status_code int, body string""",
    "job_lookups": """
        item_id string, ingestion_ts timestamp, item_name string, item_type string,
        workspace_id string, status_code int, body string""",
    "activity_log": """
        event_id string, ingestion_ts timestamp, creation_time string, activity string,
        user_id string, workspace_id string, item_name string, object_id string,
        dataset_id string, report_id string, refresh_type string, result_status string,
        status string, extra_json string""",
    "refresh_polls": """
        dataset_id string, ingestion_ts timestamp, listed_name string, refresh_count double,
        refresh_failures double, average_duration double,
        last_refresh struct<request_id: string, refresh_type: string, start_time: string,
                            end_time: string, status: string, service_exception_json: string>""",
    "item_metrics": """
        item_id string, ingestion_ts timestamp, artifact_kind string, workspace_id string,
        premium_capacity_id string, billing_type string, sum_cu double, sum_duration double,
        avg_duration_ms double, percentile_duration_ms_50 double, percentile_duration_ms_90 double,
        throttling_min double, count_operations bigint, count_successful_operations bigint,
        count_failure_operations bigint, count_cancelled_operations bigint,
        count_rejected_operations bigint, count_inprogress_operations bigint,
        count_invalid_operations bigint, count_users bigint""",
    "cu_buckets": """
        sku string, ingestion_ts timestamp, window_start_time timestamp, window_end_time timestamp,
        start_of_hour timestamp, start_of_6min timestamp, cus double, interactive double,
        background double, interactive_preview double, background_preview double,
        base_capacity_units bigint, autoscale_capacity_units bigint, cu_limit double,
        threshold double, interactive_delay_pct double, interactive_rejection_pct double,
        background_rejection_pct double, peak6min_interactive double, peak6min_background double,
        peak6min_interactive_preview double, peak6min_background_preview double,
        peak6min_interactive_delay_pct double, peak6min_interactive_rejection_pct double,
        peak6min_background_rejection_pct double""",
}
