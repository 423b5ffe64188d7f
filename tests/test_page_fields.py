"""Hand-written JSON pages using the field names of the admin API and the metrics queries.

All values are synthetic.
"""

import json

import pytest

from govlake.sources.pages import PAGE_LAYOUTS, read_pages
from tests.support import utc_time, fetch_time, records

CASES = {
    "capacity_scans": (
        '"value": [{"id": "c", "displayName": "Main", "sku": "F2", "region": "EU", "state": "On"}]',
        dict(capacity_id="c", display_name="Main", sku="F2", region="EU", state="On"),
    ),
    "workspace_scans": (
        '"workspaces": [{"id": "w", "name": "HR", "type": "Own", "capacityId": "c", "state": "On"}]',
        dict(
            workspace_id="w", workspace_name="HR", workspace_type="Own", capacity_id="c"
        )
        | dict(state="On"),
    ),
    "item_scans": (
        """"itemEntities": [{"id": "i", "workspaceId": "w", "name": "Pay", "displayName": "Payroll",
            "type": "Report", "state": "On", "description": "Monthly"}]""",
        dict(item_id="i", workspace_id="w", item_name="Pay", display_name="Payroll")
        | dict(item_type="Report", state="On", description="Monthly"),
    ),
    "activity_log": (
        """"activityEventEntities": [{"Id": "e", "CreationTime": "2025-02-28T10:00:00",
            "Activity": "View", "UserId": "u", "WorkspaceId": "w", "ItemName": "Pay",
            "ObjectId": "o", "DatasetId": "d", "ReportId": "r", "RefreshType": "Api",
            "ResultStatus": "Failed", "Status": "Done", "Via": "Web"}]""",
        dict(
            event_id="e",
            creation_time="2025-02-28T10:00:00",
            activity="View",
            user_id="u",
        )
        | dict(
            workspace_id="w",
            item_name="Pay",
            object_id="o",
            dataset_id="d",
            report_id="r",
        )
        | dict(refresh_type="Api", result_status="Failed", status="Done")
        | dict(extra_json='{"Via":"Web"}'),
    ),
    "refresh_polls": (
        """"value": [{"id": "d", "name": "Pay", "refreshCount": 7, "refreshFailures": 1,
            "averageDuration": 2.5, "lastRefresh": {"requestId": "r", "refreshType": "Api",
            "startTime": "a", "endTime": "b", "status": "Failed", "serviceExceptionJson": "{}"}}]""",
        dict(dataset_id="d", listed_name="Pay", refresh_count=7, refresh_failures=1)
        | dict(
            average_duration=2.5,
            last_refresh=dict(
                request_id="r", refresh_type="Api", start_time="a", end_time="b"
            )
            | dict(status="Failed", service_exception_json="{}"),
        ),
    ),
    "item_metrics": (
        """"results": [{"tables": [{"rows": [{
            "MetricsByItem[ItemId]": "I", "MetricsByItem[ArtifactKind]": "Model",
            "MetricsByItem[WorkspaceId]": "W", "MetricsByItem[PremiumCapacityId]": "C",
            "MetricsByItem[Billing type]": "Both", "MetricsByItem[sum_CU]": 1,
            "MetricsByItem[sum_duration]": 2, "MetricsByItem[avg_DurationMs]": 3,
            "MetricsByItem[percentile_DurationMs_50]": 4,
            "MetricsByItem[percentile_DurationMs_90]": 5, "MetricsByItem[Throttling (min)]": 6,
            "MetricsByItem[count_operations]": 7, "MetricsByItem[count_successful_operations]": 8,
            "MetricsByItem[count_failure_operations]": 9,
            "MetricsByItem[count_cancelled_operations]": 10,
            "MetricsByItem[count_rejected_operations]": 11,
            "MetricsByItem[count_InProgress_operations]": 12,
            "MetricsByItem[count_Invalid_operations]": 13, "MetricsByItem[count_users]": 14}]}]}]""",
        dict(
            item_id="I",
            artifact_kind="Model",
            workspace_id="W",
            premium_capacity_id="C",
        )
        | dict(billing_type="Both", sum_cu=1, sum_duration=2, avg_duration_ms=3)
        | dict(
            percentile_duration_ms_50=4, percentile_duration_ms_90=5, throttling_min=6
        )
        | dict(
            count_operations=7,
            count_successful_operations=8,
            count_failure_operations=9,
        )
        | dict(count_cancelled_operations=10, count_rejected_operations=11)
        | dict(
            count_inprogress_operations=12, count_invalid_operations=13, count_users=14
        ),
    ),
    "cu_buckets": (
        """"results": [{"tables": [{"rows": [{"CUDetail[SKU]": "F2",
            "CUDetail[WindowStartTime]": "2025-02-28T10:07:00",
            "CUDetail[WindowEndTime]": "2025-02-28T10:07:30",
            "CUDetail[StartOfHour]": "2025-02-28T10:00:00",
            "CUDetail[StartOf6min]": "2025-02-28T10:06:00",
            "CUDetail[CUs]": 1, "CUDetail[Interactive]": 2, "CUDetail[Background]": 3,
            "CUDetail[InteractivePreview]": 4, "CUDetail[BackgroundPreview]": 5,
            "CUDetail[BaseCapacityUnits]": 6, "CUDetail[AutoScaleCapacityUnits]": 7,
            "CUDetail[CU Limit]": 8, "CUDetail[Threshold]": 9, "CUDetail[Interactive Delay %]": 10,
            "CUDetail[Interactive Rejection %]": 11, "CUDetail[Background Rejection %]": 12,
            "CUDetail[Peak6minInteractive]": 13, "CUDetail[Peak6minBackground]": 14,
            "CUDetail[Peak6minInteractivePreview]": 15, "CUDetail[Peak6minBackgroundPreview]": 16,
            "CUDetail[Peak6min Interactive Delay %]": 17,
            "CUDetail[Peak6min Interactive Rejection %]": 18,
            "CUDetail[Peak6min Background Rejection %]": 19}]}]}]""",
        dict(sku="F2", window_start_time=utc_time("2025-02-28T10:07"))
        | dict(
            window_end_time=utc_time("2025-02-28T10:07:30"),
            start_of_hour=utc_time("2025-02-28T10:00"),
        )
        | dict(
            start_of_6min=utc_time("2025-02-28T10:06"),
            cus=1,
            interactive=2,
            background=3,
        )
        | dict(interactive_preview=4, background_preview=5, base_capacity_units=6)
        | dict(
            autoscale_capacity_units=7,
            cu_limit=8,
            threshold=9,
            interactive_delay_pct=10,
        )
        | dict(
            interactive_rejection_pct=11,
            background_rejection_pct=12,
            peak6min_interactive=13,
        )
        | dict(peak6min_background=14, peak6min_interactive_preview=15)
        | dict(peak6min_background_preview=16, peak6min_interactive_delay_pct=17)
        | dict(
            peak6min_interactive_rejection_pct=18, peak6min_background_rejection_pct=19
        ),
    ),
}


@pytest.mark.parametrize("feed", PAGE_LAYOUTS)
def test_maps_every_field_to_its_column(spark, tmp_path, feed):
    json_fragment, expected_row = CASES[feed]
    page = json.loads(f'{{"ingestion_ts": "2025-03-01T06:00:00Z", {json_fragment}}}')
    (tmp_path / "page.json").write_text(json.dumps(page))
    assert records(read_pages(spark, str(tmp_path), feed)) == [
        {"ingestion_ts": fetch_time(1), **expected_row}
    ]
