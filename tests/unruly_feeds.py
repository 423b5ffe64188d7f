"""Generate random feeds from a small set of IDs so ties, gaps, duplicates and nulls are common.

All names, addresses, keys and malformed response bodies are synthetic.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import utc_time

FETCH_TIMESTAMPS = [
    utc_time(text)
    for text in (
        "2025-01-07T06:00:00.000001",
        "2025-01-20T00:00:00",
        "2025-02-17T23:59:59.999999",
        "2025-02-18T06:00",
        "2025-02-18T13:00",
        "2025-02-18T20:00",
        "2025-03-01T01:00",
        "2025-03-09T06:00",
        "2025-03-10T06:00",
        "2025-03-20T06:00",
        "2025-04-08T06:00",
        "2025-04-08T15:00",
        "2025-04-09T06:00",
        "2025-04-13T06:00",
        "2025-04-13T07:00",
    )
]
CAPACITIES = [f"c{n}" for n in range(6)]
WORKSPACES = [f"w{n}" for n in range(6)]
ITEMS = [f"i{n:02d}" for n in range(30)]
SKUS = ["F2", "F64", "f64", "FT1-0001", "trial", " Trial"]
NAMES = [
    "Sales",
    "sales",
    "Sales ",
    'a "b" \\ c',
    "在庫",
    "\U0001f600",
    "\uff5e",
    "",
    None,
]
USERS = [
    "ann@example.test",
    "Ann@Example.Test",
    "bo@example.test",
    "É@example.test",
    "",
    None,
]
ITEM_TYPES = [
    "SemanticModel",
    "Report",
    "Notebook",
    "Dataflow",
    "Lakehouse",
    "report",
    None,
]
STATUSES = [
    "Completed",
    "Completed",
    "Failed",
    "Failed",
    "failed",
    "PartialFailure",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2025-03-08",
    "2025-02-30T10:00:00",
    "2025-03-08 10:00:00",
    "10:00",
]
INVALID_BODIES = [
    None,
    "",
    "{}",
    "[]",
    "null",
    '{"value":[{"id":"a"}',
    '{"value":[{"id":"a"}]} x',
]
ERRORS = [
    None,
    "",
    "plain text",
    '{"errorCode": "Timeout", "errorDescription": "Gave up after 30 s"}',
    '{"ErrorCode": "Timeout"}',
    '[{"errorCode": "Timeout"}]',
    '{"errorCode": "Denied"',
]


def generate_edge_case_feeds(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve feeds, enforcing only their uniqueness constraints."""
    generator = _FeedGenerator(seed)
    return {
        "capacity_scans": generator.per_fetch(generator.capacities),
        "workspace_scans": generator.per_fetch(generator.workspaces),
        "item_scans": generator.per_fetch(generator.items),
        "gateway_pages": generator.per_fetch(generator.gateways),
        "datasource_lookups": generator.per_fetch(generator.datasources),
        "role_lookups": generator.per_fetch(generator.roles),
        "share_lookups": generator.per_fetch(generator.shares),
        "job_lookups": generator.per_fetch(generator.jobs),
        "activity_log": generator.per_fetch(generator.events),
        "refresh_polls": generator.per_fetch(generator.polls),
        "item_metrics": generator.per_fetch(generator.metrics),
        "cu_buckets": generator.per_fetch(generator.buckets),
    }


class _FeedGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self._last: dict[tuple, object] = {}

    def per_fetch(self, generate_rows) -> list[dict]:
        timestamps = self.some(FETCH_TIMESTAMPS, 0.93)
        return [
            {**row, "ingestion_ts": ts} for ts in timestamps for row in generate_rows()
        ]

    def some(self, values, fraction: float) -> list:
        return [value for value in values if self.random() < fraction]

    def with_repeats(self, values, fraction: float = 0.85) -> list:
        return self.some(values, fraction) + self.some(values, 0.15)

    def sticky(self, entity_key: tuple, **choices: list) -> dict:
        """Return an entity's cached attribute values, occasionally resampling each one."""
        for name, values in choices.items():
            if (entity_key, name) not in self._last or self.random() < 0.12:
                self._last[entity_key, name] = self.choice(values)
        return {name: self._last[entity_key, name] for name in choices}

    def number(self) -> float | None:
        return self.choice([None, 0.0, 1.5, 20.25, 300.0, float(self.randrange(10**6))])

    def moment(self) -> datetime:
        """Sample a timestamp from fixed offsets so exact one-day or five-minute gaps are common."""
        midnight = utc_time(
            self.choice(["2025-01-10", "2025-02-11", "2025-03-08", "2025-03-18"])
        )
        return midnight + timedelta(
            days=self.randrange(2),
            minutes=self.choice([-5, 0, 0, 5, 10, 330]),
            microseconds=self.choice([0, 0, 0, 1, 900_000]),
        )

    def time_text(self) -> str | None:
        if self.random() < 0.1:
            return self.choice(INVALID_TIMESTAMPS)
        ts = self.moment().replace(tzinfo=None)
        return self.choice(
            [
                ts.isoformat(),
                f" {ts.isoformat()}Z ",
                f"{ts.isoformat(timespec='microseconds')}9",
                f"{(ts + timedelta(hours=2)).isoformat()}+02:00",
            ]
        )

    def call(self, cache_key: tuple, records: list[dict]) -> dict:
        sparse_records = [
            {
                name: value
                for name, value in record.items()
                if value or self.random() < 0.5
            }
            for record in records
        ]
        if cache_key not in self._last or self.random() < 0.6:
            self._last[cache_key] = json.dumps(
                {"value": sparse_records}, ensure_ascii=self.random() < 0.5
            )
        body = (
            self.choice(INVALID_BODIES)
            if self.random() < 0.1
            else self._last[cache_key]
        )
        return {"status_code": self.choice([200] * 7 + [399, 400, 503]), "body": body}

    def capacities(self):
        for capacity_id in self.some(CAPACITIES, 0.85):
            attributes = self.sticky(
                (capacity_id,),
                display_name=NAMES,
                sku=[*SKUS, None],
                region=["N", None],
                state=["Active"],
            )
            yield {"capacity_id": capacity_id, **attributes}

    def workspaces(self):
        for workspace_id in self.with_repeats(WORKSPACES):
            attributes = self.sticky(
                (workspace_id,),
                workspace_name=NAMES,
                workspace_type=["Workspace", "Personal", None],
                capacity_id=[*CAPACITIES, "gone", None],
                state=["Active", "Deleted", None],
            )
            yield {"workspace_id": workspace_id, **attributes}

    def items(self):
        for item_id in self.with_repeats(ITEMS):
            attributes = self.sticky(
                (item_id,),
                workspace_id=[*WORKSPACES, "gone", None],
                item_name=NAMES,
                display_name=NAMES,
                item_type=ITEM_TYPES,
                state=["Active", "Active", "Deleted", None],
                description=["two\nlines", None],
            )
            yield {"item_id": item_id, **attributes}

    def gateways(self):
        records = [
            {
                "id": gateway_id,
                "publicKey": {"modulus": f"not-a-key-{self.random()}"},
                **self.sticky(
                    ("gateway", gateway_id),
                    name=NAMES,
                    type=["Resource"],
                    gatewayStatus=["Live", "Offline", None],
                    gatewayAnnotation=['{"v": 1}', None],
                ),
            }
            for gateway_id in self.with_repeats(["g0", "g1", "g2", None])
        ]
        yield self.call(("gateways",), records)

    def datasources(self):
        for index, dataset_id in self.some(list(enumerate(ITEMS[:20])), 0.9):
            records = []
            for datasource_id in self.with_repeats(
                [f"s{index}", f"s{index + 1}", None], 0.7
            ):
                paths = [
                    f"/w0/{item_id.upper()}/" for item_id in ITEMS[index : index + 3]
                ]
                attributes = self.sticky(
                    (dataset_id, datasource_id),
                    datasourceType=["Sql", "File", None],
                    gatewayId=["g0", "g1", "unlisted", None],
                    path=[*paths, "/w0/i00", "//", None],
                )
                path = attributes.pop("path")
                details = (
                    self.sample([("path", path), ("server", 'é "x" \\')], 2)
                    if path
                    else []
                )
                records.append(
                    {
                        "datasourceId": datasource_id,
                        "connectionDetails": dict(details),
                        **attributes,
                    }
                )
            yield {
                "dataset_id": dataset_id,
                **self.call(("sources", dataset_id), records),
            }

    def roles(self):
        for workspace_id in self.some([*WORKSPACES, "gone"], 0.9):
            records = []
            for principal_id in self.with_repeats(["p0", "p1", None]):
                principal = self.sticky(
                    (workspace_id, principal_id),
                    displayName=NAMES,
                    type=["User", "Group"],
                    userDetails=[{"userPrincipalName": USERS[0]}, {}, None],
                    groupDetails=[{"groupType": "SecurityGroup"}, None],
                    role=["Admin", "Viewer", None],
                )
                role = principal.pop("role")
                records.append(
                    {"principal": {"id": principal_id, **principal}, "role": role}
                )
            yield {
                "workspace_id": workspace_id,
                **self.call(("roles", workspace_id), records),
            }

    def shares(self):
        for item_id in self.some([*ITEMS[:10], "gone"], 0.9):
            records = [
                {
                    "identifier": principal_id,
                    **self.sticky(
                        (item_id, "share", principal_id),
                        displayName=NAMES,
                        principalType=["User", "User", "Group", None],
                        emailAddress=USERS,
                        graphId=["x", None],
                        userType=["Member", "Guest"],
                        datasetUserAccessRight=["Read", "ReadWrite", None],
                        reportUserAccessRight=["Read", "Owner"],
                        dataflowUserAccessRight=["Owner"],
                    ),
                }
                for principal_id in self.with_repeats(USERS, 0.7)
            ]
            attributes = self.sticky((item_id, "shared"), item_type=ITEM_TYPES[:4])
            yield {
                "item_id": item_id,
                **attributes,
                **self.call(("shares", item_id), records),
            }

    def jobs(self):
        for item_id in self.some([*ITEMS[8:14], "gone"], 0.8):
            records = [
                {
                    "id": self.choice([f"j{self.randrange(120)}"] * 9 + [None]),
                    "jobType": self.choice(["Run", None]),
                    "status": self.choice(STATUSES),
                    "startTimeUtc": self.time_text(),
                    "endTimeUtc": self.time_text(),
                    "failureReason": self.choice(
                        [
                            None,
                            {
                                "errorCode": "Oom",
                                "message": "Step 3 died",
                                "isRetriable": True,
                            },
                        ]
                    ),
                }
                for _ in range(self.randrange(6))
            ]
            yield {
                "item_id": item_id,
                "item_name": self.choice(NAMES),
                "item_type": "Notebook",
                "workspace_id": self.choice([*WORKSPACES, None]),
                **self.call(("jobs", item_id), records + records[:1]),
            }

    def events(self):
        target_ids = [*ITEMS[:5], *ITEMS[:5], ITEMS[0].upper(), "gone", "", None, None]
        for index in self.some(range(500), 0.08):
            event = {
                "event_id": f"e{index}",
                "creation_time": self.time_text(),
                "activity": self.choice(
                    ["RefreshDataset", "EditDataset", "ViewReport", None]
                ),
                "user_id": self.choice(USERS),
                "workspace_id": self.choice([*WORKSPACES, None]),
                "item_name": self.choice(NAMES),
                "object_id": self.choice([*target_ids, self.choice(ITEMS[:26])]),
                "dataset_id": self.choice(target_ids),
                "report_id": self.choice([None] * 30 + ["", self.choice(ITEMS)]),
                "result_status": self.choice(STATUSES),
                "status": self.choice(STATUSES),
                "extra_json": self.choice(
                    [*INVALID_BODIES, *['{"ConsumptionMethod":"Web"}'] * 4]
                ),
            }
            yield from [event] * self.choice([1, 1, 3])

    def polls(self):
        for dataset_id in self.some([*ITEMS[:7], "gone"], 0.9):
            refresh = {
                "request_id": self.choice(
                    [f"r{self.randrange(150)}"] * 12 + ["", None]
                ),
                "refresh_type": self.choice(
                    ["OnDemand", "OnDemand", "Scheduled", None]
                ),
                "start_time": self.time_text(),
                "end_time": self.time_text(),
                "status": self.choice(STATUSES),
                "service_exception_json": self.choice(ERRORS),
            }
            yield {
                "dataset_id": dataset_id,
                "refresh_count": self.choice([None, 64.0, 2.9, -2.9, 1e30]),
                "refresh_failures": self.number(),
                "average_duration": self.number(),
                "last_refresh": refresh if self.random() < 0.9 else None,
            }

    def metrics(self):
        for item_id in self.with_repeats([*ITEMS, *ITEMS[:3], "gone"], 0.7):
            row = {
                "item_id": self.choice([item_id, item_id.upper()]),
                "artifact_kind": self.choice(["Dataset", None]),
                "workspace_id": self.choice(["W0", None]),
                "premium_capacity_id": "C0",
                "billing_type": self.choice(["Billable", "Both", None]),
                "sum_cu": self.number(),
                "sum_duration": self.number(),
                "count_operations": self.choice([None, 1, 2**53 + 1]),
                "count_users": self.randrange(3),
            }
            yield from [row] * self.choice([1, 1, 2])

    def buckets(self):
        for num_weeks, sku in zip(
            [13, 10, 9, 2, 1, 12], [*SKUS[:5], "orphan"], strict=True
        ):
            for week in range(0, num_weeks):
                midnight = utc_time("2025-01-08") + timedelta(weeks=week + week // 5)
                for window_offset in self.some(range(-4, 4), 0.12):
                    yield {
                        "sku": sku,
                        "window_start_time": midnight
                        + timedelta(seconds=30 * window_offset),
                        "cus": None if sku == "orphan" else self.number(),
                        "interactive": self.number(),
                        "background": self.number(),
                        "base_capacity_units": self.choice(
                            [None, 0, 2 * (num_weeks > 2)]
                        ),
                        "interactive_delay_pct": self.choice(
                            [None, 100.0, 100.5, 250.0]
                        ),
                        "interactive_rejection_pct": self.choice([None, 3.0, 101.0]),
                        "background_rejection_pct": self.choice([None, 120.0]),
                    }
