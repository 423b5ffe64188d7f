"""Versioned Parquet tables using the write-audit-publish pattern.

Plain Parquet has no transactions: an interrupted append leaves partial output visible, and an
overwrite destroys rows that a merge still needs to read. Each load is therefore written to its own
folder and becomes visible only once a small version file references it::

    bronze_items/load=000002-5f1c09aa/is_current=true/part-....parquet
    bronze_items/_versions/000002.json

This module never deletes data. ``unused_folders`` lists the folders that the latest version does
not reference, so a retention job can clean them up.

A table must have a single writer at a time. On file systems where rename never overwrites, such as
HDFS, the second of two concurrent writers fails. Object stores give no such guarantee, so both
commits could succeed.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from govlake.operators.frames import empty_frame
from govlake.storage.files import Location

PartitionValue = date | int | str

# Most stored bytes are hex IDs and JSON. Snappy, Spark's default, cannot compress the IDs.
COMPRESSION = "zstd"


def partition_of(folder: str) -> str:
    """Extract the partition value from a table folder name."""
    return folder.rpartition("=")[2]


class ValidationError(RuntimeError):
    """The written rows failed validation and were not published."""


@dataclass(frozen=True)
class Tally:
    """A report that counts each row of a load once, so it also serves as the read-back audit.

    For a partitioned load, the grouping keys must include the partition column.
    """

    summarize: Callable[[DataFrame], DataFrame]
    count: str
    """The report column holding the number of loaded rows in each group."""
    only_with: Collection[str] = ()
    """Required columns. If a load lacks any of them, it is counted without a report."""


@dataclass(frozen=True)
class Change:
    """The rows to write and the existing data they overwrite. Appends by default."""

    rows: DataFrame
    replaces_all: bool = False
    partition_by: str | None = None
    replaces_partitions: Collection[PartitionValue] = ()
    gather_partitions: bool = False
    """Rebalance into evenly sized files instead of writing one file per task and partition."""
    progress: Mapping[str, Any] = field(default_factory=dict)
    """Checkpoint state for the job's next run, published atomically with the rows."""
    goes_back_to: "Version | None" = None
    """An earlier version to apply the write to, rolling back all later loads."""
    tally: Tally | None = None
    """A report to generate during the read-back audit."""


@dataclass(frozen=True)
class Version:
    """The state of a table after a load. Version 0 means the table has not been written yet."""

    number: int = 0
    load: str | None = None
    columns: tuple[dict, ...] = ()
    folders: Mapping[str, int] = field(default_factory=dict)
    """Row count of each folder that belongs to the table."""
    progress: Mapping[str, Any] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson({"fields": self.columns})

    @property
    def row_count(self) -> int:
        return sum(self.folders.values())

    @property
    def new_folders(self) -> list[str]:
        """The folders written by this version's load."""
        return [
            folder for folder in self.folders if folder.partition("/")[0] == self.load
        ]

    def folders_of(self, partitions: Collection[PartitionValue]) -> list[str]:
        """Return the folders that hold the given partitions."""
        partition_values = set(map(str, partitions))
        return [
            folder
            for folder in self.folders
            if partition_of(folder) in partition_values
        ]

    def folders_added_to(self, previous: Collection[str] | None) -> list[str] | None:
        """Return non-empty folders added since ``previous``, or None unless append-only."""
        if previous is None or not self.folders.keys() >= set(previous):
            return None
        return sorted(
            name for name in self.folders.keys() - previous if self.folders[name]
        )

    def limited_to(self, folders: Collection[str]) -> "Version":
        """Return a copy of this version restricted to the given folders."""
        retained = sorted(self.folders.keys() & folders)
        return replace(self, folders={name: self.folders[name] for name in retained})


class StoredTable:
    """A versioned table in a folder. Partition columns must hold dates, integers or booleans."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def version(self) -> Version:
        """Return the latest published version."""
        # Version numbers are contiguous, so a binary search avoids a large directory listing.
        upper = 1
        while self._version_file(upper).exists():
            upper *= 2
        if upper == 1:
            return Version()
        first_missing = bisect_left(
            range(upper),
            True,
            upper // 2 + 1,
            key=lambda n: not self._version_file(n).exists(),
        )
        return Version(**json.loads(self._version_file(first_missing - 1).read_text()))

    def exists(self) -> bool:
        return self._version_file(1).exists()

    def latest_intact(
        self, before: Version, predicate: Callable[[Version], bool]
    ) -> Version:
        """Return the latest earlier version that matches ``predicate`` and still has its folders.

        Falls back to the empty version if none qualifies.
        """
        for number in reversed(range(1, before.number)):
            version = Version(**json.loads(self._version_file(number).read_text()))
            replaced = version.folders.keys() - before.folders.keys()
            present = (
                Location(self.spark, f"{self.path}/{name}").exists()
                for name in replaced
            )
            if predicate(version) and all(present):
                return version
        return Version()

    def read(
        self, version: Version | None = None, folders: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), optionally restricted to ``folders``."""
        version = version or self.version()
        if version.number == 0:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        folders = version.folders if folders is None else folders
        if not folders:
            return empty_frame(self.spark, version.schema)
        return self._scan(version.schema, folders)

    def write(self, change: Change, base: Version | None = None) -> Version:
        """Stage a change and publish it."""
        return self.publish(self.stage(change, base))

    def stage(self, change: Change, base: Version | None = None) -> Version:
        """Write and audit the rows. They are not visible to readers until ``publish``.

        ``base`` is the version the change was computed from, by default the latest.
        """
        base = base or self.version()
        load = f"load={base.number + 1:06d}-{uuid.uuid4().hex[:8]}"
        if change.replaces_all:
            schema, retained = change.rows.schema, {}
        else:
            parent = change.goes_back_to or base
            schema = _merge_schemas(parent.schema, change.rows.schema)
            replaced = set(parent.folders_of(change.replaces_partitions))
            retained = {
                name: n for name, n in parent.folders.items() if name not in replaced
            }
        return Version(
            number=base.number + 1,
            load=load,
            columns=tuple(column.jsonValue() for column in schema),
            folders={**retained, **self._write_load(change, load)},
            progress=change.progress,
        )

    def publish(self, version: Version) -> Version:
        """Commit a staged version. Fails if another version was published in the meantime."""
        self._version_file(version.number).create_text(json.dumps(asdict(version)))
        return version

    def write_report(self, load: str, report: DataFrame) -> None:
        """Write a summary report alongside a load's data files."""
        report.write.parquet(self._report_path(load))

    def read_report(self) -> DataFrame:
        """Read the summary report of the latest load."""
        return self.spark.read.parquet(self._report_files(self.version().load))

    def read_reported(
        self, version: Version, folders: Collection[str], columns: Sequence[str]
    ) -> DataFrame:
        """Read the values of table ``columns`` from the reports of the given folders.

        Folders without a report fall back to a scan of all their rows.
        """
        reported_folders = {
            name
            for name in folders
            if Location(self.spark, self._report_path(name)).exists()
        }
        df = self.read(version, sorted({*folders} - reported_folders)).select(*columns)
        if not reported_folders:
            return df
        report_paths = map(self._report_files, sorted(reported_folders))
        return df.unionByName(self.spark.read.schema(df.schema).parquet(*report_paths))

    def companion(self, name: str) -> "StoredTable":
        """Return an auxiliary table nested in this table's folder, for state kept between runs."""
        return StoredTable(self.spark, f"{self.path}/_companions/{name}")

    def unused_folders(self) -> list[str]:
        """List folders left by overwrites and aborted loads. Safe to delete while no job runs."""
        referenced = set(self.version().folders)
        partitioned_loads = {
            folder.partition("/")[0] for folder in referenced if "/" in folder
        }
        existing = set(self._data_folders(self.path)) - partitioned_loads
        for load in partitioned_loads:
            existing.update(
                f"{load}/{name}" for name in self._data_folders(f"{self.path}/{load}")
            )
        unused = [f"{self.path}/{folder}" for folder in existing - referenced]
        for name in Location(self.spark, f"{self.path}/_companions").children():
            unused += self.companion(name).unused_folders()
        return sorted(unused)

    def _write_load(self, change: Change, load: str) -> dict[str, int]:
        df, metrics = change.rows, Observation()
        if change.gather_partitions:
            df = df.hint("rebalance", change.partition_by)
        writer = df.observe(metrics, F.count("*").alias("rows")).write
        if change.partition_by:
            writer = writer.partitionBy(change.partition_by)
        writer.option("compression", COMPRESSION).parquet(f"{self.path}/{load}")

        row_counts = self._read_back(change, load)
        if sum(row_counts.values()) != metrics.get["rows"]:
            raise ValidationError(
                f"{self.path}: wrote {metrics.get['rows']} rows, read {sum(row_counts.values())}"
            )
        return row_counts

    def _read_back(self, change: Change, load: str) -> dict[str, int]:
        """Count the rows in each folder of a written load and write its report in a single scan."""
        df = self._scan(change.rows.schema, [load])
        count_expr = F.count("*")
        if change.tally is not None and {*change.tally.only_with} <= {*df.columns}:
            report_df = change.tally.summarize(df)
            metrics = Observation()
            count_expr = F.sum(change.tally.count)
            self.write_report(
                load, report_df.observe(metrics, count_expr.alias("rows"))
            )
            if not change.partition_by:
                return {load: metrics.get["rows"] or 0}
            df = self.spark.read.schema(report_df.schema).parquet(
                self._report_files(load)
            )
        if not change.partition_by:
            return {load: df.count()}
        counts = (
            df.groupBy(F.col(change.partition_by).cast("string"))
            .agg(count_expr)
            .collect()
        )
        return {
            f"{load}/{change.partition_by}={value}": count for value, count in counts
        }

    def _report_path(self, load: str) -> str:
        return f"{self.path}/{load}/_report"

    def _report_files(self, load: str) -> str:
        return f"{self._report_path(load)}/*.parquet"

    def _scan(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _version_file(self, number: int) -> Location:
        return Location(self.spark, f"{self.path}/_versions/{number:06d}.json")

    def _data_folders(self, path: str) -> list[str]:
        return [name for name in Location(self.spark, path).children() if "=" in name]


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new incoming columns to the existing schema. Raise if a column changes type."""
    existing_types = {
        column.name: column.dataType.simpleString() for column in existing
    }
    for column in incoming:
        incoming_type = column.dataType.simpleString()
        if existing_types.get(column.name, incoming_type) != incoming_type:
            raise ValidationError(
                f"Column {column.name} is {existing_types[column.name]}, not {incoming_type}"
            )
    new_columns = [column for column in incoming if column.name not in existing_types]
    return StructType([*existing, *new_columns])
