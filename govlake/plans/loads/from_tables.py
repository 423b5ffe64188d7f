"""Load strategies for silver and gold tables, which are derived from other tables.

Logs are append-only and quickly become the largest tables, so these loads avoid rescanning them.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field, replace
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.functions.times import SECONDS_PER_DAY, time_bucket
from govlake.operators.dedupe import exclude_known_keys
from govlake.operators.frames import union_by_name
from govlake.plans.loads.base import Table
from govlake.plans.loads.digests import Digest, compute_digest
from govlake.storage.scratch import materialize
from govlake.storage.tables import Change, StoredTable, Version, partition_of

if TYPE_CHECKING:
    from govlake.plans.lakehouse import Tables


@dataclass(frozen=True)
class EnrichedLog(Table):
    """A log loaded incrementally from its first input, a bronze log.

    Rows keep the names they were enriched with at load time. Only unprocessed bronze loads are
    read. If the bronze log is rolled back, this table is rolled back too.
    """

    def next_change(
        self, tables: Tables, target: StoredTable, version: Version
    ) -> Change | None:
        source_version = tables.stored(self.inputs[0]).version()

        def get_new_folders(target_version: Version) -> list[str] | None:
            return source_version.folders_added_to(
                target_version.progress.get("bronze_folders", [])
            )

        base_version = version
        if get_new_folders(version) is None:
            base_version = target.latest_intact(
                version, lambda v: get_new_folders(v) is not None
            )
        elif version.number and not get_new_folders(version):
            return None
        change = self._change(
            tables, target, base_version, source_version, get_new_folders(base_version)
        )
        progress = {"bronze_folders": list(source_version.folders)}
        return replace(change, progress=progress, goes_back_to=base_version)

    def _enriched(self, df: DataFrame, tables: Tables) -> DataFrame:
        return self.build(df, *(tables[name] for name in self.inputs[1:]))

    @abstractmethod
    def _change(
        self,
        tables: Tables,
        target: StoredTable,
        base_version: Version,
        source_version: Version,
        new_folders: list[str],
    ) -> Change:
        """Build the write that adds the bronze ``new_folders`` to the target's ``base_version``."""


@dataclass(frozen=True)
class EnrichedKeyedLog(EnrichedLog):
    """An enriched log that only appends rows whose ``keys`` are not already in the target."""

    _: KW_ONLY
    keys: Sequence[str]

    def _change(
        self,
        tables: Tables,
        target: StoredTable,
        base_version: Version,
        source_version: Version,
        new_folders: list[str],
    ) -> Change:
        df = self._enriched(
            tables.stored(self.inputs[0]).read(source_version, new_folders), tables
        )
        return Change(
            exclude_known_keys(df, target.read(base_version), self.keys)
            if base_version.number
            else df
        )


@dataclass(frozen=True)
class EnrichedDailyLog(EnrichedLog):
    """An enriched log loaded in whole days. New dates come from the bronze partition folder names."""

    _: KW_ONLY
    look_back: Digest
    """Selects the rows from earlier ingestion dates that ``build`` needs alongside the new rows."""

    def _change(
        self,
        tables: Tables,
        target: StoredTable,
        base_version: Version,
        source_version: Version,
        new_folders: list[str],
    ) -> Change:
        bronze = tables.stored(self.inputs[0])
        new_dates = sorted(map(partition_of, new_folders))
        new_df = bronze.read(source_version, new_folders)
        processed_version = source_version.limited_to(
            source_version.folders.keys() - new_folders
        )
        if not (new_dates and processed_version.folders):
            return Change(self._enriched(new_df, tables))
        lookback_df = self._preceding(
            new_dates[0], bronze, processed_version, target.companion(self.inputs[0])
        )
        enriched_df = self._enriched(union_by_name(new_df, lookback_df), tables)
        return Change(enriched_df.where(F.col("ingestion_date").isin(new_dates)))

    def _preceding(
        self,
        first_date: str,
        bronze: StoredTable,
        processed_version: Version,
        digest_table: StoredTable,
    ) -> DataFrame:
        if max(map(partition_of, processed_version.folders)) < first_date:
            return compute_digest(
                bronze, processed_version, self.look_back, digest_table
            )
        # A late-arriving partition needs older lookback rows than the stored digest retains.
        processed_df = bronze.read(processed_version)
        is_earlier = F.col("ingestion_date") < first_date
        return materialize(
            union_by_name(
                self.look_back(processed_df.where(is_earlier)),
                processed_df.where(~is_earlier),
            )
        )


@dataclass(frozen=True)
class FullRefreshTable(Table):
    """A table whose data and schema are overwritten whenever an input changes."""

    _: KW_ONLY
    digests: Mapping[str, Digest] = field(default_factory=dict)
    """Digests to read in place of log inputs. ``build`` must return the same rows from either."""
    digests_from_reports: bool = False
    """Whether the load reports of those logs contain all the data the digests retain."""

    def next_change(
        self, tables: Tables, target: StoredTable, version: Version
    ) -> Change | None:
        loads = tables.loads_behind(self.inputs)
        settings = tables.settings(self.settings)
        progress = {
            "loads": loads,
            "settings": {name: str(value) for name, value in settings.items()},
        }
        if loads is not None and progress == version.progress and not tables.rebuild:
            return None
        input_dfs = (self._input(name, tables, target) for name in self.inputs)
        return Change(
            self.build(*input_dfs, **settings), replaces_all=True, progress=progress
        )

    def _input(self, name: str, tables: Tables, target: StoredTable) -> DataFrame:
        source = tables.stored_as(name) if name in self.digests else None
        if source is None:
            return tables[name]
        digest = self.digests[name]
        digest_table = target.companion(name)
        return compute_digest(
            source,
            source.version(),
            digest,
            digest_table,
            tables.rebuild,
            self.digests_from_reports,
        )


@dataclass(frozen=True)
class IncrementalTable(FullRefreshTable):
    """A table built from a single log and updated incrementally where possible.

    An incremental update gives the same rows as a full refresh, provided the log has only been
    appended to and the schema is unchanged. Otherwise, the table is fully refreshed.
    """

    def next_change(
        self, tables: Tables, target: StoredTable, version: Version
    ) -> Change | None:
        source = tables.stored_as(self.inputs[0])
        if source is None:
            return super().next_change(tables, target, version)
        source_version = source.version()
        progress = {"log_folders": list(source_version.folders)}
        new_folders = source_version.folders_added_to(
            version.progress.get("log_folders")
        )
        full_df = self.build(source.read(source_version))
        if (
            tables.rebuild
            or new_folders is None
            or full_df.dtypes != target.read(version).dtypes
        ):
            return Change(full_df, replaces_all=True, progress=progress)
        if not new_folders:
            return None
        change = self._extend(
            target.read(version),
            source.read(source_version, new_folders),
            source.read(source_version),
        )
        return replace(change, progress=progress)

    @abstractmethod
    def _extend(
        self, target_df: DataFrame, new_df: DataFrame, source_df: DataFrame
    ) -> Change:
        """Build the write that applies ``new_df``, the new rows of ``source_df``, to ``target_df``."""


@dataclass(frozen=True)
class ProjectedLog(IncrementalTable):
    """A fact table with one row per silver log row. New rows are appended."""

    def _extend(
        self, target_df: DataFrame, new_df: DataFrame, source_df: DataFrame
    ) -> Change:
        return Change(self.build(new_df))


@dataclass(frozen=True)
class DailySummary(IncrementalTable):
    """An aggregate per ``date_id``, recomputed from the date of the earliest new row onward."""

    _: KW_ONLY
    time: str
    """The log's event time column. Its file statistics allow older loads to be skipped."""

    def _extend(
        self, target_df: DataFrame, new_df: DataFrame, source_df: DataFrame
    ) -> Change:
        first_day = new_df.agg(F.min(time_bucket(self.time, SECONDS_PER_DAY))).first()[
            0
        ]
        start_ts = F.timestamp_seconds(F.lit(first_day * SECONDS_PER_DAY))
        unchanged_df = target_df.where(F.unix_date("date_id") < first_day)
        recomputed_df = self.build(source_df.where(F.col(self.time) >= start_ts))
        return Change(unchanged_df.unionByName(recomputed_df), replaces_all=True)
