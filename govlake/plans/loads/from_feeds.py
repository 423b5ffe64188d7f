"""Load strategies for the bronze tables, which ingest fetches from a feed.

Each table records the row count of every fetch it processes, so it can detect a fetch that was
still landing when it was loaded. It then rolls back to its last version without that fetch and
replays from there.
"""

from __future__ import annotations

import logging
import math
from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass, replace
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from govlake.operators.frames import literal_frame
from govlake.operators.history import Versioning, current
from govlake.plans.loads.base import Table
from govlake.plans.loads.digests import Digest
from govlake.sources.fetches import Fetches, fetch_day, fetched_at
from govlake.storage.tables import Change, StoredTable, Version, partition_of

if TYPE_CHECKING:
    from govlake.plans.lakehouse import Tables

log = logging.getLogger(__name__)


class Landed(NamedTuple):
    """Row counts for a single fetch in a feed."""

    rows: int
    skipped: int
    largest_partition: float = math.inf
    """Upper bound on the pending rows in any input partition that contains part of this fetch."""


def _loaded_fetch_counts(version: Version) -> dict[int, int]:
    """Map the timestamp of each fetch processed as of a version to its recorded row count."""
    times = version.progress.get("fetches", [])
    # If no counts were recorded, default to 0 so the fetches still in the feed are reloaded.
    return dict(
        zip(times, version.progress.get("fetch_rows", [0] * len(times)), strict=True)
    )


@dataclass(frozen=True)
class FeedTable(Table):
    """A table that ingests fetches from a single feed.

    A rollback has to replay the fetches loaded since. If any of them have been archived, the fetch
    that triggered it is deferred, with a warning on every run, until they are restored.
    """

    _: KW_ONLY
    skipped: Callable[[], Column] | None = None
    """Predicate for the feed rows that ``build`` ignores. They are counted for each load."""
    extracts: Sequence[Digest] = ()
    """Feed data that reports need beyond the table's rows. Each is stored in a companion table."""

    def next_change(
        self, tables: Tables, target: StoredTable, version: Version
    ) -> Change | None:
        feed = tables[self.inputs[0]]
        base_version, deferred = self._starting_point(feed, target, version)
        processed = _loaded_fetch_counts(base_version)
        pending = self._pending(feed, [*processed, *deferred])
        if version.number and not pending:
            return None
        accepted = self._acceptable(sorted(pending), list(processed))
        metrics = {
            "fetches_taken": len(accepted),
            "fetches_passed_over": len(pending) - len(accepted),
            "fetches_waiting": len(deferred),
            "rows_skipped": sum(pending[ts].skipped for ts in accepted),
        }
        log.info("%s: %s", self.name, metrics)
        for extract in self.extracts:
            extract_df = extract(feed.where(fetched_at(pending)))
            target.companion(extract.__name__).write(Change(extract_df))
        row_counts = dict(
            sorted(
                (processed | {ts: fetch.rows for ts, fetch in pending.items()}).items()
            )
        )
        progress = {
            "fetches": list(row_counts),
            "fetch_rows": list(row_counts.values()),
            **metrics,
        }
        existing_df = target.read(base_version) if base_version.number else None
        max_partition_rows = max(
            (pending[ts].largest_partition for ts in accepted), default=0
        )
        fetches = Fetches(
            feed.where(fetched_at(accepted)),
            accepted,
            largest_partition=max_partition_rows,
        )
        return replace(
            self._change(tables, fetches, existing_df),
            progress=progress,
            goes_back_to=base_version,
        )

    def _starting_point(
        self, feed: DataFrame, target: StoredTable, version: Version
    ) -> tuple[Version, list[int]]:
        """Return the version to resume from and the fetches that must be deferred."""
        processed = _loaded_fetch_counts(version)
        landed = (
            dict(feed.groupBy(F.unix_micros("ingestion_ts")).count().collect())
            if processed
            else {}
        )
        partially_loaded = [
            ts for ts, count in processed.items() if landed.get(ts, 0) > count
        ]
        late_fetches = sorted(
            [
                *partially_loaded,
                *self._out_of_order(sorted(landed.keys() - processed), list(processed)),
            ]
        )
        for index, late_ts in enumerate(late_fetches):
            prior_fetches = [fetch for fetch in processed.items() if fetch[0] < late_ts]

            def precedes_late_fetch(
                candidate: Version, prior_fetches: list = prior_fetches
            ) -> bool:
                candidate_fetches = list(_loaded_fetch_counts(candidate).items())
                return candidate_fetches == prior_fetches[: len(candidate_fetches)]

            base_version = target.latest_intact(version, precedes_late_fetch)
            if all(
                landed.get(ts, -1) >= processed[ts]
                for ts in processed.keys() - _loaded_fetch_counts(base_version)
            ):
                log.warning(
                    "%s: rows landed late; going back to load %d",
                    self.name,
                    base_version.number,
                )
                return base_version, late_fetches[:index]
            log.warning(
                "%s: late rows of fetch %d wait for archived fetches",
                self.name,
                late_ts,
            )
        return version, late_fetches

    def _pending(self, feed: DataFrame, excluded: list[int]) -> dict[int, Landed]:
        """Return the row counts of every fetch not in ``excluded``, keyed by timestamp."""
        pending_df, skipped = feed.where(~fetched_at(excluded)), F.lit(False)
        if self.skipped is not None:
            skipped = self.skipped()
            if excluded:
                # With this lower bound, only the timestamps are read from the files of old fetches.
                min_pending_ts = pending_df.agg(F.min("ingestion_ts")).scalar()
                pending_df = pending_df.where(F.col("ingestion_ts") >= min_pending_ts)
        return {
            ts: Landed(*counts)
            for ts, *counts in self._sizes(pending_df, skipped).collect()
        }

    def _sizes(self, feed: DataFrame, skipped: Column) -> DataFrame:
        """Return one row per fetch: its timestamp, followed by the ``Landed`` fields."""
        return feed.groupBy(F.unix_micros("ingestion_ts")).agg(
            F.count("*"), F.count_if(skipped)
        )

    def _out_of_order(self, new_fetches: list[int], processed: list[int]) -> list[int]:
        """Return the new fetches that cannot be loaded after those already processed."""
        return []

    def _acceptable(self, pending: list[int], processed: list[int]) -> list[int]:
        return pending

    @abstractmethod
    def _change(
        self, tables: Tables, fetches: Fetches, existing_df: DataFrame | None
    ) -> Change:
        """Build the write that applies the fetches to the existing rows."""


@dataclass(frozen=True)
class History(FeedTable):
    """An SCD Type 2 table merged from snapshots in time order. Loads rewrite only current rows."""

    _: KW_ONLY
    versioning: Versioning

    def derive(self, tables: Tables) -> DataFrame:
        return self.build(
            Fetches(tables[self.inputs[0]]), **tables.settings(self.settings)
        )

    def _out_of_order(self, new_fetches: list[int], processed: list[int]) -> list[int]:
        return [ts for ts in new_fetches if ts < processed[-1]]

    def _change(
        self, tables: Tables, fetches: Fetches, existing_df: DataFrame | None
    ) -> Change:
        current_versions = None if existing_df is None else current(existing_df)
        merged_df = self.build(
            fetches, current_versions, **tables.settings(self.settings)
        )
        return Change(
            merged_df, partition_by="is_current", replaces_partitions=["true"]
        )

    def _report(self, target: StoredTable, staged: Version) -> DataFrame:
        # Current and closed versions are in separate folders, each already counted on read-back.
        folder_counts = (
            {"is_current": partition_of(folder) == "true", "row_count": row_count}
            for folder, row_count in staged.folders.items()
        )
        counts_df = literal_frame(
            target.spark, folder_counts, "is_current boolean, row_count long"
        )
        return self.report(counts_df, weight="row_count")


@dataclass(frozen=True)
class DailyLog(FeedTable):
    """A date-partitioned log that ingests one fetch per UTC day and skips the rest."""

    _: KW_ONLY
    clustered_by: Sequence[str] = ()
    """Feed columns to sort by within each file. Clustered rows compress far better."""

    def derive(self, tables: Tables) -> DataFrame:
        return self.build(Fetches(tables[self.inputs[0]]))

    def _sizes(self, feed: DataFrame, skipped: Column) -> DataFrame:
        # Count per input partition so that planning the sort does not need a separate scan.
        partition_counts = feed.groupBy(
            "ingestion_ts", F.spark_partition_id().alias("part")
        ).agg(F.count("*").alias("rows"), F.count_if(skipped).alias("skipped"))
        with_totals = partition_counts.withColumn(
            "part_rows", F.sum("rows").over(Window.partitionBy("part"))
        )
        return with_totals.groupBy(F.unix_micros("ingestion_ts")).agg(
            F.sum("rows"), F.sum("skipped"), F.max("part_rows")
        )

    def _acceptable(self, pending: list[int], processed: list[int]) -> list[int]:
        loaded_days = set(map(fetch_day, processed))
        first_fetch_by_day = {fetch_day(ts): ts for ts in reversed(pending)}
        return [ts for day, ts in first_fetch_by_day.items() if day not in loaded_days]

    def _change(
        self, tables: Tables, fetches: Fetches, existing_df: DataFrame | None
    ) -> Change:
        # Sort first, or the writer would sort by day after ``build`` has made the rows much wider.
        df = self.build(fetches.sorted_by_day(self.clustered_by))
        return Change(df, partition_by="ingestion_date")


@dataclass(frozen=True)
class KeyedLog(FeedTable):
    """An insert-only log that appends the records of each fetch whose key is not yet stored."""

    def _change(
        self, tables: Tables, fetches: Fetches, existing_df: DataFrame | None
    ) -> Change:
        return Change(self.build(fetches.rows, existing_df))
