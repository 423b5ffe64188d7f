"""Batch and streaming reads of the admin feeds in a collector's landing folder."""

import logging
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlake.operators.frames import empty_frame, union_by_name
from govlake.sources.fetches import fetched_at
from govlake.sources.pages import PAGE_LAYOUTS, read_pages, snapshot_states
from govlake.sources.schemas import FEED_SCHEMAS
from govlake.storage.files import Location

log = logging.getLogger(__name__)

# A collector may write to subfolders, whose names must not be inferred as partition columns.
_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": True}


@dataclass(frozen=True)
class FeedFolder:
    """A landing folder that stores each feed as ``<name>.parquet``, either a file or a folder.

    For batch jobs, a record feed may also land as raw API pages in ``<name>.json``. In that case,
    an inventory snapshot is visible only after all of its pages have landed.
    """

    spark: SparkSession
    path: str
    cutoff: datetime | None = None

    def before(self, cutoff: datetime) -> "FeedFolder":
        """Return a copy limited to rows ingested before ``cutoff``, for incremental backfills."""
        return replace(self, cutoff=cutoff)

    def __getitem__(self, name: str) -> DataFrame:
        """Read a feed with its declared schema. The result is empty if the feed has not landed."""
        frames = []
        if Location(self.spark, self._feed_path(name)).exists():
            reader = self.spark.read.schema(FEED_SCHEMAS[name]).options(
                **_RECURSIVE_READ_OPTIONS
            )
            frames.append(reader.parquet(self._feed_path(name)))
        if self._has_snapshot_pages(name):
            complete, incomplete = self._judged_snapshots(name)
            frames = [df.where(~fetched_at(incomplete)) for df in frames]
            frames.append(
                read_pages(
                    self.spark, self._pages_path(name), name, whole_fetches=complete
                )
            )
        elif self._has_pages(name):
            frames.append(read_pages(self.spark, self._pages_path(name), name))
        if frames:
            return self._up_to_cutoff(union_by_name(*frames))
        if not Location(self.spark, self.path).exists():
            raise FileNotFoundError(f"No feed folder at {self.path}")
        log.warning("%s has not landed in %s and counts as empty", name, self.path)
        return empty_frame(self.spark, FEED_SCHEMAS[name])

    def stream(self, name: str, max_files: int | None = None) -> DataFrame:
        """Read a feed as a file stream, with at most ``max_files`` files per micro-batch."""
        if self._has_pages(name):
            raise ValueError(
                f"{name} has landed as raw pages, which only batch jobs read"
            )
        reader = self.spark.readStream.schema(FEED_SCHEMAS[name]).options(
            **_RECURSIVE_READ_OPTIONS
        )
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        # File streams require a folder or a glob. The braces form a glob so single files work too.
        return self._up_to_cutoff(reader.parquet(self._feed_path(f"{{{name}}}")))

    def held_back(self) -> DataFrame:
        """Return the ``feed``, ``ingestion_ts`` and ``reason`` for each incomplete snapshot."""
        states = (
            snapshot_states(self.spark, self._pages_path(name), name).withColumn(
                "feed", F.lit(name)
            )
            for name in filter(self._has_snapshot_pages, PAGE_LAYOUTS)
        )
        empty = empty_frame(
            self.spark, "feed string, ingestion_ts timestamp, reason string"
        )
        return self._up_to_cutoff(
            union_by_name(empty, *states).where("reason IS NOT NULL")
        )

    def _judged_snapshots(self, name: str) -> tuple[list[int], list[int]]:
        """Return the fetch times of complete and incomplete snapshots, logging the latter."""
        states = snapshot_states(self.spark, self._pages_path(name), name)
        reasons = dict(states.select(F.unix_micros("ingestion_ts"), "reason").collect())
        incomplete = sorted(
            fetch_micros for fetch_micros, reason in reasons.items() if reason
        )
        for fetch_micros in incomplete:
            fetch_time = datetime.fromtimestamp(fetch_micros // 1_000_000, UTC)
            log.warning(
                "%s: the snapshot of %s is held back: %s",
                name,
                fetch_time,
                reasons[fetch_micros],
            )
        return sorted(reasons.keys() - incomplete), incomplete

    def _has_pages(self, name: str) -> bool:
        return (
            name in PAGE_LAYOUTS
            and Location(self.spark, self._pages_path(name)).exists()
        )

    def _has_snapshot_pages(self, name: str) -> bool:
        return self._has_pages(name) and PAGE_LAYOUTS[name].is_snapshot

    def _pages_path(self, name: str) -> str:
        return f"{self.path}/{name}.json"

    def _feed_path(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def _up_to_cutoff(self, df: DataFrame) -> DataFrame:
        return (
            df if self.cutoff is None else df.where(F.col("ingestion_ts") < self.cutoff)
        )
