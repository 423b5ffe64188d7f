"""Base classes for the streaming jobs.

Records can arrive days late and must not be dropped, so a watermark could never evict executor
state. The jobs keep their state in stored tables instead, and each micro-batch updates only the
affected groups. Applying a micro-batch is idempotent, which makes restarts safe.
"""

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from govlake.operators.frames import empty_frame
from govlake.sources.feeds import FeedFolder
from govlake.sources.schemas import FEED_SCHEMAS
from govlake.storage.tables import (
    Change,
    PartitionValue,
    StoredTable,
    Version,
    partition_of,
)


class FeedStream(ABC):
    """A streaming job that keeps ``table`` up to date. All state is stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = StoredTable(spark, f"{folder}/table")

    @abstractmethod
    def source(self, read_feed: Callable[[str], DataFrame]) -> DataFrame:
        """Select the feed rows and columns that the job needs."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a source micro-batch to the table."""

    def result(self) -> DataFrame:
        """Return the current contents of the table."""
        return self.table.read()

    def start(
        self, feeds: FeedFolder, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"5 minutes"``), or run once."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.source(partial(feeds.stream, max_files=max_files))
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, feeds: FeedFolder, max_files: int | None = None) -> DataFrame:
        """Process all files that have landed since the last run and return the result."""
        self.start(feeds, max_files=max_files).awaitTermination()
        if not self.table.exists():
            self.apply(
                self.source(lambda name: empty_frame(self.spark, FEED_SCHEMAS[name])),
                -1,
            )
        return self.result()


class JournaledStream(FeedStream):
    """A job that appends its source rows to a journal so that earlier rows can be reprocessed.

    The source must provide a ``date_id`` column, which determines the journal partition.
    """

    max_pieces_per_day = 64

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.journal = StoredTable(spark, f"{folder}/journal")

    def record(self, batch: DataFrame, batch_id: int) -> Version:
        """Append a micro-batch idempotently and return the journal version that contains it."""
        version = self.journal.version()
        if version.progress.get("batch_id") == batch_id:
            return version
        change = replace(
            _overwrite_day_partitions([], _with_epoch_day(batch)),
            progress={"batch_id": batch_id},
        )
        return self.journal.write(change, self._compacted(version))

    def _compacted(self, version: Version) -> Version:
        """Compact the day partitions that many micro-batches have fragmented."""
        folders_per_day = Counter(map(partition_of, version.folders))
        days = [
            day
            for day, count in folders_per_day.items()
            if count >= self.max_pieces_per_day
        ]
        if not days:
            return version
        df = self.journal.read(version, version.folders_of(days))
        return self.journal.write(_overwrite_day_partitions(days, df), version)


class DailyRollup(JournaledStream):
    """An aggregate in which each day and ``group`` depends only on its own source rows.

    Affected days and groups are recomputed from the journal, so the result is independent of
    arrival order and batching. Other days are not read, and unaffected groups in the rewritten
    partitions are copied unchanged.
    """

    group: str
    """The grouping column, present in both the source and the summary."""
    lookback_days = 0
    """The number of preceding days that each day's summary also depends on."""

    @abstractmethod
    def summarize(self, df: DataFrame) -> DataFrame:
        """Aggregate journal rows, which may contain duplicates, into a summary with ``date_id``."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        journal_version = self.record(batch, batch_id)
        batch_days = [
            int(partition_of(folder)) for folder in journal_version.new_folders
        ]
        affected_days = _offset_days(batch_days, range(self.lookback_days + 1))
        input_days = _offset_days(affected_days, range(-self.lookback_days, 1))
        new_df = self.journal.read(journal_version, journal_version.new_folders)
        keys_df = new_df.select(F.col(self.group).alias("_touched")).distinct()
        join_cond = F.col(self.group).eqNullSafe(F.col("_touched"))

        input_df = self.journal.read(
            journal_version, journal_version.folders_of(input_days)
        )
        summary_df = _with_epoch_day(
            self.summarize(input_df.join(keys_df, join_cond, "left_semi"))
        )
        df = summary_df.where(F.col("day").isin(affected_days))
        table_version = self.table.version()
        if table_version.number:
            existing_df = self.table.read(
                table_version, table_version.folders_of(affected_days)
            )
            df = df.unionByName(existing_df.join(keys_df, join_cond, "left_anti"))
        self.table.write(_overwrite_day_partitions(affected_days, df), table_version)

    def result(self) -> DataFrame:
        return self.table.read().drop("day")


def _overwrite_day_partitions(
    days: Collection[PartitionValue], df: DataFrame
) -> Change:
    return Change(
        df, partition_by="day", replaces_partitions=days, gather_partitions=True
    )


def _with_epoch_day(df: DataFrame) -> DataFrame:
    """Add ``day`` as an epoch day, since sentinel dates are at the limit of Python's date range."""
    return df.withColumn("day", F.unix_date("date_id"))


def _offset_days(days: Collection[int], offsets: range) -> set[int]:
    return {day + offset for day in days for offset in offsets}
