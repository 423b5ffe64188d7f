"""Access to the tables by name, whether they are stored or derived from the feeds on the fly."""

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import KW_ONLY, asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from govlake.operators.frames import literal_frame
from govlake.plans.catalog import TABLES, VIEWS
from govlake.plans.loads.digests import Digest
from govlake.plans.policy import Policy
from govlake.sources.feeds import FeedFolder
from govlake.sources.schemas import FEED_SCHEMAS
from govlake.storage.files import Location
from govlake.storage.scratch import materialize
from govlake.storage.tables import StoredTable


@dataclass(frozen=True)
class Lakehouse:
    """A root folder that stores each table under ``<layer>/<name>``."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{TABLES[name].layer}/{name}")

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def published(self) -> list[str]:
        """Return the names of the published tables, in dependency order."""
        layers = {table.layer for table in TABLES.values()}
        folders = {
            name
            for layer in layers
            for name in Location(self.spark, f"{self.path}/{layer}").children()
        }
        return [
            name for name in TABLES if name in folders and self.table(name).exists()
        ]

    def create_views(self) -> None:
        """Register the current version of each published table as a temp view of the same name."""
        for name in self.published():
            self.read(name).createOrReplaceTempView(name)

    def status(self, names: Iterable[str] | None = None) -> DataFrame:
        """Return row and load counts for the given tables, defaulting to all published tables.

        Bronze tables also report their latest fetch and the number of rows their last load skipped.
        """
        versions = {
            name: self.table(name).version() for name in names or self.published()
        }
        status_rows = [
            {
                "layer": TABLES[name].layer,
                "table_name": name,
                "row_count": version.row_count,
                "loads": version.number,
                "last_fetch": max(version.progress.get("fetches", []), default=None),
                "rows_skipped": version.progress.get("rows_skipped"),
            }
            for name, version in versions.items()
        ]
        schema = """
            layer string, table_name string, row_count long, loads int, last_fetch long,
            rows_skipped long"""
        status_df = literal_frame(self.spark, status_rows, schema)
        return status_df.withColumn("last_fetch", F.timestamp_micros("last_fetch"))

    def row_counts(self, names: Iterable[str] = TABLES) -> DataFrame:
        """Return each table's row count, as recorded when its writes were read back."""
        return self.status(names).select("layer", "table_name", "row_count")


@dataclass(frozen=True)
class Tables:
    """Resolves feeds, tables and views to DataFrames by name: ``tables["dim_item"]``.

    Tables listed in ``in_lakehouse`` are read from storage. All others are derived lazily from
    their inputs, and ultimately from the feeds.
    """

    feeds: FeedFolder | Mapping[str, DataFrame] | None = None
    lakehouse: Lakehouse | None = None
    in_lakehouse: frozenset[str] = frozenset()
    _: KW_ONLY
    run_date: date | None = None
    policy: Policy = field(default_factory=Policy)
    rebuild: bool = False
    """Whether to treat tables derived from other tables as stale, even with unchanged inputs."""
    reused: Collection[str] = ()
    """Derived tables with multiple consumers. Each is materialized once in scratch storage."""
    _frames: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._frame(name)
        return self._frames[name]

    def settings(self, names: Collection[str]) -> dict[str, object]:
        """Return the requested settings, taken from the run date and the policy fields."""
        if "run_date" in names and self.run_date is None:
            raise ValueError("The calendar and the item lifecycle need a run date")
        all_settings = {"run_date": self.run_date, **asdict(self.policy)}
        return {name: all_settings[name] for name in names}

    def call(
        self,
        transform: Callable[..., DataFrame],
        inputs: Iterable[str],
        settings: Collection[str] = (),
    ) -> DataFrame:
        """Apply a transformation to the named inputs and settings."""
        return transform(*(self[name] for name in inputs), **self.settings(settings))

    def stored(self, name: str) -> StoredTable:
        if name not in self.in_lakehouse:
            raise ValueError(
                f"{name} is needed as a stored table, so it must be loaded too"
            )
        return self.lakehouse.table(name)

    def stored_as(self, name: str) -> StoredTable | None:
        """Return the stored table that contains exactly the rows of a table or view, if any."""
        if self._is_stored_view(name) and VIEWS[name].from_stored is None:
            (name,) = VIEWS[name].stored_in
        return self.stored(name) if name in self.in_lakehouse else None

    def last_fetch(self, name: str) -> Column:
        """Return the timestamp of a bronze table's latest fetch, even if it changed no rows."""
        if name in self.in_lakehouse:
            fetch_times = self.stored(name).version().progress["fetches"]
            return F.timestamp_micros(
                F.lit(max(fetch_times, default=None)).cast("bigint")
            )
        return self[TABLES[name].inputs[0]].agg(F.max("ingestion_ts")).scalar()

    def extracted(self, name: str, extract: Digest) -> DataFrame:
        """Return the given extract of a bronze table's feed, including archived fetches."""
        if name in self.in_lakehouse:
            return extract(self.stored(name).companion(extract.__name__).read())
        return extract(self[TABLES[name].inputs[0]])

    def sources(self, names: Iterable[str]) -> set[str]:
        """Resolve the given names to the feeds and stored tables they are read from."""
        source_names = set()
        for name in names:
            if name in FEED_SCHEMAS or name in self.in_lakehouse:
                source_names.add(name)
            elif self._is_stored_view(name):
                source_names.update(VIEWS[name].stored_in)
            else:
                source_names.update(
                    self.sources((TABLES.get(name) or VIEWS[name]).inputs)
                )
        return source_names

    def loads_behind(self, names: Iterable[str]) -> dict[str, str] | None:
        """Return each source's latest load ID, or None if any is a feed (feeds are unversioned)."""
        sources = self.sources(names)
        if not sources <= self.in_lakehouse:
            return None
        return {name: self.stored(name).version().load for name in sources}

    def _frame(self, name: str) -> DataFrame:
        if name in FEED_SCHEMAS:
            if self.feeds is None:
                raise ValueError(f"{name} is a raw feed: run this on the feed folder")
            return self.feeds[name]
        if stored_table := self.stored_as(name):
            return stored_table.read()
        if self._is_stored_view(name):
            return self.call(
                VIEWS[name].from_stored, VIEWS[name].stored_in, VIEWS[name].settings
            )
        derived_df = (TABLES.get(name) or VIEWS[name]).derive(self)
        return materialize(derived_df) if name in self.reused else derived_df

    def _is_stored_view(self, name: str) -> bool:
        return name in VIEWS and self.in_lakehouse.issuperset(VIEWS[name].stored_in)


def open_tables(
    spark: SparkSession,
    path: str,
    run_date: date | None = None,
    reused: Collection[str] = (),
) -> Tables:
    """Open the tables of a lakehouse, or derive them on the fly if ``path`` is a feed folder.

    ``run_date`` applies to views and derived tables. Stored tables keep the date of the run that
    built them, and that run's item inactivity thresholds also apply to the views.
    """
    lakehouse = Lakehouse(spark, path)
    published = frozenset(lakehouse.published())
    feeds = None if published else FeedFolder(spark, path)
    saved_settings = (
        lakehouse.table("fact_item_lifecycle").version().progress.get("settings", {})
    )
    policy = Policy(
        **{
            name: int(days)
            for name, days in saved_settings.items()
            if name != "run_date"
        }
    )
    return Tables(
        feeds, lakehouse, published, run_date=run_date, policy=policy, reused=reused
    )
