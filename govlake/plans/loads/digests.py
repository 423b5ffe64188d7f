"""Digests: small aggregates of a log for downstream tables, persisted so no load is read twice.

A digest function must support incremental computation: applying it to the previous digest plus the
newly appended rows gives the digest of the full log.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.operators.frames import union_by_name
from govlake.storage.tables import Change, StoredTable, Version

Digest = Callable[[DataFrame], DataFrame]


def distinct_values(column: str) -> Digest:
    """Return a digest that selects the distinct values of a column."""
    return lambda df: df.select(column).distinct()


def latest_per_item(time: str) -> Digest:
    """Return a digest of the latest ``time`` per item. Retired items stay, as they may reappear."""
    return lambda df: df.groupBy("item_id").agg(F.max(time).alias(time))


def compute_digest(
    log_table: StoredTable,
    version: Version,
    digest: Digest,
    digest_table: StoredTable,
    rebuild: bool = False,
    from_reports: bool = False,
) -> DataFrame:
    """Compute the digest of a log version, incrementally from ``digest_table`` unless ``rebuild``.

    Set ``from_reports`` when each load's report contains everything the digest needs from its rows.
    """
    digest_version = digest_table.version()
    new_folders = (
        None
        if rebuild
        else version.folders_added_to(digest_version.progress.get("log_folders"))
    )
    if new_folders == []:
        return digest_table.read(digest_version)
    folders = version.folders if new_folders is None else new_folders
    df = log_table.read(version, folders)
    columns = digest(df).columns
    if from_reports:
        df = log_table.read_reported(version, folders, columns)
    if new_folders is not None:
        df = union_by_name(digest_table.read(digest_version), df.select(*columns))
    progress = {"log_folders": list(version.folders)}
    change = Change(digest(df), replaces_all=True, progress=progress)
    return digest_table.read(digest_table.write(change, digest_version))
