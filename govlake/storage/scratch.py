"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from contextvars import ContextVar
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from govlake.storage.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_tracked_folders: ContextVar[list[Location]] = ContextVar("recorded")


class ScratchScope:
    """Context manager that tracks the scratch folders created by the current thread.

    Folders are not deleted when the block exits. A long-running job can call ``remove`` once their
    last reader has finished.
    """

    def __enter__(self) -> Self:
        self._folders: list[Location] = []
        self._outer = _tracked_folders.set(self._folders)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _tracked_folders.reset(self._outer)

    def remove(self) -> None:
        for folder in self._folders:
            folder.remove_temporary_folder()


def scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    folder = f"{_scratch_root(spark).rstrip('/')}/govlake-{uuid.uuid4().hex}"
    location = Location(spark, folder)
    location.create_temporary_folder()
    _tracked_folders.get([]).append(location)
    return folder


def _scratch_root(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
