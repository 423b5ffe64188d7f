from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from govlake.storage.scratch import CHECKPOINT_SETTING, materialize, scratch_folder
from govlake.storage.tables import Change, StoredTable, ValidationError, Version
from tests.support import assert_same_rows, day, make_df, collect_tuples


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"))


def make_numbers_df(spark, *values):
    return make_df(spark, "n int", [(value,) for value in values])


def test_reading_unpublished_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_hex_ids_compress_to_about_half_their_raw_size(spark, table):
    ids_df = spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) AS id")
    version = table.write(Change(ids_df))
    (file,) = Path(table.path, version.load).glob("*.parquet")
    assert pq.read_metadata(file).num_rows == 20_000
    assert file.stat().st_size < 0.65 * 32 * 20_000


def test_resolves_latest_version(table):
    for version_number in range(1, 20):
        table.publish(Version(version_number))
        assert table.version().number == version_number


def test_uncommitted_staged_rows_never_become_visible(spark, table):
    table.write(Change(make_numbers_df(spark, 1), progress={"step": 1}))
    staged_version = table.stage(
        Change(make_numbers_df(spark, 2), progress={"step": 2})
    )
    assert collect_tuples(table.read()) == [(1,)]
    assert table.version().progress == {"step": 1}

    table.write(Change(make_numbers_df(spark, 3)))
    assert_same_rows(table.read(), [(1,), (3,)])
    assert table.unused_folders() == [f"{table.path}/{staged_version.load}"]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.write(Change(make_numbers_df(spark, 1)))
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "int(IF(id < 7, id, raise_error('x'))) n"
    )
    with pytest.raises(PySparkException):
        table.write(Change(failing_df, replaces_all=True))
    assert collect_tuples(table.read()) == [(1,)]


def test_conflicting_concurrent_write_is_rejected(spark, table):
    base_version = table.version()
    table.write(Change(make_numbers_df(spark, 1)), base_version)
    with pytest.raises(FileExistsError):
        table.write(Change(make_numbers_df(spark, 2)), base_version)
    assert collect_tuples(table.read()) == [(1,)]


def test_table_can_be_overwritten_from_its_own_snapshot(spark, table):
    table.write(Change(make_numbers_df(spark, 1)))
    snapshot_df = table.read()
    table.write(
        Change(snapshot_df.selectExpr("string(n + 1) AS text"), replaces_all=True)
    )
    assert table.read().dtypes == [("text", "string")]
    assert collect_tuples(table.read()) == [("2",)]
    assert collect_tuples(snapshot_df) == [(1,)]


def test_append_adds_columns_without_rewrite_and_rejects_type_changes(spark, table):
    table.write(Change(make_numbers_df(spark, 1)))
    old_files = set(table.read().inputFiles())
    table.write(Change(make_df(spark, "extra string, n int", [("x", 2)])))
    assert_same_rows(table.read(), [(1, None), (2, "x")])
    assert old_files < set(table.read().inputFiles())
    with pytest.raises(ValidationError):
        table.write(Change(make_df(spark, "n string", [("3",)])))


def test_overwrites_only_specified_partitions(spark, table):
    def write_rows(rows, replaced_partitions):
        rows = make_df(spark, "day date, n int", rows)
        table.write(
            Change(rows, partition_by="day", replaces_partitions=replaced_partitions)
        )

    write_rows([], [])
    assert table.read().dtypes == [("day", "date"), ("n", "int")]
    write_rows([(day(1), 1), (day(2), 2), (day(3), 3)], [])
    write_rows([(day(2), 20)], [day(2), day(3)])
    assert_same_rows(table.read(), [(day(1), 1), (day(2), 20)])
    assert table.version().row_count == 2
    assert len(table.unused_folders()) == 3


def test_gather_partitions_avoids_small_files(spark, table):
    df = spark.range(240, numPartitions=8).selectExpr("id", "id % 3 AS week")
    table.write(Change(df, partition_by="week", gather_partitions=True))
    assert len(table.read().inputFiles()) == 3
    assert_same_rows(table.read(), df)


def test_materialize_writes_to_shared_checkpoint_folder(spark):
    checkpoint_uri = Path(spark.conf.get(CHECKPOINT_SETTING)).as_uri()
    files = materialize(make_numbers_df(spark, 1)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_folder(master):
    stub_sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=stub_sc))
