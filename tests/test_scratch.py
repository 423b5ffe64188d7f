from govlake.storage.files import Location
from govlake.storage.scratch import ScratchScope, materialize, scratch_folder


def test_removes_only_folders_created_within_scope(spark):
    outer_folder = scratch_folder(spark)
    with ScratchScope() as scope:
        scoped_folder = scratch_folder(spark)
        df = materialize(spark.range(3))
    result_df = materialize(df)
    scope.remove()
    assert (
        Location(spark, outer_folder).exists()
        and not Location(spark, scoped_folder).exists()
    )
    assert result_df.count() == 3


def test_does_not_remove_non_scratch_folder(spark, tmp_path):
    Location(spark, str(tmp_path)).remove_temporary_folder()
    assert tmp_path.exists()
