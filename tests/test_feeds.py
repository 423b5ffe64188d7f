import pytest

from govlake.sources.feeds import FeedFolder
from govlake.streaming.jobs import ItemHistory
from tests.support import assert_same_rows, make_feed, fetch_time


def test_missing_feed_is_empty_but_missing_folder_raises(spark, tmp_path):
    assert FeedFolder(spark, str(tmp_path))["cu_buckets"].isEmpty()
    with pytest.raises(FileNotFoundError):
        FeedFolder(spark, str(tmp_path / "typo"))["cu_buckets"]


def test_reads_feed_files_from_subfolders(spark, tmp_path):
    scans_df = make_feed(
        spark,
        "item_scans",
        [{"item_id": i, "ingestion_ts": fetch_time(1)} for i in "ab"],
    )
    partitioned_writer = scans_df.selectExpr("*", "item_id AS shard").write.partitionBy(
        "shard"
    )
    partitioned_writer.parquet(str(tmp_path / "item_scans.parquet"))
    feeds = FeedFolder(spark, str(tmp_path))
    assert_same_rows(feeds["item_scans"], scans_df)
    assert ItemHistory(spark, str(tmp_path / "job")).catch_up(feeds).count() == 2


def test_cutoff_timestamp_is_exclusive(spark, tmp_path):
    scans_df = make_feed(
        spark,
        "item_scans",
        [{"item_id": "a", "ingestion_ts": fetch_time(n)} for n in (1, 2)],
    )
    scans_df.write.parquet(str(tmp_path / "item_scans.parquet"))
    filtered_df = FeedFolder(spark, str(tmp_path)).before(fetch_time(2))["item_scans"]
    assert_same_rows(filtered_df.select("ingestion_ts"), [(fetch_time(1),)])
