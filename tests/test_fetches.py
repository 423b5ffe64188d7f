from collections import Counter

from pyspark.sql import functions as F

from govlake.sources.fetches import Fetches
from tests.support import assert_same_rows, fetch_time, make_df, collect_tuples


def test_large_backfill_partition_is_split_on_day_boundaries_and_sorted(
    spark, tmp_path
):
    input_df = make_df(
        spark,
        "id int, ingestion_ts timestamp",
        [(n, fetch_time(n % 6)) for n in range(60)],
    )
    input_df.coalesce(1).write.parquet(path := str(tmp_path / "feed"))
    sorted_df = Fetches(spark.read.parquet(path)).sorted_by_day(["id"], 20).rows
    rows = collect_tuples(
        sorted_df.select(F.spark_partition_id(), "ingestion_ts", "id")
    )
    assert_same_rows(sorted_df, input_df)
    assert rows == sorted(rows)
    assert list(Counter(partition_id for partition_id, *_ in rows).values()) == [
        20,
        20,
        20,
    ]
    assert len({row[:2] for row in rows}) == 6
