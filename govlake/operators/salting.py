"""Salt hot join keys to distribute them across tasks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from govlake.storage.scratch import materialize

ROWS_PER_SALT = 20_000
# Minimum target size of a salt, as a fraction of the hot keys' output; no cluster has enough tasks
# for a finer split. Fewer than 1 / MIN_KEY_FRACTION keys can exceed it, which bounds the salt table.
MIN_KEY_FRACTION = 1e-5


@dataclass(frozen=True)
class Salting:
    """Bucket counts for each hot key, and the columns hashed to assign rows to buckets.

    A key is split into ``_down`` buckets on the left side of the join and ``_across`` buckets on the
    right (``partners``), with one salt per pair of buckets. Only hot keys are salted, so replication
    is minimal. Salting only affects load balance: each matching pair of rows is joined exactly once.
    """

    salts: DataFrame | None
    spread_by: Sequence[Column | str]
    fans_out: bool = False
    row_count: int = 0
    """Total output rows across all keys, hot or not."""

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        key: str,
        spread_by: Sequence[Column | str],
        partners: DataFrame | None = None,
        rows_per_salt: int = ROWS_PER_SALT,
    ) -> "Salting":
        """Compute salt counts from each key's output row count. Null is treated as a regular key.

        For an inner join that fans out, pass the right side as ``partners``, with the same ``key``.
        """

        def count_by_key(input_df: DataFrame, count_col: str) -> DataFrame:
            grouped = input_df.groupBy(F.xxhash64(key).alias("_hashed"))
            return grouped.agg(F.count("*").cast("double").alias(count_col))

        key_counts = count_by_key(df, "rows").withColumn("partners", F.lit(1))
        if partners is not None:
            key_counts = count_by_key(df, "rows").join(
                count_by_key(partners, "partners"), "_hashed"
            )
        output_rows = F.col("rows") * F.col("partners")
        is_hot = output_rows > rows_per_salt
        observation = Observation()
        metrics = F.sum(output_rows).alias("all"), F.sum(
            F.when(is_hot, output_rows)
        ).alias("hot")
        hot_keys = materialize(key_counts.observe(observation, *metrics).where(is_hot))
        row_count = int(observation.get["all"] or 0)
        hot_row_count = observation.get["hot"]
        if hot_row_count is None:
            return cls(None, spread_by, row_count=row_count)
        num_salts = F.ceil(
            output_rows / max(rows_per_salt, hot_row_count * MIN_KEY_FRACTION)
        )
        # Equal bucket sizes on both sides minimize replication.
        ideal_right_buckets = F.floor(
            F.sqrt(num_salts * F.col("partners") / F.col("rows"))
        )
        right_buckets = F.greatest(F.least(ideal_right_buckets, num_salts), F.lit(1))
        salts = hot_keys.where(num_salts > 1).select(
            "_hashed",
            F.ceil(num_salts / right_buckets).alias("_down"),
            right_buckets.alias("_across"),
        )
        return cls(salts, spread_by, partners is not None, row_count)

    def scatter(self, df: DataFrame, key: Column, salt_col: str) -> DataFrame:
        """Salt the left side: hash each row to a bucket and replicate it per right-side bucket."""
        return self._salted(
            df, key, salt_col, F.hash(*self.spread_by), "_down", "_across"
        )

    def replicate(self, partners: DataFrame, key: Column, salt_col: str) -> DataFrame:
        """Salt the right side: hash each row to a bucket and replicate it per left-side bucket."""
        return self._salted(
            partners, key, salt_col, F.hash(*partners.columns), "_across", "_down"
        )

    def _salted(
        self,
        df: DataFrame,
        key: Column,
        salt_col: str,
        row_hash: Column,
        bucket_col: str,
        replica_col: str,
    ) -> DataFrame:
        with_counts = df.join(
            F.broadcast(self.salts), F.xxhash64(key) == F.col("_hashed"), "left"
        )
        salted = (
            with_counts.fillna(1, [bucket_col, replica_col])
            .withColumn(bucket_col, F.pmod(row_hash, F.col(bucket_col)))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )
            .select(
                *df.columns, F.expr(f"shiftleft(_down, 32) + _across AS {salt_col}")
            )
        )
        # Repartition explicitly on fan-out: AQE would coalesce the partitions based on input size.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return (
            salted.repartition(num_partitions, key, salt_col)
            if self.fans_out
            else salted
        )
