"""Split the sources' block quotas across shards using a binary tree.

Each node holds the quotas for a range of shards and assigns a multivariate hypergeometric sample of
them to its left child. This is equivalent to shuffling all blocks and distributing them evenly, and
it preserves the quotas exactly while operating only on counts (Sanders et al., "Efficient Parallel
Random Sampling", 2018). All randomness is hashed from the seed, so task retries are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LEVELS_PER_EXCHANGE = 6


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Assign each ``shard`` a range of ``count`` blocks per source, starting at ``first``.

    ``quotas`` has one row per source ``number`` with its ``count``. A source's ranges are disjoint
    and cover its quota, and shard totals differ by at most one.
    """
    full_range = F.struct("number", F.lit(0).cast("long").alias("first"), "count")
    nodes = quotas.agg(
        F.sort_array(F.collect_list(full_range)).alias("ranges"),
        F.sum("count").alias("total"),
    ).withColumns(
        {"shards": F.lit(num_shards), "low": F.lit(0), "high": F.lit(num_shards)}
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = _bisect_nodes(nodes, seed)
        if level % _LEVELS_PER_EXCHANGE == 0:
            nodes = nodes.repartition(min(2**level, 1024), "low")
    return nodes.select(F.col("low").alias("shard"), F.inline("ranges"))


def hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes obtained when drawing without replacement.

    Uses the Gumbel-max trick, accumulating log odds from the probability ratios of consecutive
    counts. Counts whose tail probability is below 1e-20 by Hoeffding's bound are skipped.
    """
    mean = F.coalesce(
        F.try_divide(draws.cast("double") * successes, population), F.lit(0.0)
    )
    max_deviation = 5 * F.sqrt(F.least(successes, draws))
    min_count = F.greatest(
        F.lit(0), draws + successes - population, F.floor(mean - max_deviation)
    )
    max_count = F.least(successes, draws, F.ceil(mean + max_deviation))

    def make_state(log_odds: Column, score: Column, count: Column) -> Column:
        best = F.struct(score.alias("lead"), count.alias("count"))
        return F.struct(log_odds.alias("log_odds"), best.alias("best"))

    def update_state(acc: Column, count: Column) -> Column:
        ratio = (successes - count + 1) / count * (draws - count + 1)
        ratio /= population - successes - draws + count
        log_odds = F.when(count > min_count, acc.log_odds + F.log(ratio)).otherwise(0.0)
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, count), 12) + 0.5) / 2.0**52
        candidate = make_state(log_odds, log_odds - F.log(-F.log(uniform)), count)
        return candidate.withField("best", F.greatest(acc.best, candidate.best))

    initial = make_state(F.lit(0.0), F.lit(float("-inf")), min_count)
    return F.aggregate(F.sequence(min_count, max_count), initial, update_state).best[
        "count"
    ]


def _bisect_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node into two children. Single-shard nodes pass through unchanged."""

    def count_blocks(low: str, high: str) -> Column:
        return F.expr(f"total * {high} div shards - total * {low} div shards")

    def make_state(population: Column, draws: Column, drawn: Column) -> Column:
        return F.struct(
            population.alias("population"), draws.alias("draws"), drawn.alias("drawn")
        )

    def sample_source(acc: Column, source: Column) -> Column:
        source_seed = F.xxhash64(F.lit(seed), "low", "high", source.number)
        count = hypergeometric(acc.population, source["count"], acc.draws, source_seed)
        remaining = acc.population - source["count"]
        # Bind the count through a one-element array so it is evaluated once but used twice.
        return F.transform(
            F.array(count),
            lambda n: make_state(
                remaining, acc.draws - n, F.array_append(acc.drawn, n)
            ),
        )[0]

    def make_child(low: str, high: str, split_fn) -> Column:
        ranges = F.filter(
            F.zip_with("ranges", "drawn", split_fn), lambda source: source["count"] > 0
        )
        return F.struct(
            F.col(low).alias("low"), F.col(high).alias("high"), ranges.alias("ranges")
        )

    def slice_left(source: Column, drawn: Column) -> Column:
        return source.withField("count", drawn)

    def slice_right(source: Column, drawn: Column) -> Column:
        shifted = source.withField("first", source["first"] + drawn)
        return shifted.withField("count", source["count"] - drawn)

    initial = make_state(
        count_blocks("low", "high"),
        count_blocks("low", "middle"),
        F.array().cast("array<long>"),
    )
    nodes = nodes.withColumn("middle", F.shiftright(F.col("low") + F.col("high"), 1))
    nodes = nodes.withColumn(
        "drawn", F.aggregate("ranges", initial, sample_source).drawn
    )
    children = F.array(
        make_child("low", "middle", slice_left),
        make_child("middle", "high", slice_right),
    )
    return nodes.select("total", "shards", F.inline(children)).where("low < high")
