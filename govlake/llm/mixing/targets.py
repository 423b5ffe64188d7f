"""Compute the target size of each source in a mix."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maps a source's name and index (in code point order, nulls last) to its weight.
Weights = Callable[[Column, Column], Column]


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Look up weights by source name, using ``default`` for unlisted sources."""
    entries = [
        item for name, weight in weights.items() for item in (name, float(weight))
    ]
    return lambda name, _: F.coalesce(
        F.try_element_at(F.create_map(*map(F.lit, entries)), name), F.lit(default)
    )


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Assign weights to sources in index order, cycling through ``weights``."""
    return lambda _, index: F.lit([float(weight) for weight in weights])[
        index % len(weights)
    ]


def with_targets(
    sources: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Add ``number`` and ``target`` to a table with one row per ``source`` and its ``source_size``.

    A fraction ``share`` of the total size is allocated by weight. Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the others by weight.

    Uses water-filling: sources reach their caps in order of cap per unit weight. For each source,
    assuming that only the preceding sources are capped gives a candidate allocation per unit
    weight for the rest. The largest candidate is the solution.
    """
    index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = sources.withColumn("number", index).withColumns(
        {
            "weight": F.greatest(weights(F.col("source"), F.col("number")), F.lit(0.0)),
            "most": F.col("source_size") * max_epochs,
        }
    )
    window = Window.orderBy(F.try_divide("most", "weight").asc_nulls_last(), "number")
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def sum_preceding(column: str) -> Column:
        return F.coalesce(F.sum(column).over(preceding_rows), F.lit(0))

    per_weight = F.try_divide(
        F.sum("source_size").over(all_rows) * float(share) - sum_preceding("most"),
        F.sum("weight").over(all_rows) - sum_preceding("weight"),
    )
    max_per_weight = F.coalesce(F.max("per_weight").over(all_rows), F.lit(0.0))
    target = F.least(F.col("most").cast("double"), max_per_weight * F.col("weight"))
    candidates = weighted.withColumn("per_weight", per_weight)
    return candidates.select("source", "number", "source_size", target.alias("target"))
