"""Cluster near-duplicate embeddings by cosine similarity.

Identical vectors are counted and deduplicated before the search. Each vector is indexed in one
inverted list and probes the lists whose boundary is nearby. A label's lists are bucketed into cells,
and cells with too many vectors or queries are split into tiles, so skewed labels or lists do not
increase task size. Tiles emit a link count and one edge per vector instead of all matching pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from govlake.llm.common.classes import with_connected_components
from govlake.llm.common.rows import digest, pack_rows, unpack_rows
from govlake.llm.embeddings.quantizer import Quantizer, padded_width
from govlake.llm.embeddings.tiles import index_batch, search_tile, normalize_vectors
from govlake.operators.frames import empty_frame
from govlake.operators.joins import join_dimension
from govlake.storage.scratch import materialize

_MATCHES_SCHEMA = "node binary, linked long, root binary"


@dataclass(frozen=True)
class IndexSettings:
    """IVF-PQ index settings. Training uses at most ``sample_rows`` vectors; all vectors are indexed.

    For n vectors there are about sqrt(n) inverted lists, with at least eight training vectors per
    list. Assuming a neighbor at the threshold lies in a random direction, a list is probed if its
    boundary is within ``deviations`` standard deviations of the neighbor's displacement toward it.
    Setting ``deviations`` to the square root of the vector dimension guarantees full recall.
    """

    sample_rows: int = 20_000
    deviations: float = 3.5
    tile_rows: int = 4096


def link_embeddings(
    df: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    threshold: float = 0.98,
    index: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Add ``n_links`` and ``component_id``, the smallest integer key in the connected component.

    Two rows are linked if they share a label, the index finds the pair, and their double-precision
    cosine similarity is at least ``threshold``. ``n_links`` counts the other directly linked rows.

    A row has no links if its label is null, or its vector is null, empty, all zeros, or contains a
    null or non-finite element. Vectors of different dimensions are never linked. Duplicate rows are
    linked to each other and all returned. Rows with a null key are linked as usual, and
    ``component_id`` is null if every key in the component is null. Empty input gives empty output.
    Output columns overwrite input columns of the same name.
    """
    content = F.struct(F.col(label).alias("label"), F.col(vector).alias("vector"))
    keyed = pack_rows(
        df,
        id=F.col(key).cast("long"),
        node=F.when(
            F.col(label).isNotNull() & _is_valid_vector(vector),
            digest(F.to_json(content)),
        ),
        scope=F.struct(F.col(label).alias("label"), F.size(vector).alias("width")),
        vector=F.col(vector),
    )
    vectors = materialize(
        keyed.where("node IS NOT NULL")
        .groupBy("node", "scope", "vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    matches = materialize(_search_neighbors(vectors.drop("id"), threshold, index))
    edges = matches.selectExpr("node AS source", "root AS target")
    components = with_connected_components(
        vectors.select("node", "id", "copies"), edges
    )
    link_counts = matches.groupBy("node").agg(F.sum("linked").alias("linked"))
    components = join_dimension(components, link_counts, "node", ["linked"])
    return unpack_rows(
        join_dimension(keyed, components, "node", ["copies", "linked", "component_id"]),
        n_links=F.coalesce(F.col("copies") - 1, F.lit(0))
        + F.coalesce("linked", F.lit(0)),
        component_id=F.coalesce("component_id", "id"),
    )


def _is_valid_vector(vector: str) -> Column:
    all_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return all_finite & F.exists(vector, lambda x: x != 0)


def _search_neighbors(
    vectors: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    num_vectors, dim = vectors.agg(
        F.count("*"), F.mode("scope.width", deterministic=True)
    ).first()
    if not num_vectors:
        return empty_frame(vectors.sparkSession, _MATCHES_SCHEMA)
    quantizer = _fit_quantizer(
        vectors, num_vectors, padded_width(dim), settings.sample_rows
    )
    radius = math.sqrt(max(2 - 2 * threshold, 0))
    margin = radius * min(settings.deviations / math.sqrt(dim), 1)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from index_batch(batch, quantizer, radius, margin)

    def search(queries: pa.Table, members: pa.Table) -> pa.Table:
        return search_tile(queries, members, quantizer, threshold)

    index_schema = StructType.fromDDL(
        "home int, codes binary, floor double, probes array<int>"
    )
    num_cells = F.ceil(F.count("*") / settings.tile_rows).alias("cells")
    with_cells = join_dimension(
        vectors, vectors.groupBy("scope").agg(num_cells), "scope", ["cells"]
    )
    entries = materialize(
        with_cells.mapInArrow(
            index_partition, StructType([*with_cells.schema, *index_schema])
        )
    )
    queries, members = _assign_tiles(entries, settings.tile_rows)
    return (
        queries.groupBy("tile")
        .cogroup(members.groupBy("tile"))
        .applyInArrow(search, _MATCHES_SCHEMA)
    )


def _fit_quantizer(
    vectors: DataFrame, num_vectors: int, dim: int, sample_rows: int
) -> Quantizer:
    oversampled = vectors.where(
        F.pmod(F.xxhash64("node"), F.lit(num_vectors)) < 1.1 * sample_rows
    )
    sample = (
        oversampled.orderBy("node")
        .limit(sample_rows)
        .select("vector")
        .toArrow()["vector"]
    )
    num_lists = max(min(math.isqrt(num_vectors), len(sample) // 8), 1)
    return Quantizer.fit(normalize_vectors(sample, dim), num_lists)


def _assign_tiles(entries: DataFrame, tile_rows: int) -> tuple[DataFrame, DataFrame]:
    """Key queries and members by ``tile``. A query shares exactly one tile with each probed member."""

    def get_cell_key(list_id: Column) -> Column:
        return F.struct("scope", (list_id % F.col("cells")).alias("number"))

    members = entries.withColumn("cell", get_cell_key(F.col("home")))
    queries = entries.withColumn(
        "cell", F.explode(F.array_distinct(F.transform("probes", get_cell_key)))
    )
    grid_rows = members.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_rows).alias("rows")
    )
    grid_columns = queries.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_rows).alias("columns")
    )
    grids = materialize(grid_rows.join(grid_columns, "cell"))

    def salt_and_replicate(
        df: DataFrame, salt_axis: str, replica_axis: str, *extra_cols: str
    ) -> DataFrame:
        tiled = join_dimension(df, grids, "cell", ["rows", "columns"], how="inner")
        tiled = tiled.withColumn(
            salt_axis, F.pmod(F.xxhash64("node"), F.col(salt_axis))
        )
        tiled = tiled.withColumn(
            replica_axis, F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1))
        )
        tile = F.struct("cell", "rows", "columns").alias("tile")
        # Both sides derive from the same DataFrame, so alias the columns to disambiguate the cogroup.
        column_names = ["node", "copies", "vector", *extra_cols]
        return tiled.select(tile, *(F.col(name).alias(name) for name in column_names))

    return (
        salt_and_replicate(queries, "columns", "rows", "probes"),
        salt_and_replicate(members, "rows", "columns", "home", "codes", "floor"),
    )
