"""Near-duplicate detection for embeddings, using spherical k-means cells and blocked cosine similarity in each cell.

Each vector is assigned to the cell of its nearest centroid (its home cell) and replicated to every cell with a nearby
boundary. If two similar vectors have different home cells, one is within half their distance of the boundary between
those cells, so that margin guarantees full recall regardless of centroid quality. In high dimensions a much smaller
margin is enough, because only a small part of their distance is perpendicular to any one boundary.

Each cell is processed in tiles (pairs of blocks), which spreads a skewed cell over many tasks. A tile emits link counts
and a spanning forest instead of all matching pairs. One vector is kept per connected component.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.columns import column, aliased_exprs, require_columns
from siftwell.functions.draws import DEFAULT_SEED, seeded_hash, is_in_sample
from siftwell.llm.arrays import list_column
from siftwell.llm.components import connected_components
from siftwell.llm.stored import MaterializedTable, join_materialized, materialize

BLOCK_ROWS = 2048
# Cap the centroid matrix at 64 MB, since it is sent to every task.
_MAX_CENTROID_VALUES = 2**23
_PRODUCTS_PER_STEP = 2**22
_LLOYD_STEPS = 4
_DEVIATIONS = 5
_FINGERPRINT = ["hash_a", "hash_b"]
_CELL = ["label", "dimension", "cell"]


def link_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    reach: float | None = None,
    sample_per_cell: int = 64,
    seed: int = DEFAULT_SEED,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``, per ``within`` group if given.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` for each row.
    Centroids are fitted on about ``sample_per_cell`` vectors each, then all vectors are assigned to cells. ``reach``
    scales the replication margin, and 1 guarantees full recall. It defaults to 1 up to 25 dimensions. Above that, it
    covers five standard deviations of a randomly oriented difference, missing fewer than one such link in a million.

    A row has no links if its id or ``within`` is null, or its vector is null, zero, or has a null or non-finite
    element. Vectors of different dimensions are never linked. Duplicate rows are linked like any identical vectors.
    """
    if not 0 < threshold <= 1 or (reach or 0) < 0:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the reach cannot be negative"
        )
    require_columns(vectors, [id_column, vector_column, *([within] if within else [])])
    rows = vectors.select(
        column(id_column).cast("bigint").alias("vec_id"),
        (column(within) if within else F.lit(0)).alias("label"),
        column(vector_column).alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    has_keys = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    is_valid = F.coalesce(
        has_keys & is_finite & F.exists("vector", lambda value: value != 0),
        F.lit(False),
    )
    hashes = {name: F.xxhash64(F.lit(name), "label", "vector") for name in _FINGERPRINT}
    valid_rows = rows.filter(is_valid).withColumns(hashes)
    dedup_aggs = [F.min("vec_id").alias("point"), F.count("*").alias("weight")]
    value_aggs = [F.first(name).alias(name) for name in ("label", "vector")]
    points = materialize(
        valid_rows.groupBy(*_FINGERPRINT)
        .agg(*dedup_aggs, *value_aggs)
        .withColumn("dimension", F.size("vector"))
    )

    centroids = _spherical_k_means(points, sample_per_cell, seed)
    reach = (
        min(1, _DEVIATIONS / math.sqrt(centroids.shape[1])) if reach is None else reach
    )
    margin = reach * math.sqrt(2 - 2 * threshold) / 2
    tile_results = materialize(
        _compare_in_tiles(
            materialize(_place(points.table, centroids, margin)).table, threshold
        )
    ).table
    link_counts = tile_results.groupBy("point").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(tile_results.select("point", "root")).toDF(
        "point", "component"
    )
    joined = points.table.join(link_counts, "point", "left").join(
        components, "point", "left"
    )
    result_columns = aliased_exprs(
        n_links="coalesce(n_links, 0) + weight - 1",
        component="coalesce(component, point)",
    )
    point_results = joined.select(*_FINGERPRINT, "weight", *result_columns)
    valid_results = join_materialized(
        valid_rows,
        materialize(point_results),
        _FINGERPRINT,
        spread_by=["vec_id"],
        count="weight",
    )
    invalid_results = rows.filter(~is_valid).selectExpr(
        "vec_id", "bigint(0) AS n_links", "vec_id AS component_id"
    )
    result = invalid_results.union(
        valid_results.select("vec_id", "n_links", "component")
    )
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """L2-normalize the vectors, then pad or truncate them to ``width``. Resizing never increases pairwise distances."""
    matrix = np.zeros((len(vectors), width))
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        mask = lengths == length
        rows = (
            pc.list_flatten(vectors.filter(mask))
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        rows /= np.abs(rows).max(axis=1, keepdims=True)
        matrix[mask, :length] = (rows / np.linalg.norm(rows, axis=1, keepdims=True))[
            :, :width
        ]
    return matrix


def _iter_normalized_batches(
    batches: Iterable[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    chunk_size = max(1, _PRODUCTS_PER_STEP // len(centroids))
    for batch in batches:
        for offset in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(offset, chunk_size)
            yield chunk, _normalize_vectors(chunk["vector"], centroids.shape[1])


def _spherical_k_means(
    points: MaterializedTable, sample_per_cell: int, seed: int
) -> np.ndarray:
    """Fit unit-norm centroids, choosing k from the size of the largest (label, dimension) group."""
    if not points.n_rows:
        return np.ones((1, 1))
    group_sizes = points.table.groupBy("label", "dimension").count()
    max_group_size, width = group_sizes.agg(
        F.max(F.struct("count", "dimension"))
    ).first()[0]
    # Cap the target cell size at half a block, since each extra block replicates the cell's vectors again.
    rows_per_cell = min(math.sqrt(8 * max_group_size), BLOCK_ROWS / 2)
    n_cells = math.ceil(
        min(max_group_size / rows_per_cell, _MAX_CENTROID_VALUES / width)
    )
    hashed = points.table.select(
        "vector", seeded_hash(["point"], seed, "k-means").alias("drawn")
    )
    sample = materialize(
        hashed.filter(
            is_in_sample(F.col("drawn"), n_cells * sample_per_cell / points.n_rows)
        )
    ).table
    centroids = _normalize_vectors(
        hashed.orderBy("drawn").limit(n_cells).toArrow()["vector"], width
    )
    for _ in range(_LLOYD_STEPS):
        sums = _cell_sums(sample, centroids)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def _cell_sums(sample: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Sum the vectors nearest to each centroid, in fixed point so the result is independent of partitioning."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids.shape, np.int64)
        for _, rows in _iter_normalized_batches(batches, centroids):
            np.add.at(
                sums,
                (rows @ centroids.T).argmax(axis=1),
                (rows * 2**30).astype(np.int64),
            )
        yield pa.record_batch({"place": np.flatnonzero(sums), "total": sums[sums != 0]})

    partial_sums = sample.mapInArrow(sum_partition, "place bigint, total bigint")
    totals = partial_sums.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(centroids.shape)
    sums.flat[totals["place"].to_numpy()] = totals["total"].to_numpy()
    return sums


def _place(points: DataFrame, centroids: np.ndarray, margin: float) -> DataFrame:
    """Add each point's ``home`` cell and ``cells``: the home cell plus those whose boundary is within ``margin``."""

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squared_norms = np.square(centroids).sum(axis=1)
        for chunk, rows in _iter_normalized_batches(batches, centroids):
            similarities = rows @ centroids.T
            home_cells = similarities.argmax(axis=1)
            centroid_distances = np.sqrt(
                np.maximum(
                    squared_norms[home_cells, None]
                    + squared_norms
                    - 2 * centroids[home_cells] @ centroids.T,
                    0,
                )
            )
            within_margin = (
                similarities.max(axis=1, keepdims=True) - similarities
                <= margin * centroid_distances + 1e-7
            )
            cells = list_column([np.flatnonzero(row) for row in within_margin])
            yield chunk.append_column("home", pa.array(home_cells)).append_column(
                "cells", cells
            )

    inputs = points.drop(*_FINGERPRINT)
    return inputs.mapInArrow(
        assign_cells, f"{inputs.schema.toDDL()}, home bigint, cells array<bigint>"
    )


def _compare_in_tiles(points: DataFrame, threshold: float) -> DataFrame:
    """Return ``n_links`` and ``root`` (the smallest connected point) within each tile, for every linked point."""
    assignments = points.withColumn("cell", F.explode("cells")).withColumn(
        "resides", F.col("cell") == F.col("home")
    )
    counts = assignments.groupBy(*_CELL).agg(
        F.count("*").alias("n"), F.count_if("resides").alias("n_residents")
    )
    with_counts = join_materialized(
        assignments,
        materialize(counts.filter("n_residents > 0 AND n > 1")),
        _CELL,
        spread_by=["point"],
        count="n",
    )
    # Home points go in a cell's first blocks and replicas in the rest. Replicas need no comparison with each other.
    n_home_blocks = F.ceil(F.col("n_residents") / BLOCK_ROWS)
    n_replica_blocks = F.ceil((F.col("n") - F.col("n_residents")) / BLOCK_ROWS)
    point_hash = F.xxhash64("point")
    is_home = F.col("resides")
    block = F.when(is_home, F.pmod(point_hash, n_home_blocks)).otherwise(
        n_home_blocks + F.pmod(point_hash, n_replica_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0), n_home_blocks + F.when(is_home, n_replica_blocks).otherwise(0) - 1
    )
    block_pairs = with_counts.withColumn("block", block).withColumn(
        "partner", F.explode(partner_blocks)
    )
    tiled = block_pairs.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold)

    tiles = tiled.drop("n", "n_residents", "resides", "partner").groupBy(
        *_CELL, "low", "high"
    )
    return tiles.applyInArrow(compare, "point bigint, n_links bigint, root bigint")


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("point").combine_chunks()
    cell, low, high, dimension = (
        tile[name][0].as_py() for name in ("cell", "low", "high", "dimension")
    )
    points, weights, home_cells, blocks = (
        tile[name].to_numpy() for name in ("point", "weight", "home", "block")
    )
    rows = _normalize_vectors(tile["vector"], dimension)
    low_indices = np.flatnonzero(blocks == low)
    high_indices = np.flatnonzero(blocks == high)
    is_similar = rows[low_indices] @ rows[high_indices].T >= threshold
    src, dst = np.nonzero(np.triu(is_similar, 1) if low == high else is_similar)
    src, dst = low_indices[src], high_indices[dst]

    # Points replicated to each other's home cells are compared twice; count the pair only in the lower-numbered cell.
    cells = tile["cells"].chunk(0)
    assignment_keys = (
        cells.flatten().to_numpy() * len(points)
        + cells.value_parent_indices().to_numpy()
    )
    is_duplicate = home_cells[dst] < cell
    is_duplicate[is_duplicate] = np.isin(
        (home_cells[dst] * len(points) + src)[is_duplicate], assignment_keys
    )
    src, dst = src[~is_duplicate], dst[~is_duplicate]

    n_links = np.bincount(src, weights[dst], len(points)) + np.bincount(
        dst, weights[src], len(points)
    )
    roots = points[_component_roots(len(points), src, dst)]
    return pa.table(
        {"point": points, "n_links": n_links.astype(np.int64), "root": roots}
    ).filter(n_links > 0)


def _component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
