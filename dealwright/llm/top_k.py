"""Exact top-k inner product search, implemented as a Voronoi kNN join.

Vectors are projected onto a unit sphere where a larger inner product means a smaller distance
(Neyshabur and Srebro, "On Symmetric and Asymmetric LSHs for Inner Product Search", ICML 2015), and
partitioned into cells by nearest pivot. Per-cell statistics bound the distance from a pivot to the
neighbours of its queries. Each data row is replicated only to the cell groups that may need it, and
each group is processed in blocks of bounded size (Lu et al., "Efficient Processing of k Nearest
Neighbor Joins using MapReduce", VLDB 2012). Unclustered vectors cannot be pruned, in which case
every data block is compared with every query block.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from dealwright.llm.batches import make_batch_udf, lengths_to_offsets
from dealwright.llm.expressions import with_struct_fields
from dealwright.session import create_local_df, materialize

# Exceeds the accumulated rounding error of the few distances summed in a bound.
DISTANCE_SLACK = 1e-5

MAX_SCORES_PER_BATCH = 2**21
MAX_COMPONENTS_PER_BATCH = 2**16

MAX_SCORE = 2**63 - 1
NO_SCORE = -(2**63)


@dataclass(frozen=True)
class JoinSettings:
    """The number of cells, and the approximate number of queries and data rows per task."""

    pivots: int = 512
    block_queries: int = 8192
    block_rows: int = 8192


@dataclass(frozen=True)
class SphereProjection:
    """Unit-sphere projection for up to ``width`` dimensions and data norms up to ``longest``."""

    width: int
    longest: float
    pivots: np.ndarray | None = None

    def lift(self, vectors: pa.Array, as_queries: bool) -> np.ndarray:
        points = _as_matrix(vectors, self.width).astype(np.float64)
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        if as_queries:
            return np.hstack([points / np.maximum(norms, 1), np.zeros_like(norms)])
        extra_component = np.sqrt(np.maximum(1 - (norms / self.longest) ** 2, 0))
        return np.hstack([points / self.longest, extra_component])

    def distances_to_pivots(self, points: np.ndarray) -> np.ndarray:
        squared_norms = (points**2).sum(axis=1)[:, None] + (self.pivots**2).sum(axis=1)
        return np.sqrt(np.maximum(squared_norms - 2 * points @ self.pivots.T, 0))

    def with_cells(self, df: DataFrame, as_queries: bool) -> DataFrame:
        """Add each vector's nearest pivot as ``cell``, and the ``distance`` to it."""

        def find_nearest_pivot(vectors: pa.Array) -> list[np.ndarray]:
            distances = self.distances_to_pivots(self.lift(vectors, as_queries))
            return [distances.argmin(axis=1), distances.min(axis=1)]

        cell_udf = make_batch_udf(
            find_nearest_pivot, "cell int, distance double", MAX_COMPONENTS_PER_BATCH
        )
        return with_struct_fields(df, cell_udf("vector"))


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x), or null if x is null or not finite."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(value * scale))

    return transform(vector, quantize_component)


def top_k_inner_products(
    queries: DataFrame, data: DataFrame, k: int, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return up to k best matches per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Self-matches
    (same id) are excluded, and ties go to the smaller id. Rows with a null id, vector or component
    are dropped, and duplicate ids are deduplicated by keeping the minimum vector. Shorter vectors
    are zero-padded. Scores are exact, but clamped to the 64-bit range. If either input is empty,
    the result is empty.
    """
    spark = data.sparkSession
    queries = materialize(_clean_vectors(queries))
    data = materialize(_clean_vectors(data))
    if k < 1 or queries.isEmpty() or data.isEmpty():
        return create_local_df(
            spark, [], "query_id long, rank int, vec_id long, score long"
        )

    sphere = _build_sphere_projection(queries, data, settings.pivots)
    queries = materialize(sphere.with_cells(queries, as_queries=True))
    query_counts, search_radii = _cell_bounds(
        sphere, queries, sphere.with_cells(data, as_queries=False), k
    )
    cell_to_group = _group_cells(sphere, query_counts, settings.block_queries)
    queries = queries.withColumn("group", lit(cell_to_group.tolist())[col("cell")])
    data = materialize(_with_groups(sphere, data, search_radii, cell_to_group))
    data = data.withColumn("group", explode("groups"))

    # Small enough to broadcast: one row per group, and no more groups than pivots.
    block_counts = broadcast(
        _block_counts(queries, "query_block", settings.block_queries).join(
            _block_counts(data, "data_block", settings.block_rows), "group"
        )
    )
    cogroup_keys = ("group", "query_block", "data_block")
    query_side = _replicate_across_blocks(
        queries.join(block_counts, "group"), "query_block", "data_block"
    )
    data_side = _replicate_across_blocks(
        data.join(block_counts, "group"), "data_block", "query_block"
    )
    block_top_k = (
        query_side.groupBy(*cogroup_keys)
        .cogroup(data_side.groupBy(*cogroup_keys))
        .applyInArrow(
            partial(_compute_block_top_k, width=sphere.width, k=k),
            "query_id long, vec_id long, score long",
        )
    )
    score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        block_top_k.withColumn("rank", row_number().over(score_window))
        .filter(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid_df = df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _build_sphere_projection(
    queries: DataFrame, data: DataFrame, pivots: int
) -> SphereProjection:
    """Build the projection, sampling pivots by id hash: half from queries, half from data."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    width, max_norm = data.agg(
        F.max(F.size("vector")), sqrt(F.max(squared_norm))
    ).first()
    (query_width,) = queries.agg(F.max(F.size("vector"))).first()
    sphere = SphereProjection(max(width, query_width), max(max_norm, 1.0))

    def sample_pivots(df: DataFrame, as_queries: bool) -> np.ndarray:
        sample = df.orderBy(xxhash64("vec_id")).limit(max(pivots // 2, 1)).toArrow()
        return sphere.lift(sample["vector"].combine_chunks(), as_queries)

    points = np.vstack([sample_pivots(queries, True), sample_pivots(data, False)])
    return replace(sphere, pivots=np.unique(points, axis=0))


def _cell_bounds(
    sphere: SphereProjection, queries: DataFrame, data: DataFrame, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's query count and the search radius around its pivot.

    Suppose k + 1 rows, possibly including the query itself, lie within t of the pivot. A query
    within r of the pivot then has its k nearest neighbours within r + t of itself, and therefore
    within 2r + t of the pivot.
    """
    distance_window = Window.partitionBy("cell").orderBy("distance")
    nearest = (
        data.select(
            "cell", "distance", row_number().over(distance_window).alias("rank")
        )
        .filter(col("rank") <= k + 1)
        .toArrow()
    )
    cells = nearest["cell"].to_numpy()
    distances = nearest["distance"].to_numpy()
    pivot_distances = sphere.distances_to_pivots(sphere.pivots)
    query_counts = np.zeros(len(pivot_distances), np.int64)
    search_radii = np.full(len(pivot_distances), -np.inf)
    cell_stats = queries.groupBy("cell").agg(count("*"), F.max("distance"))
    for cell, size, radius in cell_stats.collect():
        upper_bounds = np.append(
            pivot_distances[cell, cells] + distances, np.full(k + 1, np.inf)
        )
        query_counts[cell], search_radii[cell] = (
            size,
            2 * radius + np.partition(upper_bounds, k)[k] + DISTANCE_SLACK,
        )
    return query_counts, search_radii


def _group_cells(
    sphere: SphereProjection, query_counts: np.ndarray, block_queries: int
) -> np.ndarray:
    """Greedily pack neighbouring cells into block-sized groups so that they share data rows."""
    pivot_distances = sphere.distances_to_pivots(sphere.pivots)
    cell_to_group = np.full(len(query_counts), -1)
    while len(unassigned := np.flatnonzero((cell_to_group < 0) & (query_counts > 0))):
        nearest_cells = unassigned[
            np.argsort(pivot_distances[unassigned[0], unassigned], kind="stable")
        ]
        num_cells = np.searchsorted(
            np.cumsum(query_counts[nearest_cells]), block_queries, side="right"
        )
        cell_to_group[nearest_cells[: max(num_cells, 1)]] = cell_to_group.max() + 1
    return cell_to_group


def _with_groups(
    sphere: SphereProjection,
    data: DataFrame,
    search_radii: np.ndarray,
    cell_to_group: np.ndarray,
) -> DataFrame:
    """Add ``groups``, listing every group with a cell whose search radius covers the row."""
    membership = (cell_to_group[:, None] == np.arange(cell_to_group.max() + 1)).astype(
        np.float32
    )

    def find_target_groups(vectors: pa.Array) -> list[pa.Array]:
        in_radius = (
            sphere.distances_to_pivots(sphere.lift(vectors, as_queries=False))
            <= search_radii
        )
        group_mask = in_radius @ membership > 0
        groups = np.nonzero(group_mask)[1].astype(np.int32)
        return [
            pa.ListArray.from_arrays(lengths_to_offsets(group_mask.sum(axis=1)), groups)
        ]

    groups_udf = make_batch_udf(
        find_target_groups, "groups array<int>", MAX_COMPONENTS_PER_BATCH
    )
    return with_struct_fields(data, groups_udf("vector"))


def _block_counts(df: DataFrame, block_col: str, size: int) -> DataFrame:
    return df.groupBy("group").agg(ceil(count("*") / size).alias(f"{block_col}s"))


def _replicate_across_blocks(
    df: DataFrame, block_col: str, other_block_col: str
) -> DataFrame:
    """Hash each row to a block on its own side and replicate it to every block on the other."""
    return df.select(
        "group",
        pmod(xxhash64("vec_id"), f"{block_col}s").alias(block_col),
        explode(sequence(lit(0), col(f"{other_block_col}s") - 1)).alias(
            other_block_col
        ),
        "vec_id",
        "vector",
    )


def _compute_block_top_k(
    queries: pa.Table, data: pa.Table, *, width: int, k: int
) -> pa.Table:
    data = data.sort_by("vec_id")
    ids = data["vec_id"].to_numpy()
    vectors = _as_matrix(data["vector"].combine_chunks(), width)
    candidates = [np.zeros((0, 3), np.int64)]
    for batch in queries.to_batches(max(MAX_SCORES_PER_BATCH // (len(ids) + 1), 1)):
        query_ids = batch["vec_id"].to_numpy()
        query_idx = np.arange(len(batch))
        scores = _inner_products(_as_matrix(batch["vector"], width), vectors)
        scores[query_ids[:, None] == ids] = NO_SCORE
        for _ in range(min(k, len(ids))):
            top_idx = scores.argmax(axis=1)
            candidates.append(
                np.column_stack([query_ids, ids[top_idx], scores[query_idx, top_idx]])
            )
            scores[query_idx, top_idx] = NO_SCORE
    results = np.vstack(candidates)
    return pa.table(
        list(results[results[:, 2] != NO_SCORE].T), ["query_id", "vec_id", "score"]
    )


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, in doubles if all sums fit in 53 bits, else in big integers."""
    left = queries.astype(np.float64)
    right = vectors.astype(np.float64)
    if np.abs(left).sum(axis=1).max(initial=0) * np.abs(right).max(initial=0) < 2**52:
        return (left @ right.T).astype(np.int64)
    exact = queries.astype(object) @ vectors.astype(object).T
    return np.clip(exact, -MAX_SCORE, MAX_SCORE).astype(np.int64)


def _as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix
