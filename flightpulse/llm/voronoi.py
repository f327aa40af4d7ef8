"""An exact top-k inner product join using Voronoi partitioning, based on Lu et al. (2012).

Data and query vectors are each partitioned by their nearest pivot. A data cell is summarised by its
radius, its maximum vector norm, and the distance from the pivot that covers enough members for a
full result. These summaries give each query a lower bound on its k-th best score and an upper bound
on its score in each cell. A query group is joined only with the cells that survive pruning, and
each resulting tile is scored by matrix multiplication.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightpulse.functions.columns import is_finite
from flightpulse.llm.arrays import slice_by_weight, ranges
from flightpulse.llm.frames import configure_arrow_batch_size, stored

# Target number of vector components per data block; larger cells are split. Query blocks are an
# eighth of this size. Larger blocks reduce row replication.
BLOCK_VALUES = 2**20

# Maximum number of vector components in each side's pivots, which are shipped to every task.
MAX_PIVOT_VALUES = 2**19

# Bounds are widened by this fraction of the maximum possible score, far above any rounding error.
_FLOAT_TOLERANCE = 1e-9

_MAX_MATRIX_ELEMENTS = 2**21
_INT64_INFO = np.iinfo(np.int64)


class CellSummaries(NamedTuple):
    """Pruning statistics for each non-empty cell.

    ``longest`` is the maximum vector norm. ``reach`` is a distance from the pivot that covers
    enough members for a full result, or infinity if no block of the cell has that many.
    """

    cells: np.ndarray
    blocks: np.ndarray
    pivots: np.ndarray
    radius: np.ndarray
    longest: np.ndarray
    reach: np.ndarray


def quantise_vector(vector_col: str, scale: float) -> Column:
    """Multiply each component by ``scale`` and floor it as a double, keeping nulls and infinities."""

    def scale_and_floor(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.rint(scaled) - (F.rint(scaled) > scaled).cast("int")

    return F.transform(vector_col, scale_and_floor)


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int = 10, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``vector``, an array of integer values. A query never matches
    its own id, and matches all other rows if there are fewer than ``k``. Ties are broken by the
    smaller id. Scores are exact, but are clamped to the range of a long.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors, including empty ones, are zero-padded. Rows are deduplicated by id, keeping the vector
    that sorts last. Empty input returns no rows. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    configure_arrow_batch_size(data.sparkSession)
    queries, data = _prepare_vectors(queries), _prepare_vectors(data)
    (query_count, query_dims), (data_count, data_dims) = (
        df.agg(F.count("*"), F.max(F.size("vector"))).first() for df in (queries, data)
    )
    dimensions = max(query_dims or 1, data_dims or 1)
    data_block_rows, query_block_rows = (
        math.ceil(block_values / dimensions / divisor) for divisor in (1, 8)
    )

    data_pivots = _choose_pivots(data, data_count, data_block_rows, dimensions)
    assigned_data = _assign_cells(data, data_pivots, data_block_rows)
    query_pivots = _choose_pivots(queries, query_count, query_block_rows, dimensions)
    routed_queries = _pack_blocks(
        _assign_cells(queries, query_pivots, query_block_rows)
    ).mapInArrow(
        partial(
            _route_queries,
            summaries=_summarise_cells(assigned_data, data_pivots, k + 1),
        ),
        "cell long, block long, queries array<struct<vec_id long, vector array<double>>>",
    )
    # Force a sort-merge join: Spark cannot estimate the size of the routed queries and would
    # otherwise broadcast them.
    tiles = routed_queries.hint("merge").join(
        _pack_blocks(assigned_data), ["cell", "block"]
    )
    score_tiles = partial(_compute_tile_top_k, k=k, dimensions=dimensions)
    candidates = tiles.mapInArrow(score_tiles, "query_id long, vec_id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")
    )
    valid_df = typed_df.where(
        F.col("vec_id").isNotNull() & F.forall("vector", is_finite)
    )
    return stored(
        valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors"
    )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions))
    flat_indices = ranges(
        np.arange(len(vectors)) * dimensions, vectors.value_lengths().to_numpy()
    )
    matrix.ravel()[flat_indices] = vectors.flatten().to_numpy()
    return matrix


def _choose_pivots(
    df: DataFrame, row_count: int, block_rows: int, dimensions: int
) -> np.ndarray:
    """Sample distinct pivots by hash. Smaller cells prune better; larger ones have less overhead."""
    target_count = max(2 * row_count // block_rows, math.isqrt(row_count) // 4)
    num_pivots = max(1, min(target_count, MAX_PIVOT_VALUES // dimensions))
    vector_hash = F.xxhash64("vector")
    pivots_df = df.groupBy(F.pmod(vector_hash, num_pivots).alias("slot")).agg(
        F.min_by("vector", vector_hash)
    )
    return _to_matrix(
        pivots_df.toArrow().sort_by("slot").column(1).combine_chunks(), dimensions
    )


def _assign_cells(df: DataFrame, pivots: np.ndarray, block_rows: int) -> DataFrame:
    """Assign each vector to its nearest pivot's cell and to a block within that cell.

    Adds ``cell``, ``distance`` (to the pivot), ``length`` (L2 norm), ``block`` and ``blocks`` (the
    cell's block count).
    """

    def assign_nearest_pivot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        squared_norms = (pivots**2).sum(axis=1)
        width = max(pivots.shape)
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in _steps(len(batch), width)
        ):
            vectors = _to_matrix(sub_batch["vector"], pivots.shape[1])
            cells = (squared_norms - 2 * vectors @ pivots.T).argmin(axis=1)
            norms = (
                np.linalg.norm(matrix, axis=1)
                for matrix in (vectors - pivots[cells], vectors)
            )
            yield pa.record_batch(
                [*sub_batch.columns, cells, *norms], assigned_schema.names
            )

    assigned_schema = StructType.fromDDL(
        "vec_id long, vector array<double>, cell long, distance double, length double"
    )
    assigned_df = stored(
        df.mapInArrow(assign_nearest_pivot, assigned_schema), "voronoi-cells"
    )
    block_counts = assigned_df.groupBy("cell").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    # One row per pivot, so ``MAX_PIVOT_VALUES`` bounds the broadcast size.
    return assigned_df.join(F.broadcast(block_counts), "cell").withColumn(
        "block", block
    )


def _pack_blocks(assigned_df: DataFrame) -> DataFrame:
    rows = F.collect_list(F.struct("vec_id", "vector")).alias("rows")
    return assigned_df.groupBy("cell", "block").agg(rows)


def _summarise_cells(
    assigned_df: DataFrame, pivots: np.ndarray, min_members: int
) -> CellSummaries:
    """Compute cell statistics, aggregating by block first so no task sorts an entire large cell."""
    kth_distance = F.get(
        F.sort_array(F.collect_list("distance")), min_members - 1
    ).alias("reach")
    cell_stats = (
        assigned_df.groupBy("cell", "blocks", "block")
        .agg(
            F.max("distance").alias("radius"),
            F.max("length").alias("length"),
            kth_distance,
        )
        .groupBy("cell", "blocks")
        .agg(
            F.max("radius"),
            F.max("length"),
            F.coalesce(F.min("reach"), F.lit(math.inf)),
        )
    )
    cells, block_counts, *stats = (
        column.to_numpy() for column in cell_stats.toArrow().columns
    )
    return CellSummaries(cells, block_counts, pivots[cells], *stats)


def select_candidate_cells(queries: np.ndarray, summaries: CellSummaries) -> np.ndarray:
    """Return a query-by-cell mask of the cells that may contain one of the query's top results.

    By Cauchy-Schwarz, a member's score differs from its pivot's by at most the query's norm times
    the member's distance to the pivot.
    """
    query_norms = np.linalg.norm(queries, axis=1)[:, None]
    pivot_scores = queries @ summaries.pivots.T
    upper_bounds = np.minimum(
        pivot_scores + query_norms * summaries.radius, query_norms * summaries.longest
    )
    has_enough_members = np.isfinite(summaries.reach)
    lower_bounds = (
        pivot_scores[:, has_enough_members]
        - query_norms * summaries.reach[has_enough_members]
    ).max(axis=1, initial=-np.inf)
    tolerance = (
        _FLOAT_TOLERANCE
        * query_norms
        * (summaries.longest + summaries.radius).max(initial=0)
    )
    # Comparisons with an overflowed bound are false, so such a bound never prunes a cell.
    return ~(
        np.maximum(upper_bounds + tolerance, _INT64_INFO.min)
        < np.minimum(lower_bounds, _INT64_INFO.max)[:, None]
    )


def _route_queries(
    batches: Iterator[pa.RecordBatch], summaries: CellSummaries
) -> Iterator[pa.RecordBatch]:
    """For each query group, yield one row per candidate data block with the queries routed to it."""
    for query_group in (rows.values for batch in batches for rows in batch["rows"]):
        vectors = _to_matrix(query_group.field("vector"), summaries.pivots.shape[1])
        row_slices = _steps(len(vectors), len(summaries.cells))
        candidate_mask = np.concatenate(
            [
                select_candidate_cells(vectors[row_slice], summaries)
                for row_slice in row_slices
            ]
        )
        for cell_index in np.flatnonzero(candidate_mask.any(axis=0)):
            cell_queries = query_group.filter(candidate_mask[:, cell_index])
            queries = pa.ListArray.from_arrays([0, len(cell_queries)], cell_queries)
            for block in range(summaries.blocks[cell_index]):
                yield pa.record_batch(
                    {
                        "cell": [summaries.cells[cell_index]],
                        "block": [block],
                        "queries": queries,
                    }
                )


def _compute_tile_top_k(
    batches: Iterator[pa.RecordBatch], k: int, dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k + 1`` rows within each tile, then excluding any self-match."""
    for batch in batches:
        for query_block, data_block in zip(batch["queries"], batch["rows"]):
            sides = query_block.values, data_block.values.sort(by="vec_id")
            query_ids, data_ids = (side.field("vec_id").to_numpy() for side in sides)
            queries, data = (
                _to_matrix(side.field("vector"), dimensions) for side in sides
            )
            for row_slice in _steps(len(queries), len(data)):
                scores = _exact_inner_products(queries[row_slice], data)
                slice_query_ids = query_ids[row_slice]
                top_indices = np.nonzero(
                    _top_k_mask(scores, k + 1) & (slice_query_ids[:, None] != data_ids)
                )
                yield pa.record_batch(
                    {
                        "query_id": slice_query_ids[top_indices[0]],
                        "vec_id": data_ids[top_indices[1]],
                        "score": scores[top_indices],
                    }
                )


def _steps(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Split a matrix into row slices of about ``_MAX_MATRIX_ELEMENTS`` elements to bound memory."""
    return slice_by_weight(np.full(num_rows, num_columns), _MAX_MATRIX_ELEMENTS)


def _exact_inner_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute inner products in float64 when that is exact, falling back to Python integers."""
    if np.abs(queries).sum(axis=1).max() * np.abs(data).max() < 2**53:
        return (queries @ data.T).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return np.clip(
        to_python_int(queries) @ to_python_int(data).T, _INT64_INFO.min, _INT64_INFO.max
    ).astype(np.int64)


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores per row, breaking ties by lowest column index."""
    cutoff_index = max(0, scores.shape[1] - k)
    cutoff = np.partition(scores, cutoff_index, axis=1)[:, cutoff_index, None]
    is_above = scores > cutoff
    is_tied = scores == cutoff
    return is_above | is_tied & (
        is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True)
    )
