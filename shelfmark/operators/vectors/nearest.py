"""Batch k-nearest-neighbour (kNN) search by cosine similarity.

A query is a row (request_id, clause_no, knowledge_base, index_name, vector, k). Queries and documents are joined in
blocks and scored by matrix multiplication, and each task emits only the top k hits per query.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.arrow_tasks import match_in_blocks
from shelfmark.operators.vectors import cells
from shelfmark.operators.vectors.arrays import (
    MAX_ELEMENTS_IN_MEMORY,
    iter_top_k_pairs,
    normalise_vectors,
    to_matrix,
)
from shelfmark.operators.vectors.bulk import DOCUMENT_KEY
from shelfmark.operators.vectors.cells import (
    CELL_KEY,
    ROWS_PER_BLOCK,
    is_finite_nonzero,
)
from shelfmark.operators.vectors.indexes import INDEX_KEY
from shelfmark.workspace import materialize

QUERY_KEY = ["request_id", "clause_no", *INDEX_KEY]

_QUERY_SCHEMA = (
    "request_id bigint, clause_no int, knowledge_base string, index_name string, k int"
)
_FLOAT_TOLERANCE = 1e-9

# By default, approximate search probes cells whose centroid is within this multiple of the nearest centroid's distance.
DEFAULT_PROBE_RATIO = 1.5
# Regardless of the ratio, it probes enough cells to get this many candidates per requested hit.
CANDIDATES_PER_HIT = 3

# Takes a query block and a document block; returns a function from a query's row index to additive similarity boosts.
ScoreBoost = Callable[[pa.Table, pa.Table], Callable[[int], np.ndarray]]


def _top_k_in_block(
    queries: pa.Table, documents: pa.Table, bonus: ScoreBoost | None
) -> pa.Table:
    """Return each query's top k hits in the block that score at least ``floor``, breaking ties by lowest ``doc_id``."""
    documents = documents.sort_by("doc_id")
    query_vectors = normalise_vectors(queries["vector"])
    doc_vectors = normalise_vectors(documents["embedding"])
    batches = iter_top_k_pairs(
        query_vectors,
        doc_vectors,
        queries["k"].to_numpy(),
        bonus and bonus(queries, documents),
    )
    query_indices, doc_indices, scores = map(np.concatenate, zip(*batches))
    is_hit = scores >= queries["floor"].to_numpy()[query_indices]
    hits = (
        queries.select([*QUERY_KEY, "k"])
        .take(query_indices[is_hit])
        .append_column("score", [scores[is_hit]])
    )
    return hits.append_column("doc_id", documents["doc_id"].take(doc_indices[is_hit]))


def _with_dimension(df: DataFrame, vector_column: str) -> DataFrame:
    return df.withColumn("dimension", F.size(vector_column))


def filter_valid_queries(queries: DataFrame) -> DataFrame:
    """Keep queries with a valid vector, index key and k, and set their minimum score (``floor``) to -inf."""
    valid_queries = queries.where(
        is_finite_nonzero("vector") & (F.col("k") > 0)
    ).dropna(subset=INDEX_KEY)
    return valid_queries.select(
        *QUERY_KEY, "vector", "k", F.lit(-math.inf).alias("floor")
    )


def find_top_k(
    queries: DataFrame,
    documents: DataFrame,
    join_keys: list[str],
    rows_per_block: int,
    bonus: ScoreBoost | None = None,
) -> DataFrame:
    """Return each query's top k (doc_id, score, hit_rank) among documents with matching join keys and dimension."""
    block_hits = match_in_blocks(
        _with_dimension(queries, "vector"),
        _with_dimension(documents, "embedding"),
        [*join_keys, "dimension"],
        partial(_top_k_in_block, bonus=bonus),
        f"{_QUERY_SCHEMA}, doc_id string, score double",
        rows_per_block,
    )
    hit_rank = F.row_number().over(
        Window.partitionBy(QUERY_KEY).orderBy(F.desc("score"), "doc_id")
    )
    return block_hits.withColumn("hit_rank", hit_rank).where("hit_rank <= k")


def find_exact_knn(
    queries: DataFrame, documents: DataFrame, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Return each query's exact top k documents. Zero vectors and vectors of a different dimension never match."""
    documents = documents.where(is_finite_nonzero("embedding")).select(
        *DOCUMENT_KEY, "embedding"
    )
    return find_top_k(
        filter_valid_queries(queries), documents, INDEX_KEY, rows_per_block
    )


def find_exact_knn_by_cells(
    queries: DataFrame,
    assignments: DataFrame,
    centres: DataFrame,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return the same hits as ``find_exact_knn`` using trained cells, pruning those that cannot contain a hit.

    Searching a query's nearest cell gives a lower bound on its k-th best score. Only cells whose centroid and radius
    allow that score are searched.
    """
    queries = materialize(filter_valid_queries(queries))
    radii = (
        cells.with_distances(assignments, centres)
        .groupBy(CELL_KEY)
        .agg(F.sqrt(F.max("squared_distance")).alias("radius"))
    )
    centres = materialize(centres.join(radii, CELL_KEY))
    initial_hits = find_top_k(
        _route_queries(queries, centres, _nearest_cell_mask, rows_per_block),
        assignments,
        CELL_KEY,
        rows_per_block,
    )
    lower_bounds = initial_hits.where("hit_rank = k").select(
        *QUERY_KEY, F.col("score").alias("floor")
    )
    bounded_queries = materialize(
        queries.drop("floor")
        .join(lower_bounds, QUERY_KEY, "left")
        .fillna({"floor": -math.inf})
    )
    return find_top_k(
        _route_queries(bounded_queries, centres, _candidate_cells_mask, rows_per_block),
        assignments,
        CELL_KEY,
        rows_per_block,
    )


def select_probe_cells(
    queries: DataFrame,
    centres: DataFrame,
    reach: float = DEFAULT_PROBE_RATIO,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return one row per query and cell whose centroid is within ``reach`` times the distance to the nearest centroid.

    ``reach`` is the only tuning parameter for recall: 1 probes the fewest cells, and larger values probe more. For
    poorly clustered vectors, centroids are roughly equidistant, so more cells are probed and recall is preserved.
    """
    return _route_queries(
        filter_valid_queries(queries),
        centres,
        partial(_probe_cells_mask, reach=reach),
        rows_per_block,
    )


def find_approximate_knn(
    queries: DataFrame,
    assignments: DataFrame,
    centres: DataFrame,
    reach: float = DEFAULT_PROBE_RATIO,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Like ``find_exact_knn``, but search only cells from ``select_probe_cells``, at any index size. Scores are exact."""
    return find_top_k(
        select_probe_cells(queries, centres, reach, rows_per_block),
        assignments,
        CELL_KEY,
        rows_per_block,
    )


def _route_queries(
    queries: DataFrame,
    centres: DataFrame,
    mask_fn: Callable[[pa.Table, pa.Table, np.ndarray], np.ndarray],
    rows_per_block: int,
) -> DataFrame:
    """Return one row per query and cell that ``mask_fn`` selects from the query-to-centroid distances."""

    def route_block(query_block: pa.Table, cell_block: pa.Table) -> pa.Table:
        cell_block = cell_block.sort_by("cell_no")
        centroids = to_matrix(cell_block["centre"])
        batch_size = max(1, MAX_ELEMENTS_IN_MEMORY // len(centroids))
        routes = []
        for start in range(0, len(query_block), batch_size):
            batch = query_block.slice(start, batch_size)
            squared_distances = (
                1
                + np.square(centroids).sum(axis=1)
                - 2 * normalise_vectors(batch["vector"]) @ centroids.T
            )
            query_indices, cell_indices = np.nonzero(
                mask_fn(batch, cell_block, np.sqrt(np.maximum(squared_distances, 0)))
            )
            routes.append(
                batch.take(query_indices).append_column(
                    "cell_no", cell_block["cell_no"].take(cell_indices)
                )
            )
        return pa.concat_tables(routes)

    schema = f"{_QUERY_SCHEMA}, vector array<double>, floor double, cell_no int"
    join_inputs = _with_dimension(queries, "vector"), _with_dimension(centres, "centre")
    return materialize(
        match_in_blocks(
            *join_inputs, [*INDEX_KEY, "dimension"], route_block, schema, rows_per_block
        )
    )


def _nearest_cell_mask(
    queries: pa.Table, centres: pa.Table, distances: np.ndarray
) -> np.ndarray:
    return _closest_cells_mask(
        centres, distances, np.ones(len(queries)), queries["k"].to_numpy()
    )


def _probe_cells_mask(
    queries: pa.Table, centres: pa.Table, distances: np.ndarray, reach: float
) -> np.ndarray:
    probe_counts = (distances <= reach * distances.min(axis=1, keepdims=True)).sum(
        axis=1
    )
    return _closest_cells_mask(
        centres,
        distances,
        probe_counts,
        CANDIDATES_PER_HIT * queries["k"].to_numpy().astype(np.int64),
    )


def _closest_cells_mask(
    centres: pa.Table,
    distances: np.ndarray,
    min_cells: np.ndarray,
    min_docs: np.ndarray,
) -> np.ndarray:
    """Select each query's closest cells until at least ``min_cells`` cells and ``min_docs`` documents are covered."""
    order = distances.argsort(axis=1, kind="stable")
    cell_sizes = centres["doc_count"].to_numpy()[order]
    sorted_mask = (np.arange(len(centres)) < min_cells[:, None]) | (
        cell_sizes.cumsum(axis=1) - cell_sizes < min_docs[:, None]
    )
    mask = np.empty_like(sorted_mask)
    np.put_along_axis(mask, order, sorted_mask, axis=1)
    return mask


def _candidate_cells_mask(
    queries: pa.Table, centres: pa.Table, distances: np.ndarray
) -> np.ndarray:
    """Select the cells that could contain a document scoring at least the query's ``floor``.

    Unit vectors at distance d have similarity 1 - d^2 / 2, and d is at least the centroid distance minus the radius.
    """
    min_distances = np.maximum(distances - centres["radius"].to_numpy(), 0)
    return (
        1 - np.square(min_distances) / 2
        >= queries["floor"].to_numpy()[:, None] - _FLOAT_TOLERANCE
    )
