"""Exact maximum inner product search with pivot-based pruning (Micó, Oncina and Vidal, 1994).

Distances from every vector to a set of pivots are precomputed. By the triangle inequality, the largest difference
between the pivot distances of a query and a candidate is a lower bound L on their distance, so their inner product is
at most (|q|² + |x|² - L²) / 2. Candidates are scored by descending bound until it drops below the k-th best score.

Queries and candidates are cogrouped in bounded-size blocks, and each block emits only its top k per query. Pruning
depends on the data: it is most effective for clustered vectors and negligible for high-dimensional noise.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from shelfmark.llm import batches
from shelfmark.workspace import stage

# Inner products of vectors up to this squared norm fit in a 64-bit integer.
MAX_SQUARED_NORM = 2.0**62

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_INITIAL_STEP_SIZE = 32
# Bounds are increased by this fraction of the squared norms involved so they hold despite floating-point error.
_ROUNDING_TOLERANCE = 1e-9


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return (vec_id, vector), quantizing each component x of ``embedding`` to floor(scale * x).

    Drops rows with a null id or embedding, a null or non-finite component, or a norm too large for 64-bit scores.
    Deduplicates by vec_id, keeping the lexicographically greatest vector. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # Null, NaN and infinity all propagate through the sum and fail the comparison.
    is_valid = (
        F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x) <= MAX_SQUARED_NORM
    )
    valid_rows = embeddings.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & is_valid
    )
    vector = F.transform(scaled, lambda x: F.floor(x))
    return valid_rows.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )


def build_pivot_table(
    vectors: DataFrame, n_pivots: int = 24, sample_rows: int = 2048
) -> DataFrame:
    """Materialise (vec_id, vector, distances), where ``distances`` holds the vector's distance to each pivot.

    Pivots are selected by farthest-first traversal over a sample of ``sample_rows`` vectors. They affect search speed
    but not results. Shorter vectors are treated as zero-padded.
    """
    vectors = stage(vectors.select("vec_id", "vector"))
    sample = _to_padded_matrix(
        vectors.orderBy(F.xxhash64("vec_id")).limit(sample_rows).toArrow()["vector"]
    ).astype(float)
    pivot_vectors = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivot_vectors) < n_pivots and min_distances.any():
        pivot_vectors.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivot_vectors[-1], axis=1)
        )

    def compute_distances(vector_batch: pa.Array) -> list[pa.Array]:
        matrix = _to_padded_matrix(vector_batch, len(pivot_vectors[0]))
        padded_pivots = np.pad(
            pivot_vectors, ((0, 0), (0, matrix.shape[1] - len(pivot_vectors[0])))
        )
        distances = np.column_stack(
            [np.linalg.norm(matrix - pivot, axis=1) for pivot in padded_pivots]
        )
        return [
            batches.to_list_array(
                distances.ravel(), np.full(len(matrix), len(pivot_vectors))
            )
        ]

    return stage(
        batches.with_arrow_columns(
            vectors, F.col("vector"), compute_distances, "distances array<double>"
        )
    )


def search_top_k(
    pivot_table: DataFrame, is_query: Column, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the top k matches of each query row, excluding self-matches.

    Ties are broken by ascending vec_id. Returns all candidates if there are fewer than k, and no rows for empty input.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    sides = {"query": pivot_table.where(is_query), "candidate": pivot_table}
    n_blocks = {
        side: max(1, math.ceil(df.count() / block_rows)) for side, df in sides.items()
    }

    def group_by_block_pair(this_side: str, other_side: str) -> GroupedData:
        bucketed = sides[this_side].withColumn(
            f"{this_side}_block",
            F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks[this_side])),
        )
        bucketed = bucketed.withColumn(
            f"{other_side}_block",
            F.explode(F.expr(f"sequence(0L, {n_blocks[other_side] - 1}L)")),
        )
        return bucketed.groupBy("query_block", "candidate_block")

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return search_block(queries, candidates, k)[0]

    hits = (
        group_by_block_pair("query", "candidate")
        .cogroup(group_by_block_pair("candidate", "query"))
        .applyInArrow(search, _HITS_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def search_block(
    queries: pa.Table, candidates: pa.Table, k: int
) -> tuple[pa.Table, int]:
    """Return the block's top k candidates for each query, and the number of inner products computed."""
    query_vectors = _to_padded_matrix(queries["vector"])
    vectors = _to_padded_matrix(candidates["vector"], query_vectors.shape[1])
    ids = candidates["vec_id"].to_numpy()
    squared_norms = np.square(vectors, dtype=float).sum(axis=1)
    vectors = vectors[:, : query_vectors.shape[1]]
    query_distances = _to_padded_matrix(queries["distances"])
    pivot_table = _to_padded_matrix(
        candidates["distances"], query_distances.shape[1]
    ).T.copy()

    hits, n_scored = [np.zeros((3, 0), np.int64)], 0
    for query_id, query, distances in zip(
        queries["vec_id"].to_numpy(), query_vectors, query_distances
    ):
        lower_bounds = np.abs(pivot_table - distances[:, None]).max(axis=0)
        squared_norm_sums = squared_norms + np.square(query, dtype=float).sum()
        score_bounds = (
            squared_norm_sums - lower_bounds**2
        ) / 2 + _ROUNDING_TOLERANCE * (squared_norm_sums + distances.max() ** 2)
        pending = np.argsort(-score_bounds)
        pending = pending[ids[pending] != query_id]
        best_ids = ids[:0]
        best_scores = ids[:0]
        batch_size = max(k, _INITIAL_STEP_SIZE)
        threshold = np.iinfo(np.int64).min
        while len(pending) and score_bounds[pending[0]] >= threshold:
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            batch = batch[score_bounds[batch] >= threshold]
            scores = vectors[batch] @ query
            n_scored = n_scored + len(batch)
            best_ids = np.append(best_ids, ids[batch[scores >= threshold]])
            best_scores = np.append(best_scores, scores[scores >= threshold])
            top_k_indices = np.lexsort((best_ids, -best_scores))[:k]
            best_ids = best_ids[top_k_indices]
            best_scores = best_scores[top_k_indices]
            threshold = best_scores[-1]
        hits.append(np.stack([np.full_like(best_ids, query_id), best_ids, best_scores]))
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"]), n_scored


def _to_padded_matrix(
    list_array: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    lengths = pc.list_value_length(list_array).to_numpy()
    values = pc.list_flatten(list_array).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
