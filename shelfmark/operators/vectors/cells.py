"""Partition each index into cells of similar documents using top-down hierarchical k-means.

Each group of documents has a budget: a contiguous range of cell numbers. A group that fits in one task is clustered
directly. Larger groups are split first: each block is summarised as weighted centroids, the summaries are merged into
a few child clusters, and the budget is divided among them by weight. No sampling is used, and no task processes more
than one block at a time.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.arrow_tasks import match_in_blocks
from shelfmark.frames import join_aggregate, union_all, with_group_aggregates
from shelfmark.operators.vectors.arrays import (
    normalise_vectors,
    k_means,
    find_nearest_centroid,
    to_matrix,
    to_vectors,
)
from shelfmark.operators.vectors.bulk import DOCUMENT_KEY
from shelfmark.operators.vectors.indexes import INDEX_KEY
from shelfmark.workspace import materialize, stage

CELL_KEY = [*INDEX_KEY, "cell_no"]
ROWS_PER_BLOCK = 8192

_BRANCHING_FACTOR = 16
_CENTROIDS_PER_SUMMARY = 4 * _BRANCHING_FACTOR
_CELL_SCHEMA = "knowledge_base string, index_name string, cell_no int"
_POINT_SCHEMA = f"{_CELL_SCHEMA}, doc_id string, embedding array<double>"


def is_finite_nonzero(vector: Column | str) -> Column:
    """Check that a vector is valid for cosine similarity: all elements are finite and at least one is non-zero."""
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_null = F.array_contains(vector, math.nan).isNotNull()
    return has_no_null & (max_abs > 0) & (max_abs < math.inf)


def square_root_budget(documents: Column) -> Column:
    """Return the default number of cells: the square root of the document count, rounded up."""
    return F.ceil(F.sqrt(documents))


def assign_cells(
    documents: DataFrame,
    budget_fn: Callable[[Column], Column] = square_root_budget,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Assign documents with finite, non-zero embeddings to cells, returning (index, cell_no, doc_id, embedding).

    An index of n documents gets at most ``budget_fn(n)`` cells. Identical vectors share a cell, and the assignment
    is deterministic.
    """
    points = documents.where(is_finite_nonzero("embedding")).select(
        *DOCUMENT_KEY, "embedding", F.lit(0).alias("cell_no")
    )
    points_with_size = with_group_aggregates(points, INDEX_KEY, size=F.count("*"))
    pending = materialize(
        points_with_size.withColumn("budget", budget_fn(F.col("size")).cast("int"))
    )
    is_splittable = F.col("budget") > 1
    is_too_large = is_splittable & (F.col("size") > rows_per_block)
    leaf_groups = []
    while max_group_size := pending.where(is_too_large).agg(F.max("size")).first()[0]:
        leaf_groups.append(pending.where(~is_too_large))
        children = materialize(
            _split_groups(pending.where(is_too_large), max_group_size, rows_per_block)
        )
        pending = stage(with_group_aggregates(children, CELL_KEY, size=F.count("*")))
    groups = union_all([*leaf_groups, pending])
    clustered = (
        groups.where(is_splittable)
        .groupBy(CELL_KEY)
        .applyInArrow(_cluster_group, _POINT_SCHEMA)
    )
    return union_all(
        [clustered, groups.where(~is_splittable).select(clustered.columns)]
    )


def _cluster_group(group: pa.Table) -> pa.Table:
    _, labels = k_means(
        normalise_vectors(group["embedding"]),
        np.ones(len(group)),
        group["budget"][0].as_py(),
    )
    cell_no = (group["cell_no"][0].as_py() + labels).astype(np.int32)
    return group.select([*INDEX_KEY, "doc_id", "embedding"]).add_column(
        len(INDEX_KEY), "cell_no", [cell_no]
    )


def _split_groups(
    groups: DataFrame, max_group_size: int, rows_per_block: int
) -> DataFrame:
    """Reassign each document to its group's nearest child cluster, with that child's cell number and budget."""
    summary_schema = f"{_CELL_SCHEMA}, budget int, block bigint, embedding array<double>, weight double"
    blocks_per_merge = max(2, rows_per_block // _CENTROIDS_PER_SUMMARY)
    initial_block = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("size") / rows_per_block))
    summaries = groups.withColumns({"block": initial_block, "weight": F.lit(1.0)})
    block_count = math.ceil(max_group_size / rows_per_block)
    while block_count > 1:
        summaries = summaries.groupBy(*CELL_KEY, "block").applyInArrow(
            _summarise_block, summary_schema
        )
        summaries = summaries.withColumn(
            "block", F.floor(F.col("block") / blocks_per_merge)
        )
        block_count = math.ceil(block_count / blocks_per_merge)
    child_schema = f"{_CELL_SCHEMA}, first_cell int, budget int, centre array<double>"
    children = materialize(
        summaries.groupBy(CELL_KEY).applyInArrow(_compute_child_centroids, child_schema)
    )
    points = groups.select(*CELL_KEY, "doc_id", "embedding")
    return match_in_blocks(
        points,
        children,
        CELL_KEY,
        _assign_to_children,
        f"{_POINT_SCHEMA}, budget int",
        rows_per_block,
    )


def _compute_weighted_centroids(
    block: pa.Table, max_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    weights = block["weight"].to_numpy()
    centroids, labels = k_means(
        normalise_vectors(block["embedding"]), weights, max_clusters
    )
    return centroids, np.bincount(labels, weights)


def _repeat_group_values(
    block: pa.Table, column_names: list[str], row_count: int
) -> dict[str, pa.Array]:
    return {name: pa.repeat(block[name][0], row_count) for name in column_names}


def _summarise_block(block: pa.Table) -> pa.Table:
    centroids, weights = _compute_weighted_centroids(block, _CENTROIDS_PER_SUMMARY)
    group_columns = _repeat_group_values(
        block, [*CELL_KEY, "budget", "block"], len(centroids)
    )
    return pa.table(
        {**group_columns, "embedding": to_vectors(centroids), "weight": weights}
    )


def _compute_child_centroids(summary: pa.Table) -> pa.Table:
    budget = summary["budget"][0].as_py()
    centroids, weights = _compute_weighted_centroids(
        summary, min(_BRANCHING_FACTOR, budget)
    )
    # A group with a single centroid contains only identical vectors, so it needs just one cell.
    extra_cells = budget - len(centroids) if len(centroids) > 1 else 0
    end_offsets = (
        np.arange(1, len(centroids) + 1)
        + extra_cells * np.cumsum(weights) // weights.sum()
    ).astype(np.int32)
    child_budgets = np.diff(end_offsets, prepend=np.int32(0))
    cell_ranges = {
        "first_cell": summary["cell_no"][0].as_py() + end_offsets - child_budgets,
        "budget": child_budgets,
    }
    return pa.table(
        {
            **_repeat_group_values(summary, CELL_KEY, len(centroids)),
            **cell_ranges,
            "centre": to_vectors(centroids),
        }
    )


def _assign_to_children(points: pa.Table, children: pa.Table) -> pa.Table:
    children = children.sort_by("first_cell")
    nearest_children = children.take(
        find_nearest_centroid(
            normalise_vectors(points["embedding"]), to_matrix(children["centre"])
        )
    )
    reassigned = points.drop_columns("cell_no").append_column(
        "cell_no", nearest_children["first_cell"]
    )
    return reassigned.append_column("budget", nearest_children["budget"])


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _with_unit_vectors(points: DataFrame) -> DataFrame:
    norm = F.aggregate("embedding", F.lit(0.0), F.hypot)
    unit_vector = F.zip_with(
        "embedding",
        F.array_repeat(norm, F.size("embedding")),
        lambda x, divisor: x / divisor,
    )
    return points.withColumn("unit", unit_vector)


def cell_centres(assignments: DataFrame) -> DataFrame:
    """Compute each cell's ``doc_count`` and centroid (``centre``), the mean of its L2-normalised vectors."""
    return (
        _with_unit_vectors(assignments)
        .select(*CELL_KEY, F.posexplode("unit").alias("axis", "number"))
        .groupBy(*CELL_KEY, "axis")
        .agg(F.avg("number").alias("mean"), F.count("*").alias("doc_count"))
        .groupBy(CELL_KEY)
        .agg(
            F.max("doc_count").alias("doc_count"),
            F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"].alias(
                "centre"
            ),
        )
    )


def with_distances(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the ``squared_distance`` from each document's normalised vector to its cell's centroid."""
    squared_diffs = F.zip_with(
        "unit", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    joined = _with_unit_vectors(
        join_aggregate(assignments, centroids.select(*CELL_KEY, "centre"), CELL_KEY)
    )
    return joined.withColumn("squared_distance", _array_sum(squared_diffs)).drop(
        "unit", "centre"
    )
