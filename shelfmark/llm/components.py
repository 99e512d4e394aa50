"""Connected components of a graph with 64-bit integer node IDs."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.workspace import stage

LINK_SCHEMA = "node bigint, root bigint"

_BATCHES_PER_CONTRACTION = 64


def contract_to_stars(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce an edge list to star graphs that link each non-root node to the minimum node ID in its component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where root is the minimum node ID in its component.

    Each task contracts its partition's edges to stars. When stars from different tasks share a node, its leaves are
    reassigned to its minimum root and the contraction repeats. Edges are partitioned by leaf, each task emits a leaf
    once, and roots are combined only through a partial aggregation and a join, so no component has to fit in one task.
    """
    while True:
        stars = stage(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_partition, LINK_SCHEMA)
        )
        memberships = stars.select(
            F.explode(F.array("node", "root")).alias("member"), "root"
        )
        root_bounds = memberships.groupBy("member").agg(
            F.min("root").alias("least"), F.max("root").alias("greatest")
        )
        root_updates = stage(
            root_bounds.where("least < greatest").select(
                F.col("member").alias("root"), "least"
            )
        )
        if root_updates.isEmpty():
            return stars.distinct()
        edges = stars.join(root_updates, "root", "left").select(
            "node", F.coalesce("least", "root").alias("root")
        )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    overlap = []
    for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches([*overlap, *chunk])
        # The last node's edges may continue in the next chunk, so carry one over to keep them connected.
        overlap = [chunk[-1][-1:]]
        yield from contract_to_stars(
            edges["node"].to_numpy(), edges["root"].to_numpy()
        ).to_batches()
