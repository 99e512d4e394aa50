"""Multi-source breadth-first search over an edge table, with no depth limit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.frames import join_aggregate, union_all
from shelfmark.workspace import run_concurrently, materialize, stage

_HOPS_PER_JOB = 4


def breadth_first_search(
    start_nodes: DataFrame, edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Traverse ``edges`` (source, target) from ``start_nodes`` (origin, node) until no new nodes are reached.

    Return the row with the fewest ``hops`` for each value of ``keys``, breaking ties by smallest origin. The keys
    (origin, node) give all shortest distances; (node) alone gives each node's nearest origin.

    Each hop is deduplicated and anti-joined against the rows visited as of the last checkpoint, so cycles are not
    revisited and the cost scales with the result size rather than the number of paths. The hops between two
    checkpoints share one shuffle of the visited rows.
    """

    def keep_shortest_paths(paths: DataFrame) -> DataFrame:
        if "origin" in keys:
            return paths.groupBy(*keys).agg(F.min("hops").alias("hops"))
        return (
            paths.groupBy(*keys)
            .agg(F.min(F.struct("hops", "origin")).alias("best"))
            .select(*keys, "best.*")
        )

    distinct_edges, frontier = run_concurrently(
        edges.sparkSession,
        [
            lambda: stage(
                edges.selectExpr("source as node", "target")
                .where("node != target")
                .distinct()
            ),
            lambda: materialize(
                keep_shortest_paths(start_nodes.withColumn("hops", F.lit(0)))
            ),
        ],
    )
    visited, depth = frontier, 0
    while not frontier.isEmpty():
        levels = [frontier]
        visited_keys = visited.select(*keys)
        for _ in range(_HOPS_PER_JOB):
            outgoing_edges = join_aggregate(
                distinct_edges, levels[-1], ["node"], "inner"
            )
            next_level = keep_shortest_paths(
                outgoing_edges.selectExpr(
                    "origin", "target as node", "hops + 1 as hops"
                )
            )
            levels.append(next_level.join(visited_keys, list(keys), "left_anti"))
        depth += _HOPS_PER_JOB
        discovered = materialize(keep_shortest_paths(union_all(levels[1:])))
        visited = visited.unionByName(discovered)
        frontier = discovered.where(F.col("hops") == depth)
    return visited
