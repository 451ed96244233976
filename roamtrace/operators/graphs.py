"""Distributed graph algorithms on edge list DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamtrace.storage.scratch import materialize

# Distributed connected components.


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of edges (`a`, `b`) to its `root`, the smallest node in its component.

    The roots themselves have no row in the result.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), until the graph is a star forest. The iteration count is
    logarithmic in the longest path, and the edge count never grows. Adjacency lists are never
    collected: each node's minimum neighbour is aggregated and joined back to its edges.
    """
    oriented = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = _deduplicate_edges(oriented)
    while not _is_star_forest(edges):
        edges = _deduplicate_edges(_small_star(_deduplicate_edges(_large_star(edges))))
    return edges


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.where(F.col("node") != F.col("root")).distinct(), "edges")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("node").agg(F.min("root").alias("smallest")), "neighbours"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    new_root = F.coalesce("smallest", "root").alias("root")
    return edges.join(min_neighbours, "root", "left").select("node", new_root)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    new_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges.join(_find_min_neighbours(edges), "node", "left").select(
        new_node.alias("node"), F.col("smallest").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("n")
    )
    return degrees.where((F.col("points") == 1) & (F.col("n") > 1)).isEmpty()


# Weighted PageRank.

_CHECKPOINT_INTERVAL = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, relative_error: float = 1e-7
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node`.

    `edges` has the columns `source`, `target` and `probability`, which must sum to 1 per source.

    The scores are the stationary distribution of a random walk that follows an edge with
    probability `damping`, and otherwise, or at a dangling node, teleports to a random node.

    They are proportional to the expected `visits` of walks that start at every node and stop
    instead of teleporting: one plus the contributions of incoming edges. The largest absolute
    change in visits during an iteration bounds the relative error of every node's visits.
    """
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    transitions = edges.select(
        "source", "target", (damping * F.col("probability")).alias("weight")
    )
    # A null-weight self-loop keeps each node in the result and carries its previous value forward.
    self_loops = nodes.select(
        F.col("node").alias("source"), F.col("node").alias("target")
    )
    links = materialize(
        transitions.unionByName(self_loops, allowMissingColumns=True), "links"
    )
    is_self_loop = F.col("weight").isNull()
    contribution = F.when(is_self_loop, 1.0).otherwise(
        F.col("weight") * F.col("visits")
    )

    state = links.where(is_self_loop).select(
        "source", F.lit(1 / (1 - damping)).alias("visits")
    )
    while True:
        for _ in range(_CHECKPOINT_INTERVAL):
            state = (
                state.join(links, "source")
                .groupBy(F.col("target").alias("source"))
                .agg(
                    F.sum(contribution).alias("visits"),
                    F.sum(F.when(is_self_loop, F.col("visits"))).alias("previous"),
                )
            )
        state = materialize(state, "visits")
        rounding_tolerance = 1e-13 * F.col("visits")
        delta = F.abs(F.col("visits") - F.col("previous")) - rounding_tolerance
        if state.where(delta > relative_error / 2).isEmpty():
            break
    score = F.col("visits") / state.agg(F.sum("visits")).scalar()
    return state.select(F.col("source").alias("node"), score.alias("score"))


# Shortest paths in a directed graph.


def find_shortest_paths(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Find the shortest path for each (`source`, `target`) in `pairs`.

    `via` holds the intermediate nodes. Self-pairs and unreachable targets are omitted.

    Ties are broken by choosing the lexicographically smallest path. The breadth-first search
    stops expanding a source once all of its targets have been reached.
    """
    pair_key = ["source", "target"]
    pairs = materialize(
        pairs.where(F.col("source") != F.col("target")).distinct(), "wanted"
    )
    next_hops = edges.select(F.col("source").alias("stop"), "target")
    direct_paths = (
        edges.select(*pair_key)
        .where(F.col("source") != F.col("target"))
        .join(pairs, "source", "left_semi")
        .distinct()
        .withColumn("via", F.array().cast("array<string>"))
    )
    paths = frontier = materialize(direct_paths, "walks")
    while not frontier.isEmpty():
        extended_paths = (
            frontier.join(
                pairs.join(paths, pair_key, "left_anti"), "source", "left_semi"
            )
            .withColumnRenamed("target", "stop")
            .join(next_hops, "stop")
            .where(F.col("source") != F.col("target"))
            .groupBy(*pair_key)
            .agg(F.min(F.array_append("via", F.col("stop"))).alias("via"))
        )
        frontier = materialize(
            extended_paths.join(paths, pair_key, "left_anti"), "walks"
        )
        paths = paths.unionByName(frontier)
    return paths.join(pairs, pair_key, "left_semi")
