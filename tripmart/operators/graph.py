"""Graph algorithms implemented as iterative joins and aggregations.

Edges are rows of ``src`` and ``dst``. Each step's output is materialized to shared scratch storage,
which truncates the lineage, so a lost executor forces at most one step to be recomputed.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tripmart.operators.frames import union_all
from tripmart.operators.joins import lookup_join
from tripmart.storage.scratch import materialize, materialize_with_count

ROUNDS_PER_STEP = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another with its ``component``, a representative node.

    Each step contracts every node into the lowest-ranked of itself and its neighbours, then drops
    self-loops, so finished components need no more work. The rank alternates between node id, which
    collapses a star centred on its smallest id in one step, and a reseeded hash, which shortens a
    chain by a constant fraction regardless of its ids. A chain of n nodes thus takes O(log n) steps.
    """
    mappings = []
    for step in count():
        endpoints = [
            least("src", "dst").alias("src"),
            greatest("src", "dst").alias("dst"),
        ]
        edges, edge_count = materialize_with_count(
            edges.filter("src <> dst").select(*endpoints).distinct()
        )
        if not edge_count:
            break
        node_mapping = materialize(_min_rank_neighbours(edges, step))
        mappings.append(node_mapping)
        edges = _relabel_nodes(edges, ["src", "dst"], node_mapping)

    # Compose the mappings in reverse, so each join's inputs are no larger than that step's graph.
    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for node_mapping in reversed(mappings):
        components = materialize(
            _relabel_nodes(node_mapping, ["component"], components)
        )
    return components


def _min_rank_neighbours(edges: DataFrame, step: int) -> DataFrame:
    endpoints = array("src", "dst")
    neighbours = edges.select(explode(endpoints).alias("node"), "src", "dst").select(
        "node", explode(endpoints).alias("other")
    )
    rank = xxhash64(lit(step), "other") if step % 2 else col("other")
    return neighbours.groupBy("node").agg(min_by("other", rank).alias("component"))


def _relabel_nodes(
    df: DataFrame, columns: list[str], node_mapping: DataFrame
) -> DataFrame:
    """Replace node ids in the given columns using the mapping, leaving unmapped ids unchanged."""
    relabelled = df
    for column in columns:
        relabelled = lookup_join(
            relabelled, node_mapping.toDF(column, "_new"), column, keys_from=df
        )
        relabelled = relabelled.withColumn(column, coalesce("_new", column)).drop(
            "_new"
        )
    return relabelled


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``cost`` from each ``src`` to every other reachable ``dst``.

    Edges must be unique and have a positive integer ``cost``. ``legs`` is the minimum hop count among
    the cheapest paths. Each step extends only the paths improved in the previous step, by one edge.
    """
    edges = edges.filter("src <> dst").select("src", "dst", "cost")
    next_hops = edges.toDF("dst", "next_dst", "next_cost")
    best_paths = edges.withColumns({"legs": lit(1), "improved": lit(True)})
    is_not_cycle = col("src") != col("next_dst")
    extended_cols = [
        col("next_dst").alias("dst"),
        (col("cost") + col("next_cost")).alias("new_cost"),
        (col("legs") + 1).alias("new_legs"),
    ]
    is_improved = F.min("cost").isNull() | (F.min("new_cost") < F.min("cost"))
    best_path_aggs = [
        least(F.min("cost"), F.min("new_cost")).alias("cost"),
        when(is_improved, F.min("new_legs")).otherwise(F.min("legs")).alias("legs"),
        is_improved.alias("improved"),
    ]
    while True:
        extended = lookup_join(
            best_paths.filter("improved"), next_hops, "dst", "inner", is_not_cycle
        )
        candidates = union_all(
            [best_paths, extended.select("src", *extended_cols)]
        ).groupBy("src", "dst")
        best_paths, improved_count = materialize_with_count(
            candidates.agg(*best_path_aggs), col("improved")
        )
        if not improved_count:
            return best_paths.drop("improved")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``; edges must have a positive ``weight``.

    Each iteration joins the scores to the edges and sums each node's contributions. Score mass not
    propagated along an edge is distributed uniformly; that term is updated at each materialized step.
    Iteration stops once the total (L1) error is guaranteed to be within ``tolerance``.
    """
    nodes, node_count = materialize_with_count(nodes.toDF("src"))
    scores = nodes.select("src", lit(1 / max(node_count, 1)).alias("score"))
    if not node_count:
        return scores.toDF("node", "score")

    edges = materialize(edges)
    out_weights = materialize(
        edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    )
    transition_weight = (damping * col("weight") / col("outflow")).alias("share")
    # Zero-weight self-loops contribute nothing, but retain each node and its previous score.
    self_loops = nodes.join(out_weights, "src", "left").selectExpr(
        "src", "src AS dst", "0D AS share", "outflow IS NOT NULL AS has_edges"
    )
    transitions = lookup_join(edges, out_weights, "src").select(
        "src", "dst", transition_weight
    )
    transitions = materialize(union_all([transitions, self_loops]))

    teleport_score = (1 - damping) / node_count
    while True:
        for _ in range(ROUNDS_PER_STEP):
            contributions = transitions.join(
                scores.select("src", "score"), "src"
            ).groupBy("dst")
            scores = contributions.agg(
                (teleport_score + F.sum(col("share") * col("score"))).alias("score"),
                F.max(when(col("has_edges").isNotNull(), col("score"))).alias("before"),
                bool_or("has_edges").alias("has_edges"),
            ).withColumnRenamed("dst", "src")
        totals = Observation()
        scores = scores.observe(
            totals,
            F.sum("score").alias("all"),
            F.sum(col("score") * col("has_edges").cast("int")).alias("with_edges"),
            F.sum(F.abs(col("score") - col("before"))).alias("change"),
        )
        materialized = materialize(scores)
        scores = materialized.select(
            "src", (col("score") / totals.get["all"]).alias("score")
        )
        if 2 * totals.get["change"] <= tolerance * (1 - damping) * totals.get["all"]:
            return scores.toDF("node", "score")
        teleport_score = (
            1 - damping * totals.get["with_edges"] / totals.get["all"]
        ) / node_count
