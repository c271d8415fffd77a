"""Partition documents into size-balanced shards, co-locating linked documents.

Uses balanced label propagation (Ugander and Backstrom, "Balanced label propagation for
partitioning massive graphs", 2013). Only aggregates are collected to the driver, and their size
depends on the number of shards and tasks, not on the corpus size.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    crc32,
    get,
    greatest,
    least,
    lit,
    log2,
    md5,
    octet_length,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)

from tripmart.llm.tasks import select_id_and_text
from tripmart.operators.frames import literal_frame, union_all
from tripmart.operators.joins import lookup_join
from tripmart.storage.scratch import materialize

# Storage size of a document's id, counted in addition to its text.
ID_BYTES = 8

# Stop once two consecutive rounds can move less than this fraction of the linked nodes' weight.
CONVERGENCE_THRESHOLD = 0.01


def link_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Link each exact duplicate (``src``) to the lowest document id with the same text (``dst``)."""
    digest = unhex(md5("text")).alias("digest")
    doc_digests = materialize(
        select_id_and_text(documents).select(col("doc_id").alias("src"), digest)
    )
    groups = doc_digests.groupBy("digest").agg(
        F.min("src").alias("dst"), count("*").alias("copies")
    )
    canonical_ids = materialize(groups.filter("copies > 1").drop("copies"))
    return (
        lookup_join(doc_digests, canonical_ids, "digest", "inner")
        .filter("src <> dst")
        .select("src", "dst")
    )


def shard_documents(
    documents: DataFrame, links: DataFrame, num_shards: int, max_rounds: int = 8
) -> DataFrame:
    """Assign each document a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    ``links`` holds undirected pairs of ids, ``src`` and ``dst``. Each output row also has its
    ``doc_id``, its ``size`` (the text's UTF-8 bytes plus 8) and a ``text_crc32`` checksum for
    readers to verify. Balance takes priority over co-location: a group too large for one shard is
    split across several.

    Null text is treated as empty, a text is never split across shards, and empty input returns no
    rows. Rows with a null id are dropped and other columns are ignored. Rows with the same id get
    the same shard but separate slots. Null, duplicate and dangling links have no effect.
    """
    size = (octet_length("text").cast("long") + ID_BYTES).alias("size")
    doc_stats = select_id_and_text(documents).select(
        "doc_id", size, crc32("text").alias("text_crc32")
    )
    doc_stats = materialize(doc_stats)
    nodes = doc_stats.select(col("doc_id").alias("node"), col("size").alias("weight"))
    assignments = partition_graph(nodes, links, num_shards, max_rounds).toDF(
        "doc_id", "shard"
    )

    doc_stats = materialize(doc_stats.join(assignments, "doc_id"))
    bucket = _hash_bucket(
        "doc_id", _num_shuffle_partitions(doc_stats) // num_shards + 1
    )
    doc_stats = doc_stats.withColumns(
        {"queue": col("shard"), "lane": bucket, "weight": lit(1)}
    )
    with_slots, _ = _with_cumulative_weight(doc_stats, "doc_id", "text_crc32")
    return with_slots.select(
        "doc_id", "size", "text_crc32", "shard", col("ahead").alias("slot")
    )


def partition_graph(
    nodes: DataFrame, links: DataFrame, num_shards: int, max_rounds: int = 8
) -> DataFrame:
    """Assign each distinct ``node`` a ``shard``, balancing ``weight`` and reducing the edge cut.

    Linked nodes are initially hash-partitioned. In each round, nodes with more neighbours in
    another shard move there in descending order of gain, subject to its capacity. Isolated nodes
    don't affect the edge cut, so they are assigned last to fill the remaining capacity.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    canonical_edges = links.filter("src <> dst").select(
        least("src", "dst"), greatest("src", "dst")
    )
    canonical_edges = materialize(canonical_edges.toDF("node", "other").distinct())
    edges = union_all([canonical_edges, canonical_edges.toDF("other", "node")])

    weight_stats = Observation()
    metrics = [F.sum("weight").alias("all"), avg("weight").alias("mean")]
    nodes = union_all([nodes.select("node", "weight"), edges]).groupBy("node")
    nodes = nodes.agg(
        F.sum("weight").alias("weight"), (count("other") > 0).alias("is_linked")
    )
    nodes = materialize(
        nodes.filter("weight IS NOT NULL").observe(weight_stats, *metrics)
    )
    capacity = (weight_stats.get["all"] or 0) / num_shards

    initial_shard = pmod(xxhash64("node"), lit(num_shards)).cast("int")
    labels = nodes.filter("is_linked").select(
        "node", "weight", initial_shard.alias("shard")
    )
    proposals = materialize(_propose_moves(edges, labels, 0))
    was_below_threshold = False
    for round_number in range(1, max_rounds + 1):
        probabilities, move_fraction = _move_probabilities(
            proposals, num_shards, capacity
        )
        if (
            probabilities is None
            or was_below_threshold
            and move_fraction < CONVERGENCE_THRESHOLD
        ):
            break
        proposals = materialize(
            _propose_moves(
                edges,
                _apply_moves(proposals, probabilities, round_number),
                round_number,
            )
        )
        was_below_threshold = move_fraction < CONVERGENCE_THRESHOLD

    is_small = (col("weight") <= lit(weight_stats.get["mean"])).alias("is_small")
    isolated = nodes.filter("NOT is_linked").select("node", "weight", is_small)
    return _rebalance_shards(proposals, isolated, num_shards, capacity)


def compute_move_quotas(
    sources: np.ndarray,
    targets: np.ndarray,
    demand: np.ndarray,
    free_capacity: np.ndarray,
) -> np.ndarray:
    """Scale down the requested moves so no shard's inflow exceeds its free capacity plus outflow."""
    quotas = demand.astype(float)
    for _ in range(10 * len(free_capacity)):
        max_inflow = np.maximum(free_capacity, 0) + np.bincount(
            sources, quotas, len(free_capacity)
        )
        inflow = np.bincount(targets, quotas, len(free_capacity))
        if np.all(inflow <= max_inflow + 0.5):
            break
        quotas *= np.minimum(max_inflow / np.maximum(inflow, 1e-9), 1)[targets]
    return np.rint(quotas).astype(np.int64)


def _propose_moves(edges: DataFrame, labels: DataFrame, round_number: int) -> DataFrame:
    """Return each node's same-shard neighbour count (``at_home``), best ``target`` and ``gain``.

    Gains are bucketed by bit length. Nodes move toward lower-id and higher-id neighbours in
    alternating rounds, so two neighbours don't just swap shards. A high-degree node's edges join to
    a single label row, so adaptive query execution can split the skewed partition, and they are
    pre-aggregated before the next shuffle.
    """
    is_eligible = (
        col("other") > col("node") if round_number % 2 else col("other") < col("node")
    )
    neighbour_labels = labels.select(
        col("node").alias("other"), col("shard").alias("target")
    )
    current_labels = labels.withColumn("target", col("shard"))
    passthrough_aggs = [F.max(name).alias(name) for name in ("weight", "shard")]
    votes = union_all([edges.join(neighbour_labels, "other"), current_labels]).groupBy(
        "node", "target"
    )
    vote_aggs = count("other").alias("votes"), bool_or(is_eligible).alias("follows")
    votes = votes.agg(*vote_aggs, *passthrough_aggs)

    local_votes = F.sum(when(col("shard").isNotNull(), col("votes")))
    tiebreaker = xxhash64("node", "target").alias("luck")
    best = F.max(struct("votes", "follows", tiebreaker, "target"))
    proposals = votes.groupBy("node").agg(
        *passthrough_aggs,
        local_votes.alias("at_home"),
        ceil(log2(best["votes"] - local_votes + 1)).alias("gain"),
        when(best["follows"] & (best["votes"] > local_votes), best["target"]).alias(
            "target"
        ),
    )
    return proposals.filter("shard IS NOT NULL")


def _move_probabilities(
    proposals: DataFrame, num_shards: int, capacity: float
) -> tuple[DataFrame | None, float]:
    """Return move probabilities by shard, target and gain, and the fraction of weight to move.

    Each shard pair's quota is allocated to the highest gains first. The probabilities are in the
    ``chance`` column; the DataFrame is None if no node has a positive gain.
    """
    totals = proposals.groupBy("shard", "target", "gain").sum("weight").collect()
    if not any(row.gain for row in totals):
        return None, 0.0
    loads, demand = np.zeros(num_shards), Counter()
    for shard, target, _, weight in totals:
        loads[shard] += weight
        if target is not None:
            demand[shard, target] += weight
    flows = np.array(
        [(*pair, weight) for pair, weight in sorted(demand.items())], np.int64
    )
    quotas = dict(
        zip(
            sorted(demand),
            compute_move_quotas(*flows.reshape(-1, 3).T, capacity - loads),
        )
    )
    move_fraction = sum(quotas.values()) / loads.sum()

    probabilities = []
    for shard, target, gain, weight in sorted(totals, key=lambda row: -row.gain):
        if quotas.get((shard, target), 0) > 0:
            probabilities.append(
                (shard, target, gain, float(quotas[shard, target] / weight))
            )
            quotas[shard, target] -= weight
    schema = "shard int, target int, gain long, chance double"
    return literal_frame(proposals.sparkSession, probabilities, schema), move_fraction


def _apply_moves(
    proposals: DataFrame, probabilities: DataFrame, round_number: int
) -> DataFrame:
    """Return the labels after one round. Hash-based sampling keeps task retries deterministic."""
    uniform_sample = pmod(xxhash64("node", lit(round_number)), lit(1 << 32)) / (1 << 32)
    shard = when(uniform_sample < col("chance"), col("target")).otherwise(col("shard"))
    joined = proposals.join(
        broadcast(probabilities), ["shard", "target", "gain"], "left"
    )
    return joined.select("node", "weight", shard.alias("shard"))


def _rebalance_shards(
    linked: DataFrame, isolated: DataFrame, num_shards: int, capacity: float
) -> DataFrame:
    """Fill each shard to capacity, evicting the least connected nodes from overloaded shards.

    Each shard's nodes form one ``queue`` group, as do the large and the small isolated nodes. Large
    isolated nodes and evicted nodes are assigned first; small ones correct the remaining imbalance.
    """
    large_group = num_shards
    small_group = num_shards + 1
    num_partitions = _num_shuffle_partitions(linked)
    num_buckets = num_partitions // num_shards + 1
    affinity_bucket = (
        _hash_bucket("node", num_buckets) - least("at_home", lit(2)) * num_buckets
    )
    linked = linked.select(
        "node", "weight", col("shard").alias("queue"), affinity_bucket
    )
    group = when(col("is_small"), small_group).otherwise(large_group)
    nodes = linked.union(
        isolated.select("node", "weight", group, _hash_bucket("node", num_partitions))
    )
    nodes, group_weights = _with_cumulative_weight(
        nodes.toDF("node", "weight", "queue", "lane"), "node"
    )

    loads = np.array([group_weights[shard] for shard in range(num_shards)])
    excess = np.maximum(loads - capacity, 0)
    offsets = lit(
        [*(group_weights[large_group] + np.cumsum(excess) - loads).tolist(), 0.0]
    )
    group = col("queue")
    midpoint = col("ahead") + col("weight") / 2
    position = (midpoint + get(offsets, group)) / max(
        group_weights[large_group] + excess.sum(), 1.0
    )
    shard = when((group < num_shards) & (midpoint <= capacity), group)
    shard = shard.when(group != small_group, _shard_at(position, capacity - loads))
    nodes = materialize(nodes.withColumn("shard", shard))

    loads = dict(nodes.groupBy("shard").sum("weight").collect())
    free_capacity = np.array(
        [capacity - loads.get(shard, 0) for shard in range(num_shards)]
    )
    shard = coalesce(
        "shard", _shard_at(midpoint / max(group_weights[small_group], 1), free_capacity)
    )
    return nodes.select("node", shard.alias("shard"))


def _shard_at(position: Column, free_capacity: np.ndarray) -> Column:
    """Map a position in [0, 1] to a shard, using ranges proportional to free capacity."""
    free_capacity = np.maximum(free_capacity, 1e-9)
    boundaries = lit(
        (np.cumsum(free_capacity) / free_capacity.sum())[:-1].tolist()
    ).cast("array<double>")
    return F.size(F.filter(boundaries, lambda boundary: boundary <= position))


def _with_cumulative_weight(
    df: DataFrame, *order_cols: str
) -> tuple[DataFrame, Counter]:
    """Add ``ahead``, the exclusive running sum of ``weight`` within each ``queue`` group.

    Each group is ordered by its ``lane`` buckets, and each bucket is sorted independently. Also
    returns the total weight of each group.
    """
    group_weights, offsets = Counter(), []
    for group, bucket, weight in sorted(
        df.groupBy("queue", "lane").sum("weight").collect()
    ):
        offsets.append((group, bucket, group_weights[group]))
        group_weights[group] += weight
    offsets = literal_frame(
        df.sparkSession, offsets, "queue int, lane long, start long"
    )
    window = Window.partitionBy("queue", "lane").orderBy(*order_cols)
    running_total = F.sum("weight").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_weight = col("start") + running_total - col("weight")
    return (
        df.join(broadcast(offsets), ["queue", "lane"]).withColumn(
            "ahead", preceding_weight
        ),
        group_weights,
    )


def _hash_bucket(column: str, num_buckets: int) -> Column:
    return pmod(F.hash(column), lit(num_buckets))


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
