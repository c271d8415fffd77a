"""Test sharding for balanced sizes, contiguous slots and a small edge cut."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from tests.llm.corpora import (
    documents,
    in_order,
    generate_edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import create_df, get_sample_dir
from tripmart.llm import queries
from tripmart.llm.sharding import (
    link_exact_duplicates,
    compute_move_quotas,
    partition_graph,
    shard_documents,
)

EDGE_SCHEMA = "src long, dst long"


def validate_and_measure_shards(result, rows, n_shards):
    """Assert that every document has exactly one slot and return each shard's size in bytes."""
    encoded = [(doc_id, text.encode()) for doc_id, text in in_order(rows)]
    expected = Counter(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded
    )
    assert Counter((row.doc_id, row.size, row.text_crc32) for row in result) == expected
    shards = [
        [row for row in result if row.shard == shard_id] for shard_id in range(n_shards)
    ]
    assert sum(map(len, shards)) == len(result)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard))) for shard in shards
    )
    return np.array([sum(row.size for row in shard) for shard in shards])


def test_query_balances_shard_sizes_and_colocates_duplicates(spark):
    rows = read_sample_rows("documents", "doc_id", "text", size="sf0.01")
    result = queries.balanced_shards(spark, get_sample_dir("sf0.01")).collect()
    shard_sizes = validate_and_measure_shards(result, rows, 24)
    assert np.abs(shard_sizes / shard_sizes.mean() - 1).max() < 0.03
    texts = dict(rows)
    shards_by_text = defaultdict(set)
    for row in result:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert max(map(len, shards_by_text.values())) == 1


def test_oversized_group_is_split_across_shards(spark, without_broadcasts):
    rows = [(n, generate_text(n if n % 2 else 0, 30)) for n in range(400)]
    corpus = documents(spark, rows)
    result = shard_documents(
        corpus, link_exact_duplicates(corpus), 8, max_rounds=2
    ).collect()
    shard_sizes = validate_and_measure_shards(result, rows, 8)
    assert np.abs(shard_sizes - shard_sizes.mean()).max() <= 1.5 * max(
        row.size for row in result
    )


def test_label_propagation_cuts_fewer_edges_than_random_assignment(spark):
    rng = random.Random(0)
    edges = [(n, n - n % 10 + rng.randrange(10)) for n in range(800) for _ in range(4)]
    nodes = create_df(spark, "node long, weight long", [(n, 1) for n in range(800)])
    shard_by_node = dict(
        partition_graph(
            nodes, create_df(spark, EDGE_SCHEMA, edges), 4, max_rounds=4
        ).collect()
    )
    assert Counter(shard_by_node.values()) == dict.fromkeys(range(4), 200)
    assert sum(
        shard_by_node[src] != shard_by_node[dst] for src, dst in edges
    ) < 0.25 * len(edges)


def test_sharding_handles_edge_case_documents_and_invalid_edges(spark):
    edges = create_df(
        spark, EDGE_SCHEMA, [(3, 4), (4, 3), (3, 4), (5, 5), (6, None), (7, 9999)]
    )
    result = shard_documents(
        documents(spark, generate_edge_case_documents()), edges, 3
    ).collect()
    validate_and_measure_shards(result, generate_edge_case_documents(), 3)
    for colocated_ids in [(3, 4), (12,), (13,)]:
        assert len({row.shard for row in result if row.doc_id in colocated_ids}) == 1


def test_empty_corpus_returns_no_rows(spark):
    corpus = documents(spark, [])
    assert shard_documents(corpus, link_exact_duplicates(corpus), 1).collect() == []


def test_move_quotas_allow_only_swaps_between_full_shards():
    sources, targets, demand = np.array([[0, 1, 0], [1, 0, 2], [50, 20, 9]])
    assert compute_move_quotas(
        sources, targets, demand, np.array([0, 0, 5])
    ).tolist() == [20, 20, 5]
