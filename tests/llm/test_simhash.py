"""Test SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    documents,
    in_order,
    generate_edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import create_df, get_sample_dir, to_sorted_tuples
from tripmart.llm import queries
from tripmart.llm.simhash import (
    find_near_duplicate_links,
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
)


def reference_simhash(text):
    words = text.encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def expected_groups(rows):
    fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text in in_order(rows)
    ]
    first_doc_ids = {value: doc_id for doc_id, value in reversed(fingerprints)}
    components = reference_connected_components(
        first_doc_ids, find_pairs_within_radius(first_doc_ids, 2)
    )
    return sorted(
        (doc_id, value, min(map(first_doc_ids.get, components[value])))
        for doc_id, value in fingerprints
    )


def generate_near_duplicates():
    words = generate_text(50, 900).split()
    return [
        (500 + n, " ".join([*words[: 9 * n], "changed", *words[9 * n :]]))
        for n in range(40)
    ]


def test_groups_match_all_pairs_reference(spark, without_broadcasts):
    rows = generate_edge_case_documents() + generate_near_duplicates()
    result = near_duplicate_groups(documents(spark, rows), max_bucket=8).collect()
    actual = sorted((doc_id, value % 2**64, group) for doc_id, value, group in result)
    assert actual == expected_groups(rows)


def test_dedup_keeps_one_row_per_group_with_all_columns(spark):
    rows = generate_edge_case_documents() + generate_near_duplicates()
    canonical_ids = {
        doc_id for doc_id, _, group in expected_groups(rows) if doc_id == group
    }
    expected = documents(spark, list({row for row in rows if row[0] in canonical_ids}))
    assert to_sorted_tuples(
        drop_near_duplicates(documents(spark, rows))
    ) == to_sorted_tuples(expected)


def test_empty_corpus_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_formats_fingerprints_as_hex(spark):
    expected = expected_groups(read_sample_rows("documents", "doc_id", "text"))
    result = queries.simhash_near_dedup(spark, get_sample_dir("sf0.001"))
    assert to_sorted_tuples(result) == [
        (doc_id, f"{value:016x}", group) for doc_id, value, group in expected
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_every_difference_within_radius_is_excluded_by_a_mask(radius):
    masks = covering_masks(radius)
    for bits in combinations(range(64), radius):
        diff_bits = sum(1 << bit for bit in bits)
        assert any(not mask & diff_bits for mask in masks)


def test_oversized_buckets_preserve_connected_components(spark):
    rng = random.Random(3)
    flips = (sum(1 << bit for bit in rng.sample(range(63), 3)) for _ in range(500))
    fingerprints = {-0x1234_5678_9ABC_DEF0 ^ flip for flip in flips}
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = find_near_duplicate_links(fingerprints_df, radius=2, max_bucket=6).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )


def test_dedup_avoids_shuffling_text_with_few_duplicates(spark):
    rows = [(n, generate_text(n % 8, 40)) for n in range(12)]
    deduped_df = drop_near_duplicates(
        create_df(spark, "doc_id long, text string", rows)
    )
    assert (
        "hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )
    assert to_sorted_tuples(deduped_df) == rows[:8]


def test_dedup_keeps_same_rows_above_broadcast_threshold(spark, without_broadcasts):
    rows = [(n, generate_text(n % 8, 40)) for n in range(12)]
    edge_case_rows = (
        [rows[0]] * 30
        + [rows[9]] * 30
        + [(9, generate_text(99, 40)), (None, generate_text(98, 40))]
    )
    deduped_df = drop_near_duplicates(documents(spark, rows + edge_case_rows))
    assert to_sorted_tuples(deduped_df) == to_sorted_tuples(
        documents(spark, [*rows[:8], (9, generate_text(99, 40))])
    )
