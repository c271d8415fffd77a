"""Tests for detecting exact and reworded benchmark items. All items and documents are synthetic."""

import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    generate_edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import create_df, get_sample_dir, to_sorted_tuples
from tripmart.llm import queries
from tripmart.llm.decontamination import (
    windowed_lcs_length,
    drop_contaminated,
    find_benchmark_items,
)
from tripmart.llm.latent_space import (
    TermWeights,
    Words,
    inverse_document_frequencies,
    fit_latent_basis,
)

BENCHMARK_ITEMS = {
    n: generate_text(1000 + n, num_words)
    for n, num_words in enumerate([15, 25, 40, 55, 64, 200] * 2)
}


def benchmark(spark):
    edge_cases = [
        (50, None),
        (51, ""),
        (52, "of the"),
        (0, BENCHMARK_ITEMS[0]),
        (None, generate_text(999, 30)),
    ]
    return create_df(
        spark, "item_id long, text string", [*BENCHMARK_ITEMS.items(), *edge_cases]
    )


def embed_passage(seed, passage):
    return f"{generate_text(2000 + seed, 7 * seed % 150)} {passage} {generate_text(3000 + seed, 100)}"


def reworded(text, share):
    words = text.split()
    for index in random.Random(0).sample(range(len(words)), int(share * len(words))):
        words[index] = f"other{index}"
    return " ".join(words)


def reference_match_length(left, right):
    row = [0] * (len(right) + 1)
    for left_token in left:
        prev_row = row.copy()
        for j, right_token in enumerate(right):
            row[j + 1] = max(
                prev_row[j] + (left_token == right_token), prev_row[j + 1], row[j]
            )
    return row[-1]


@given(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 4)), st.integers(1, 12))
def test_windowed_lcs_matches_dynamic_programming_reference(item, words, window_size):
    lengths = [
        reference_match_length(item, words[start : start + window_size])
        for start in range(len(words))
    ]
    assert windowed_lcs_length(item, words, window_size) == max(lengths, default=0)


@pytest.mark.parametrize(
    "options", [{}, {"items_per_block": 6}], ids=["one block", "several"]
)
def test_detects_exact_and_reworded_items_without_false_positives(spark, options):
    transforms = [
        str,
        str.upper,
        lambda text: text.replace(" ", "—"),
        partial(reworded, share=0.2),
    ]
    contaminated = {
        1000
        + 100 * variant
        + item_id: (item_id, embed_passage(20 * variant + item_id, transform(text)))
        for item_id, text in BENCHMARK_ITEMS.items()
        for variant, transform in enumerate(transforms)
    }
    contaminated |= {
        2000 + n: (1, embed_passage(n, BENCHMARK_ITEMS[1])) for n in range(100)
    }
    contaminated |= {
        3000: (2, f"{generate_text(1, 40_000)} {BENCHMARK_ITEMS[2]}"),
        3001: (None, generate_text(999, 30)),
    }
    reordered_text = " ".join(sorted(BENCHMARK_ITEMS[3].split()))
    rows = [
        *generate_edge_case_documents(),
        (4000, reordered_text),
        *[(n, text) for n, (_, text) in contaminated.items()],
    ]

    matches = find_benchmark_items(documents(spark, rows), benchmark(spark), **options)
    matches = matches.select("doc_id", "matches.item_id").collect()
    assert len(matches) == len(rows)
    expected = {doc_id: [item_id] for doc_id, (item_id, _) in contaminated.items()}
    assert {doc_id: item_ids for doc_id, item_ids in matches if item_ids} == expected


def test_heavily_reworded_item_matches_only_with_answer(spark):
    items = create_df(
        spark,
        "item_id long, text string, answer string",
        [(1, BENCHMARK_ITEMS[2], "Forty-two")],
    )
    reworded_item = reworded(BENCHMARK_ITEMS[2], 0.4)
    passages = [f"{reworded_item} forty two", reworded_item, "forty two"]
    rows = [
        (doc_id, embed_passage(doc_id, passage))
        for doc_id, passage in enumerate(passages, 1)
    ]
    matches = find_benchmark_items(documents(spark, rows), items)
    assert to_sorted_tuples(matches.select("doc_id", "matches.answer_found")) == [
        (1, [True]),
        (2, []),
        (3, []),
    ]


def test_detects_excerpt_of_long_item(spark):
    item = generate_text(77, 20_000)
    rows = [
        (1, item),
        (2, embed_passage(2, " ".join(item.split()[9000:9300]))),
        (3, generate_text(3, 5000)),
    ]
    items = create_df(spark, "item_id long, text string", [(7, item)])
    matches = find_benchmark_items(documents(spark, rows), items)
    assert to_sorted_tuples(matches.select("doc_id", "matches.item_id")) == [
        (1, [7]),
        (2, [7]),
        (3, []),
    ]


def test_drop_contaminated_preserves_clean_rows(spark):
    contaminated = [
        (900, BENCHMARK_ITEMS[4]),
        (900, BENCHMARK_ITEMS[4]),
        (None, BENCHMARK_ITEMS[5]),
    ]
    clean_df = drop_contaminated(
        documents(spark, generate_edge_case_documents() + contaminated),
        benchmark(spark),
    )
    assert to_sorted_tuples(clean_df) == to_sorted_tuples(
        documents(spark, generate_edge_case_documents())
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_benchmark_items(documents(spark, []), benchmark(spark)).collect() == []
    matches = find_benchmark_items(
        documents(spark, [(1, BENCHMARK_ITEMS[1])]), benchmark(spark).limit(0)
    )
    assert to_sorted_tuples(matches) == [(1, [])]


def test_query_flags_all_brute_force_matches(spark):
    items = [text for (text,) in read_sample_rows("benchmark", "text", size="sf0.1")]
    rows = read_sample_rows("documents", "doc_id", "text", size="sf0.1")
    exact_match_ids = {
        doc_id for doc_id, text in rows if any(item in text for item in items)
    }
    result = queries.benchmark_decontamination(spark, get_sample_dir("sf0.1"))
    flagged_ids = {row.doc_id for row in result.collect() if row.contaminated}
    assert exact_match_ids and exact_match_ids <= flagged_ids
    assert len(flagged_ids) <= 1.25 * len(exact_match_ids)


def test_randomised_basis_approximates_exact_svd(spark):
    rows = [(n, embed_passage(n, BENCHMARK_ITEMS[n % 4])) for n in range(40)]
    texts = documents(spark, rows).select("text")
    item_words = Words.of(pa.array(BENCHMARK_ITEMS.values()))
    doc_words = Words.of(pa.array(text for _, text in rows))
    weights = TermWeights.for_queries(inverse_document_frequencies(texts), item_words)
    query_vectors, _ = weights.unit_rows(item_words, item_words.whole_texts())
    passage_vectors, _ = weights.unit_rows(doc_words, doc_words.passages())
    identity = np.eye(weights.width)
    matrix = np.vstack(
        [
            block.times(identity) / np.sqrt(len(block))
            for block in (passage_vectors, query_vectors)
        ]
    )

    basis = fit_latent_basis(texts, weights, query_vectors, rank=6, power_passes=1)
    optimal_energy = np.square(np.linalg.svd(matrix, compute_uv=False)[:6]).sum()
    assert np.allclose(basis.T @ basis, np.eye(6), atol=1e-5)
    assert np.square(matrix @ basis).sum() >= 0.98 * optimal_energy
