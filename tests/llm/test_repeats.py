"""Test byte- and word-level substring deduplication against a brute-force reference."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    in_order,
    generate_edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import (
    assert_matches_sql,
    create_df,
    get_sample_dir,
    session_settings,
    to_sorted_tuples,
)
from tripmart.llm import census, queries
from tripmart.llm.arrays import concat_ranges, valid_window_mask
from tripmart.llm.crosscheck_sql import SUBSTRING_DEDUP_SQL
from tripmart.llm.substring_dedup import longest_repeats, remove_repeated_passages
from tripmart.llm.suffix_dedup import (
    build_suffix_array,
    parse_phrases,
    remove_repeated_bytes,
    trigger_shape,
)
from tripmart.llm.texts import Texts


def compute_removal_masks(sequences, window_size):
    seen = set()
    for sequence in sequences:
        mask = [False] * len(sequence)
        for start in range(len(sequence) - window_size + 1):
            window = sequence[start : start + window_size]
            if window in seen:
                mask[start : start + window_size] = [True] * window_size
            seen.add(window)
        yield mask


def mask_to_spans(mask):
    boundaries = np.flatnonzero(np.diff([False, *mask, False])).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))


def expected_bytes(rows, window_size):
    ids, texts = zip(*[(doc_id, text.encode()) for doc_id, text in in_order(rows)])
    return sorted(
        (
            doc_id,
            bytes(byte for byte, removed in zip(text, mask) if not removed),
            len(text),
            mask_to_spans(mask),
        )
        for doc_id, text, mask in zip(
            ids, texts, compute_removal_masks(texts, window_size)
        )
    )


def expected_words(rows, window_size):
    ids, texts = zip(
        *[(doc_id, tuple(text.encode().split())) for doc_id, text in in_order(rows)]
    )
    return sorted(
        (
            doc_id,
            [word for word, removed in zip(text, mask) if not removed],
            len(text),
            mask_to_spans(mask),
        )
        for doc_id, text, mask in zip(
            ids, texts, compute_removal_masks(texts, window_size)
        )
    )


def noise(alphabet, count):
    rng = random.Random(1)
    return [
        (n, "".join(rng.choices(alphabet, k=rng.randrange(400)))) for n in range(count)
    ]


@pytest.mark.parametrize(
    ("rows", "options"),
    [
        (generate_edge_case_documents(), {"min_length": 100}),
        (
            generate_edge_case_documents(),
            {"min_length": 100, "max_trigger_count": 3, "block_bytes": 40_000},
        ),
        (noise("ab\0", 60), {"min_length": 9}),
        (noise("aaab", 80), {"min_length": 24, "max_trigger_count": 20}),
    ],
    ids=["odd", "frequent triggers", "shortest", "dense"],
)
def test_byte_dedup_removes_later_occurrences(spark, rows, options):
    result = remove_repeated_bytes(documents(spark, rows), **options).collect()
    actual = [
        (row.doc_id, row.kept, row.n_bytes, list(map(tuple, row.removed)))
        for row in result
    ]
    assert sorted(actual) == expected_bytes(rows, options["min_length"])


@pytest.mark.parametrize(
    ("rows", "options"),
    [
        (generate_edge_case_documents(), {"window": 20}),
        (
            generate_edge_case_documents(),
            {"window": 13, "first_level": 2, "block_bytes": 40_000},
        ),
        (noise(["a ", "b\n"], 60), {"window": 12}),
        (noise("abc ", 20), {"window": 1}),
    ],
    ids=["odd", "uneven doubling", "dense", "single words"],
)
def test_word_dedup_removes_later_occurrences(spark, rows, options):
    result = remove_repeated_passages(documents(spark, rows), **options).collect()
    actual = [
        (
            row.doc_id,
            row.text.encode().split(),
            row.n_words,
            list(map(tuple, row.removed)),
        )
        for row in result
    ]
    assert sorted(actual) == expected_words(rows, options["window"])
    assert all(
        row.n_removed == row.n_words - len(row.text.encode().split()) for row in result
    )


def test_longest_repeats_doubles_window_until_no_candidates_remain(spark):
    rows = [
        (1, generate_text(1, 45)),
        (2, f"x {generate_text(1, 45)}"),
        (3, "a b c d e f a b c d e"),
        (4, None),
    ]
    assert to_sorted_tuples(longest_repeats(documents(spark, rows))) == [
        (1, 40),
        (2, 40),
        (3, 5),
        (4, 0),
    ]


def test_substring_dedup_query_matches_sql(spark):
    sample_dir = get_sample_dir("sf0.01")
    assert_matches_sql(
        queries.substring_dedup(spark, sample_dir), SUBSTRING_DEDUP_SQL, sample_dir
    )


def test_word_dedup_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " x\n\ny a  b c\tz\n")]
    result = remove_repeated_passages(documents(spark, rows), 3)
    assert to_sorted_tuples(result.select("doc_id", "text")) == [
        (1, "a b c"),
        (2, " x\n\ny z\n"),
    ]


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_dedup_handles_empty_corpus_and_null_text(spark, operator):
    assert operator(documents(spark, [])).collect() == []
    assert [
        row.removed for row in operator(documents(spark, [(1, None)])).collect()
    ] == [[]]


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_dedup_scans_input_once(spark, operator):
    result = operator(
        spark.read.parquet(f"{get_sample_dir('sf0.001')}/documents.parquet")
    )
    result.collect()
    final_plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1


def test_queries_return_counts_and_hash_of_deduplicated_text(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    sample_dir = get_sample_dir("sf0.001")
    assert to_sorted_tuples(queries.suffix_array_dedup(spark, sample_dir)) == [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, deduped, size, spans in expected_bytes(rows, 100)
    ]
    assert to_sorted_tuples(queries.substring_dedup(spark, sample_dir)) == [
        (
            doc_id,
            size,
            size - len(deduped),
            hashlib.sha256(b" ".join(deduped)).hexdigest(),
        )
        for doc_id, deduped, size, _ in expected_words(rows, 20)
    ]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("ab\0", max_size=120), max_size=5), st.integers(9, 40))
def test_suffix_array_built_from_phrases_is_sorted(strings, length):
    texts = Texts.of(pa.array(strings * 2, pa.string()))
    phrases = parse_phrases(texts, length)
    valid_starts = np.flatnonzero(valid_window_mask(texts.offsets, length))
    assert (
        concat_ranges(phrases.place, phrases.n_starts).tolist() == valid_starts.tolist()
    )
    assert np.all(phrases.trigger + trigger_shape(length)[1] <= phrases.place + length)

    starts, run_offsets = build_suffix_array(texts.data, phrases, length)
    suffixes = [texts.data[start : start + length].tobytes() for start in starts]
    assert suffixes == sorted(suffixes)
    assert np.diff(run_offsets).tolist() == [
        len(list(run)) for _, run in groupby(suffixes)
    ]


def test_skewed_bucket_finds_first_occurrences_with_few_responses(spark):
    keys_per_block, n_blocks = 50_000, 30
    keys = np.arange(keys_per_block, dtype=np.uint64)
    ones = np.ones(keys_per_block, np.uint16)
    requests = [
        (
            0,
            block,
            0,
            keys.tobytes(),
            ones.tobytes(),
            np.full(keys_per_block, abs(block - 11)).tobytes(),
        )
        for block in range(n_blocks)
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        responses = census.rank_occurrences(
            create_df(spark, census.REQUEST_SCHEMA, requests)
        ).collect()
    first_counts = {
        row.block: row.verdicts.count(census.FIRST)
        for row in responses
        if any(row.verdicts)
    }
    assert first_counts == {11: keys_per_block}
    assert len(responses) < n_blocks / 2
