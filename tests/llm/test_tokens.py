"""Test encoding, token files and sequence packing against whole-text tokenization."""

import zlib
from collections import Counter, defaultdict
from functools import cache, partial
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpora import (
    documents,
    in_order,
    generate_edge_case_documents,
    read_sample_rows,
)
from tests.support import get_sample_dir, session_settings, to_sorted_tuples
from tripmart.llm import queries
from tripmart.llm.encoding import Encoder, WordTokenizer
from tripmart.llm.packing import assemble_sequences, pack_documents
from tripmart.llm.packing_plan import non_negative_least_squares, plan_packing
from tripmart.llm.tables import byte_encoder, word_encoder
from tripmart.llm.texts import Texts
from tripmart.llm.token_files import TokenFile, read_token_documents, write_token_files

FRAGMENTS = [
    *" \n\t\r.,!'$7aZéΣİ中😀\xa0\x85\u0301\u2003\u3000\0",
    "'s",
    "the",
    "<|endoftext|>",
]


@cache
def loaded(make_encoder):
    encoder = make_encoder()
    encode = partial(
        Tokenizer.from_str(encoder.definition).encode, add_special_tokens=False
    )
    return encoder, lambda text: [*encode(text).ids, encoder.end_id]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def assert_gapless_sequences(chunks, window):
    seq_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.length > 0 and chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= window
    )
    assert sum(seq_lengths.values()) >= 0.98 * window * (len(seq_lengths) - 1)


@pytest.mark.parametrize("make_encoder", [word_encoder, byte_encoder])
@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4)
)
def test_per_word_encoding_matches_whole_text_encoding(make_encoder, texts):
    encoder, encode = loaded(make_encoder)
    ids, offsets = encoder.encode(Texts.of(pa.array(texts, pa.string())))
    assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == list(
        map(encode, texts)
    )


@pytest.mark.parametrize("make_encoder", [word_encoder, byte_encoder])
def test_all_fragment_triples_match_whole_text_encoding(make_encoder):
    encoder, encode = loaded(make_encoder)
    texts = list(map("".join, product(FRAGMENTS, repeat=3)))
    ids, offsets = encoder.encode(Texts.of(pa.array(texts)))
    assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == list(
        map(encode, texts)
    )


def test_context_dependent_tokenizer_falls_back_to_whole_text_encoding():
    definition = loaded(byte_encoder)[0].definition
    assert WordTokenizer(definition, "<u2").by_words
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = Encoder(tokenizer.to_str(), 70_000, "<u4").encode(
        Texts.of(pa.array(["Yes, no.\nSo"]))
    )
    assert ids.tolist() == [*tokenizer.encode("Yes, no.\nSo").ids, 70_000]


def test_token_files_round_trip_and_support_random_access(spark, tmp_path):
    encoder, encode = loaded(word_encoder)
    rows = generate_edge_case_documents()
    output_dir = tmp_path / "token files"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
        ):
            manifest = write_token_files(
                documents(spark, rows), str(output_dir), encoder, 64
            ).collect()
    (output_dir / "tokens" / "from-0-lost-attempt.arrows").write_bytes(
        b"made-up debris of a lost task"
    )

    encoded = [(doc_id, encode(text)) for doc_id, text in in_order(rows)]
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [(doc_id, start, ids) for (doc_id, ids), start in zip(encoded, starts)]
    assert to_sorted_tuples(read_token_documents(spark, str(output_dir))) == expected

    stream = [token for _, ids in encoded for token in ids]
    assert len(manifest) > 1
    for entry in manifest:
        allocated = pa.total_allocated_bytes()
        sequences = TokenFile(str(output_dir / "tokens" / entry.file))
        assert (
            len(sequences) == entry.n_sequences
            and pa.total_allocated_bytes() <= allocated
        )
        for index in {0, len(sequences) // 2, len(sequences) - 1}:
            ids, mask = sequences[index]
            n_valid, start = (
                min(64, entry.n_tokens - 64 * index),
                entry.first_token + 64 * index,
            )
            assert mask.to_pylist() == [True] * n_valid + [False] * (64 - n_valid)
            assert (
                ids[:n_valid].tolist() == stream[start : start + n_valid]
                and not ids.flags.owndata
            )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(output_dir), encoder)


def test_empty_corpus_produces_no_token_files_or_chunks(spark, tmp_path):
    encoder, _ = loaded(byte_encoder)
    assert (
        write_token_files(documents(spark, []), str(tmp_path), encoder).collect() == []
    )
    assert read_token_documents(spark, str(tmp_path)).collect() == []
    assert pack_documents(documents(spark, []), encoder).collect() == []


def test_packing_includes_every_token_exactly_once(spark):
    encoder, encode = loaded(byte_encoder)
    rows, window = generate_edge_case_documents(), 300
    packed_df = pack_documents(documents(spark, rows), encoder, window)
    chunks = packed_df.collect()
    assert_gapless_sequences(chunks, window)

    assembled = assemble_sequences(packed_df, encoder, window).collect()
    sequences = {row.sequence_id: row for row in assembled}
    actual = Counter()
    for chunk in chunks:
        ids = sequences[chunk.sequence_id].input_ids[
            chunk.offset : chunk.offset + chunk.length
        ]
        assert ids == np.frombuffer(chunk.ids, encoder.id_type).tolist()
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, chunk.start)
        )
    encoded = [(doc_id, encode(text)) for doc_id, text in in_order(rows)]
    expected = (
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )
    assert actual == Counter(expected)
    for row in assembled:
        assert row.input_ids[sum(row.lengths) :] == [0] * (window - sum(row.lengths))


def test_queries_return_token_offsets_counts_and_checksums(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    sample_dir = get_sample_dir("sf0.001")
    encoded = [
        (doc_id, loaded(word_encoder)[1](text)) for doc_id, text in in_order(rows)
    ]
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    assert to_sorted_tuples(queries.token_files(spark, sample_dir)) == [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(encoded, starts)
    ]

    ids = {doc_id: loaded(byte_encoder)[1](text) for doc_id, text in in_order(rows)}
    chunks = queries.sequence_packing(spark, sample_dir).collect()
    assert_gapless_sequences(chunks, 2048)
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids.values()))
    for chunk in chunks:
        assert chunk.ids_crc32 == checksum(
            ids[chunk.doc_id][chunk.start :][: chunk.length]
        )


def test_least_squares_finds_perfect_packing_where_greedy_fails():
    histogram = np.zeros(101, np.int64)
    histogram[[40, 30]] = 1_000_000_000, 2_000_000_000
    plan = plan_packing(histogram, min_fill=0)
    assert plan.solved == 1_000_000_000
    assert plan.positions(np.array([0, 1, 2, 2_000_000_000])).tolist() == [0, 0, 100, 0]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=40))
def test_unsplit_chunks_never_overflow_sequence(counts):
    window = len(counts)
    lengths = np.repeat(np.arange(1, len(counts) + 1), counts)
    positions = plan_packing(np.array([0, *counts]), 0).positions(
        np.arange(len(lengths))
    )
    seq_lengths = np.bincount(positions // window, lengths)
    assert not np.any(positions % window) and np.all(
        (seq_lengths > 0) & (seq_lengths <= window)
    )


def test_non_negative_least_squares_solution_is_optimal():
    rng = np.random.default_rng(0)
    matrix = rng.random((20, 60))
    target = rng.normal(1, 1, 20)
    solution = non_negative_least_squares(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert solution.min() >= 0 and gradient.max() < 1e-6
    assert np.abs(gradient[solution > 0]).max() < 1e-6
