"""Latent semantic analysis: randomized SVD of the TF-IDF matrix of a corpus's passages.

The passage matrix stays on the executors. Each pass multiplies it by a thin matrix and sums the
partial results (Halko, Martinsson and Tropp, "Finding structure with randomness", 2011).
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripmart.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from tripmart.llm.sparse import SparseRows
from tripmart.llm.tasks import Batches, sum_partition_arrays
from tripmart.llm.texts import Spans, Texts, slices

PASSAGE_WORDS = 64
TERM_BITS = 20
OVERSAMPLING = 8

WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))

# UTF-8 prefix and byte width of Latin-1 symbols, general punctuation and CJK punctuation.
SYMBOL_BLOCKS = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))

# A query is represented by its rarest terms, up to this fraction of its squared TF-IDF norm.
QUERY_WEIGHT_SHARE = 0.9

# IDF smoothing: terms rarer than one in this many passages get about the same weight. Otherwise the
# few words replaced in a widely repeated paraphrase would outweigh all the words it made frequent.
RARITY = 1000


@dataclass(frozen=True)
class Words:
    """Word hashes and per-text offsets for a batch of texts, ignoring case and punctuation."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Words:
        """Split each text in a string column into words and hash them."""
        texts = Texts.of(pc.utf8_lower(column))
        is_word_byte = texts.among(WORD_BYTES).copy()
        for prefix, width in SYMBOL_BLOCKS:
            symbol_starts = np.flatnonzero(texts.data == prefix[0])
            symbol_starts = symbol_starts[
                texts.data[symbol_starts + len(prefix) - 1] == prefix[-1]
            ]
            is_word_byte[symbol_starts[:, None] + np.arange(width)] = False
        spans = Spans.of_runs(is_word_byte, texts.offsets)
        return cls(texts.hashes(spans), spans.offsets)

    def __getitem__(self, text: int) -> list[int]:
        return self.hashes[self.offsets[text] : self.offsets[text + 1]].tolist()

    def whole_texts(self) -> Spans:
        """Return each text as a single passage."""
        return Spans(self.offsets[:-1], self.offsets[1:], np.arange(len(self.offsets)))

    def passages(self, stride: int = PASSAGE_WORDS) -> Spans:
        """Return passages that start every ``stride`` words and together cover every word."""
        lengths = np.diff(self.offsets)
        n_passages = (lengths > 0) - (np.minimum(PASSAGE_WORDS - lengths, 0) // stride)
        offsets = lengths_to_offsets(n_passages)
        text_idx = segment_ids(offsets)
        starts = (
            self.offsets[text_idx] + concat_ranges(0 * n_passages, n_passages) * stride
        )
        return Spans(
            starts,
            np.minimum(starts + PASSAGE_WORDS, self.offsets[text_idx + 1]),
            offsets,
        )

    def term_counts(self, passages: Spans) -> SparseRows:
        """Return term frequencies per passage, using feature hashing to map words to terms."""
        terms = (self.hashes >> 64 - TERM_BITS).astype(np.uint32)
        lengths = passages.ends - passages.starts
        passage_terms = terms[concat_ranges(passages.starts, lengths)]
        return SparseRows.counting(
            passage_terms, lengths_to_offsets(lengths), TERM_BITS
        )


@dataclass(frozen=True)
class TermWeights:
    """Passage-level IDF weights for all terms, and column indices for the selected query terms."""

    idf: np.ndarray
    column_of: np.ndarray
    width: int

    @classmethod
    def for_queries(cls, idf: np.ndarray, queries: Words) -> TermWeights:
        """Assign columns to the terms that account for most of each query's TF-IDF weight."""
        weights = _tf_idf(queries.term_counts(queries.whole_texts()), idf)
        query_idx = segment_ids(weights.offsets)
        order = np.lexsort([-idf[weights.columns], query_idx])
        fractions = np.square(
            weights.values[order] / weights.norms()[query_idx], dtype=np.float64
        )
        prefix_sums = np.cumsum(fractions) - fractions
        is_selected = (
            prefix_sums - prefix_sums[weights.offsets[query_idx]] < QUERY_WEIGHT_SHARE
        )
        terms = np.unique(weights.columns[order][is_selected])
        term_to_column = np.full(len(idf), -1, np.int32)
        term_to_column[terms] = np.arange(len(terms))
        return cls(idf, term_to_column, len(terms))

    def unit_rows(self, words: Words, passages: Spans) -> tuple[SparseRows, np.ndarray]:
        """Return each passage's L2-normalized TF-IDF vector and its original norm.

        Terms without a column count toward the norm but are omitted from the vector, so they add
        nothing to a dot product with a query.
        """
        weights = _tf_idf(words.term_counts(passages), self.idf)
        norms = weights.norms()
        columns = self.column_of[weights.columns]
        selected_idx = np.flatnonzero(columns >= 0)
        offsets = np.searchsorted(selected_idx, weights.offsets)
        values = weights.values[selected_idx] / norms[segment_ids(offsets)]
        return SparseRows(offsets, columns[selected_idx], values, self.width), norms


def inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each term, treating each passage as a document."""

    def count_document_frequencies(batches: Batches) -> np.ndarray:
        counts = np.zeros((1 << TERM_BITS) + 1, np.int64)
        for words in _iter_words(batches):
            rows = words.term_counts(words.passages())
            np.add.at(counts, rows.columns, 1)
            counts[-1] += len(rows)
        return counts

    counts = sum_partition_arrays(
        texts, count_document_frequencies, (1 << TERM_BITS) + 1
    )
    frequencies = counts[:-1] / (counts[-1] + RARITY)
    return np.log1p(1 / (frequencies + 1 / RARITY)).astype(np.float32)


def fit_latent_basis(
    texts: DataFrame,
    weights: TermWeights,
    queries: SparseRows,
    rank: int,
    power_passes: int = 0,
) -> np.ndarray:
    """Return the top ``rank`` right singular vectors of the passages and queries, as columns.

    The queries get the same total weight as the corpus; otherwise the basis would capture only
    frequent content. One pass over the texts sketches the Gram matrix, and the Nystrom method
    recovers its leading eigenvectors. Each of the ``power_passes`` power iterations refines them.
    """

    def multiply_gram(thin: np.ndarray) -> np.ndarray:
        thin = np.ascontiguousarray(thin, np.float32)
        sums = sum_partition_arrays(
            texts,
            partial(_partition_gram_product, weights=weights, thin=thin),
            thin.size + 1,
        )
        corpus_product = sums[:-1].reshape(thin.shape) / max(sums[-1], 1)
        return corpus_product + _gram_product(queries, thin) / len(queries)

    shape = weights.width, min(rank + OVERSAMPLING, weights.width)
    sketch = np.random.default_rng(0).standard_normal(shape)
    for _ in range(1 + power_passes):
        probes, _ = np.linalg.qr(sketch)
        sketch = multiply_gram(probes)
    eigenvalues, eigenvectors = np.linalg.eigh(probes.T @ sketch)
    is_significant = eigenvalues > 1e-5 * eigenvalues[-1]
    gram_factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    basis, _, _ = np.linalg.svd(gram_factor, full_matrices=False)
    return np.ascontiguousarray(basis[:, :rank], np.float32)


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    return replace(counts, values=np.sqrt(counts.values) * idf[counts.columns])


def _iter_words(batches: Batches) -> Iterator[Words]:
    for batch in batches:
        for rows in slices(batch["text"]):
            yield Words.of(batch["text"][rows])


def _partition_gram_product(
    batches: Batches, weights: TermWeights, thin: np.ndarray
) -> np.ndarray:
    """Return a partition's Gram matrix times ``thin``, flattened, followed by its passage count."""
    total, n_passages = np.zeros(thin.shape), 0
    for words in _iter_words(batches):
        rows, _ = weights.unit_rows(words, words.passages())
        total += _gram_product(rows, thin)
        n_passages += len(rows)
    return np.append(total, n_passages)


def _gram_product(rows: SparseRows, thin: np.ndarray) -> np.ndarray:
    return rows.transposed().times(rows.times(thin))
