"""Detect documents contaminated with verbatim or paraphrased benchmark items.

Documents are split into overlapping passages, which are compared with the items by cosine
similarity in a latent semantic space. Candidates are then verified with a word-level longest common
subsequence (LCS) in a sliding window. A lower threshold applies if the item's answer also appears.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from tripmart.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from tripmart.llm.latent_space import (
    PASSAGE_WORDS,
    TermWeights,
    Words,
    inverse_document_frequencies,
    fit_latent_basis,
)
from tripmart.llm.tasks import apply_text_udf, sanitized_text

STRIDE = PASSAGE_WORDS // 2
ITEMS_PER_BLOCK = 2048
BYTES_PER_BLOCK = 1 << 20

# Longer items are split into equal parts of at most this many words. A match on any part counts.
MAX_PART_WORDS = 128

MATCH_LIST = pa.list_(
    pa.struct(
        {
            "overlap": pa.float64(),
            "answer_found": pa.bool_(),
            "cosine": pa.float64(),
            "item_id": pa.int64(),
        }
    )
)


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for candidate generation and match verification.

    A passage is a candidate if its cosine similarity is at least ``candidate_share`` of what it
    would score with a verbatim copy of the item. *Overlap* is the fraction of the item's words that
    appear in order within a window of ``spread`` times the item's length. If an item has no answer,
    its last ``answer_words`` words are used instead. Items shorter than ``min_words`` words are
    skipped because they would match by chance.
    """

    rank: int = 128
    candidate_share: float = 0.35
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    spread: float = 1.5
    answer_words: int = 4
    min_words: int = 5


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return each row's ``doc_id`` and verified ``matches``, sorted by descending overlap.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer`` column. Each match contains
    the ``item_id``, ``overlap``, ``answer_found`` and the passage's ``cosine`` similarity. IDF
    weights and the latent space are fitted on all documents. Items are collected and broadcast in
    blocks of up to roughly ``items_per_block`` items and one megabyte, each with its own latent
    space, so document text is never shuffled.

    The full text of every row is searched independently, including duplicate rows and rows with a
    null id. Null or empty texts and items never match, and duplicate items count once. Other
    columns are ignored. Empty ``documents`` yields no rows; an empty benchmark yields no matches.
    """
    matches = _matches_column(documents, benchmark, rules, items_per_block)
    return documents.select("doc_id", sort_array(matches, asc=False).alias("matches"))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Drop rows for which ``find_benchmark_items`` finds a match, preserving all columns."""
    matches = _matches_column(documents, benchmark, rules, items_per_block)
    return documents.where(size(matches) == 0)


def windowed_lcs_length(
    item: list[int], words: list[int], window_size: int, min_length: float = 0
) -> int:
    """Return the maximum LCS length between ``item`` and any ``window_size`` consecutive words.

    If that length is below ``min_length``, the result may be inexact but is also below it.
    """
    position_masks: dict[int, int] = {}
    for position, word in enumerate(item):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    masks = [position_masks.get(word, 0) for word in words]
    full_mask = (1 << len(item)) - 1

    # Bit-parallel LCS: a row of the dynamic programming table uses one bit per item word.
    def lcs_length(window_masks: list[int]) -> int:
        row = full_mask
        for mask in filter(None, window_masks):
            matched = row & mask
            row = (row + matched | row - matched) & full_mask
        return len(item) - row.bit_count()

    upper_bound, best = lcs_length(masks), 0
    if upper_bound < min_length:
        return upper_bound
    for start, mask in enumerate(masks):
        if mask and best < upper_bound:
            best = max(best, lcs_length(masks[start : start + window_size]))
    return best


@dataclass(frozen=True)
class ItemIndex:
    """Search index for a block of items, split into parts and projected into a latent space."""

    item_ids: list[int | None]
    item_of: list[int]
    parts: Words
    answers: Words
    weights: TermWeights
    basis: np.ndarray
    directions: np.ndarray
    copy_products: np.ndarray
    rules: MatchRules

    def candidates(self, words: Words) -> Iterator[tuple[int, int, float, list[int]]]:
        """Return (text index, part index, cosine, context words) for each candidate match."""
        passages = words.passages(STRIDE)
        rows, norms = self.weights.unit_rows(words, passages)
        cosines = rows.times(self.basis) @ self.directions.T
        thresholds = self.rules.candidate_share * self.copy_products / norms[:, None]
        passage_idx, part_idx = np.divmod(
            np.flatnonzero(cosines >= thresholds), len(self.item_of)
        )

        text_idx = segment_ids(passages.offsets)[passage_idx]
        margin = (self.rules.spread * np.diff(self.parts.offsets)).astype(np.int64)[
            part_idx
        ]
        starts = np.maximum(
            passages.starts[passage_idx] - margin, words.offsets[text_idx]
        )
        ends = np.minimum(
            passages.ends[passage_idx] + margin, words.offsets[text_idx + 1]
        )
        contexts = (
            words.hashes[start:end].tolist() for start, end in zip(starts, ends)
        )
        return zip(
            text_idx.tolist(),
            part_idx.tolist(),
            cosines[passage_idx, part_idx].tolist(),
            contexts,
        )

    def confirmed(self, part_idx: int, context: list[int]) -> tuple[float, bool] | None:
        """Verify a candidate and return (overlap, answer found), or None if it is rejected."""
        rules, query = self.rules, self.parts[part_idx]
        threshold = min(rules.min_overlap, rules.min_overlap_with_answer)
        window_size = int(rules.spread * len(query))
        overlap = windowed_lcs_length(
            query, context, window_size, threshold * len(query)
        ) / len(query)
        if overlap < threshold:
            return None
        answer = self.answers[self.item_of[part_idx]] or query[-rules.answer_words :]
        answer_found = any(
            context[i : i + len(answer)] == answer for i in range(len(context))
        )
        return (
            (overlap, answer_found)
            if answer_found or overlap >= rules.min_overlap
            else None
        )


def _matches_column(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules, items_per_block: int
) -> Column:
    spark = documents.sparkSession
    texts = documents.select(sanitized_text())
    idf = inverse_document_frequencies(texts)
    blocks = _iter_item_blocks(benchmark, rules, items_per_block)
    indexes = [
        spark.sparkContext.broadcast(_build_index(texts, idf, items, rules))
        for items in blocks
    ]
    search = partial(_search, indexes=indexes)
    return apply_text_udf(spark, search, from_arrow_type(MATCH_LIST).simpleString())


def _iter_item_blocks(
    benchmark: DataFrame, rules: MatchRules, items_per_block: int
) -> Iterator[pa.Table]:
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    answer = make_valid_utf8(answer.cast("string")).alias("answer")
    items = benchmark.select("item_id", sanitized_text(), answer).distinct()
    n_items, n_bytes = items.agg(
        count("*"), zeroifnull(F.sum(octet_length("text")))
    ).first()
    n_blocks = max(-(-n_items // items_per_block), -(-n_bytes // BYTES_PER_BLOCK))
    for block_idx in range(n_blocks):
        block = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_idx
        )
        block = block.toArrow().sort_by([(name, "ascending") for name in items.columns])
        word_counts = np.diff(Words.of(block["text"]).offsets)
        if np.any(is_searchable := word_counts >= max(rules.min_words, 1)):
            yield block.filter(is_searchable)


def _build_index(
    texts: DataFrame, idf: np.ndarray, block: pa.Table, rules: MatchRules
) -> ItemIndex:
    items = Words.of(block["text"])
    n_parts = -(-np.diff(items.offsets) // MAX_PART_WORDS)
    item_idx = segment_ids(lengths_to_offsets(n_parts))
    part_starts = (
        concat_ranges(0 * n_parts, n_parts)
        * np.diff(items.offsets)[item_idx]
        // n_parts[item_idx]
    )
    parts = Words(
        items.hashes,
        np.append(items.offsets[item_idx] + part_starts, len(items.hashes)),
    )

    weights = TermWeights.for_queries(idf, parts)
    rows, norms = weights.unit_rows(parts, parts.whole_texts())
    basis = fit_latent_basis(texts, weights, rows, rules.rank)
    embeddings = rows.times(basis)
    embedding_norms = np.maximum(np.linalg.norm(embeddings, axis=1), 1e-9)

    # Regardless of alignment, at least one passage covers this fraction of a part.
    lengths = np.diff(parts.offsets)
    min_coverage = np.minimum(
        np.minimum((lengths + STRIDE) / 2, PASSAGE_WORDS) / lengths, 1
    )
    return ItemIndex(
        item_ids=block["item_id"].to_pylist(),
        item_of=item_idx.tolist(),
        parts=parts,
        answers=Words.of(block["answer"]),
        weights=weights,
        basis=basis,
        directions=embeddings / embedding_norms[:, None],
        copy_products=(min_coverage * norms * embedding_norms).astype(np.float32),
        rules=rules,
    )


def _search(column: pa.Array, indexes: list) -> pa.Array:
    words = Words.of(column)
    matches = [[] for _ in range(len(column))]
    for index in (broadcast.value for broadcast in indexes):
        best_matches = {}
        for text_idx, part_idx, cosine, context in index.candidates(words):
            if verified := index.confirmed(part_idx, context):
                key = text_idx, index.item_of[part_idx]
                best_matches[key] = max(
                    best_matches.get(key, ()), (*verified, round(cosine, 4))
                )
        for (text_idx, item_idx), match in best_matches.items():
            matches[text_idx].append((*match, index.item_ids[item_idx]))
    return pa.array(matches, MATCH_LIST)
