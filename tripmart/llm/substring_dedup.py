"""Deduplicate repeated passages using word windows that double in length at each level.

A window can repeat only if both of its halves do. The first level counts all short windows, and
each later level counts a window of twice the length only where two repeated windows are adjacent,
until no candidates remain. This measures the longest repeats. Removing repeats of a given minimum
length can skip the higher levels, since every longer repeat consists of windows of that length.
"""

from __future__ import annotations

from functools import partial
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripmart.llm.arrays import (
    window_coverage_mask,
    doubling_steps,
    segment_ids,
    concat_ranges,
    segment_sums,
    valid_window_mask,
)
from tripmart.llm.census import (
    BLOCK_BYTES,
    REQUEST_SCHEMA,
    FIRST,
    UNIQUE,
    Block,
    BlockedCorpus,
    WindowRequests,
    count_occurrences,
    rank_occurrences,
)
from tripmart.llm.hashing import combine, window_hashes
from tripmart.llm.texts import Spans, Texts
from tripmart.operators.frames import union_all
from tripmart.storage.scratch import materialize, materialize_with_count

RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 20,
    first_level: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position within the document. Words are split on
    ASCII whitespace and compared exactly. ``first_level`` is the window length at which doubling
    starts; like ``block_bytes``, it only affects performance.

    Returns one row per document with ``doc_id``, the remaining ``text`` with its original
    whitespace, ``n_words``, ``n_removed`` and the ``removed`` spans as half-open word index ranges.

    Null text is treated as empty, texts are never truncated, and empty input yields empty output.
    Rows with a null id are dropped and other columns are ignored. Rows with the same id are
    separate documents ordered by text, so a duplicate row counts as a later occurrence.
    """
    if min(window, first_level) < 1:
        raise ValueError("windows need at least one word")
    corpus = BlockedCorpus(documents, block_bytes)
    initial_length = min(first_level, window)
    replies, prev_length = None, None
    for length in accumulate(
        doubling_steps(window, initial_length), initial=initial_length
    ):
        is_last_level = length == window
        build_requests = partial(
            _build_window_requests,
            shorter=prev_length,
            length=length,
            ranked=is_last_level,
        )
        requests = corpus.apply(build_requests, REQUEST_SCHEMA, replies)
        replies = (
            rank_occurrences(requests) if is_last_level else count_occurrences(requests)
        )
        prev_length = length
    return corpus.apply(
        partial(_remove_later_windows, window=window), RESULT_SCHEMA, replies
    )


def longest_repeats(documents: DataFrame, first_level: int = 5) -> DataFrame:
    """Return, per ``doc_id``, the window length of the last level with a repeat as ``repeat_words``.

    The document's longest passage that occurs more than once in the corpus has at least that many
    words and fewer than twice as many, which helps when choosing ``window``. The value is 0 if no
    level has a repeat. Edge cases are handled as in ``remove_repeated_passages``, except that rows
    with the same id are aggregated into one result.
    """
    if first_level < 1:
        raise ValueError("windows need at least one word")
    corpus = BlockedCorpus(documents)
    replies, prev_length, level_dfs = None, None, []
    for length in (first_level << level for level in count()):
        build_requests = partial(
            _build_window_requests, shorter=prev_length, length=length, ranked=True
        )
        replies = materialize(
            rank_occurrences(corpus.apply(build_requests, REQUEST_SCHEMA, replies))
        )
        prev_length = length
        level_df = corpus.apply(
            partial(_repeat_lengths, length=length), "doc_id long, words long", replies
        )
        level_df, n_docs_with_repeats = materialize_with_count(
            level_df, col("words") > 0
        )
        level_dfs.append(level_df)
        if not n_docs_with_repeats:
            return (
                union_all(level_dfs)
                .groupBy("doc_id")
                .agg(F.max("words").alias("repeat_words"))
            )


def _build_window_requests(
    block: Block, shorter: int | None, length: int, ranked: bool
) -> pa.Table:
    """Build requests for windows of ``length`` that start and end with a repeated ``shorter`` one."""
    words = block.texts.words()
    word_hashes = block.texts.hashes(words)
    candidates = valid_window_mask(words.offsets, length)
    if shorter is not None:
        is_repeated = _candidates_without_status(
            UNIQUE, block, window_hashes(word_hashes, shorter)
        )
        candidates &= is_repeated & np.roll(is_repeated, shorter - length)
    requests = WindowRequests(block, window_hashes(word_hashes, length)[candidates])
    if not ranked:
        return requests.to_count(np.packbits(candidates))
    check_hashes = window_hashes(combine(word_hashes, 1), length)[candidates]
    doc_ids = np.repeat(block.doc_ids, words.counts)[candidates]
    return requests.to_rank(check_hashes, doc_ids, np.packbits(candidates))


def _candidates_without_status(
    status: int, block: Block, hashes: np.ndarray
) -> np.ndarray:
    """Return a mask of the previous level's candidate windows that lack the ``status`` flag."""
    mask = np.zeros(len(hashes), bool)
    candidates = np.flatnonzero(np.unpackbits(block.note()))
    mask[candidates] = (
        WindowRequests(block, hashes[candidates]).verdicts() & status == 0
    )
    return mask


def _repeat_lengths(block: Block, length: int) -> pa.Table:
    words = block.texts.words()
    is_repeated = _candidates_without_status(
        UNIQUE, block, window_hashes(block.texts.hashes(words), length)
    )
    has_repeat = segment_sums(is_repeated, words.offsets) > 0
    return pa.table({"doc_id": block.doc_ids, "words": has_repeat * length})


def _remove_later_windows(block: Block, window: int) -> pa.Table:
    words = block.texts.words()
    is_duplicate = _candidates_without_status(
        FIRST, block, window_hashes(block.texts.hashes(words), window)
    )
    is_removed = window_coverage_mask(is_duplicate, window)
    runs = Spans.of_runs(is_removed, words.offsets)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "text": _remove_word_runs(block.texts, words, runs)
            .to_arrow()
            .view(pa.string()),
            "n_words": words.counts,
            "n_removed": segment_sums(is_removed, words.offsets),
            "removed": runs.to_arrow(words.offsets),
        }
    )


def _remove_word_runs(texts: Texts, words: Spans, runs: Spans) -> Texts:
    """Remove runs of words along with their trailing whitespace."""
    starts = words.starts[runs.starts]
    next_word_starts = np.append(words.starts, len(texts.data))[runs.ends]
    ends = np.minimum(next_word_starts, texts.offsets[1:][segment_ids(runs.offsets)])
    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    return texts.keeping(keep_mask)
