"""Deduplicate byte substrings using suffix arrays over a prefix-free parse.

A rolling hash marks some windows of the text as *triggers*, and a *phrase* runs from just after
the start of one trigger to the end of the next. No suffix of a phrase is then a prefix of another,
so the corpus's suffix order can be derived from two much smaller suffix arrays: one over the
*dictionary* of distinct phrases and, to break ties, one over the *parse*, the phrases that follow
(Boucher et al., "Prefix-free parsing for building big BWTs", 2019).

Triggers are chosen so that every substring of the minimum length contains one. Suffixes with a
common prefix of that length therefore end their phrase in the same trigger, so sorting is sharded
by trigger, limited to that prefix length and skipped where there is nothing to compare:

1. Count the triggers. A phrase with a unique trigger cannot start a repeat.
2. Reduce the other phrases to distinct *contexts*: a phrase plus as much of the following parse as
   its substrings span. Every occurrence of a context after the first is a full duplicate.
3. In each shard, sort the suffixes of the contexts and find adjacent suffixes with a long enough
   common prefix.

To handle skew, a trigger too frequent for one task is split into one context per suffix, which
step 2 fully deduplicates.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tripmart.llm.arrays import (
    binary_array,
    window_coverage_mask,
    doubling_steps,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from tripmart.llm.census import (
    BLOCK_BYTES,
    REQUEST_SCHEMA,
    FIRST,
    RARE,
    UNIQUE,
    Block,
    BlockedCorpus,
    WindowRequests,
    count_occurrences,
    rank_occurrences,
)
from tripmart.llm.hashing import GOLDEN_GAMMA, LANE_BYTES, combine, read_lanes, xxh64
from tripmart.llm.texts import Spans, Texts
from tripmart.operators.frames import union_all

SHARDS_PER_BLOCK = 4

# Phrase categories: ALONE starts no repeat, WHOLE is a single context, SPLIT becomes one context
# per suffix, and COPY would be split but duplicates an earlier phrase in its block.
ALONE, WHOLE, SPLIT, COPY = range(4)

CONTEXT_SCHEMA = "shard long, context binary, lead long, doc_id long, place long"
REPEAT_SCHEMA = "doc_id long, place long, n_starts long"
RESULT_SCHEMA = "doc_id long, kept binary, n_bytes long, removed array<struct<start: long, end: long>>"


def remove_repeated_bytes(
    documents: DataFrame,
    min_length: int = 100,
    max_trigger_count: int = 4096,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position within the document, and may overlap.
    Triggers that occur more than ``max_trigger_count`` times are split; like ``block_bytes``, this
    only affects performance.

    Returns one row per document with ``doc_id``, the ``kept`` bytes, the original ``n_bytes`` and
    the ``removed`` spans as half-open ranges. A span may start or end inside a multibyte character.

    Null text is treated as empty, texts are never truncated, and empty input yields empty output.
    Rows with a null id are dropped and other columns are ignored. Rows with the same id are
    separate documents ordered by text, so a duplicate row counts as a later occurrence.
    """
    if min_length <= LANE_BYTES:
        raise ValueError(f"repeats must be longer than {LANE_BYTES} bytes")
    corpus = BlockedCorpus(documents, block_bytes)

    def map_blocks(func, schema: str, replies: DataFrame | None = None) -> DataFrame:
        return corpus.apply(partial(func, length=min_length), schema, replies)

    def process_shard(contexts: pa.Table) -> pa.Table:
        return _find_repeats_in_shard(contexts, min_length)

    trigger_counts = count_occurrences(
        map_blocks(_build_trigger_requests, REQUEST_SCHEMA), max_trigger_count
    )
    context_ranks = rank_occurrences(
        map_blocks(_build_context_requests, REQUEST_SCHEMA, trigger_counts)
    )
    shards = map_blocks(_distinct_contexts, CONTEXT_SCHEMA, context_ranks).groupBy(
        "shard"
    )
    repeats = shards.applyInArrow(process_shard, REPEAT_SCHEMA)
    repeats = repeats.select(corpus.block_of("doc_id"), "place", "n_starts")
    return map_blocks(
        _remove_repeats, RESULT_SCHEMA, union_all([context_ranks, repeats])
    )


@dataclass(frozen=True)
class Phrases:
    """Each phrase covers ``n_starts`` full-length substring starts, from ``place`` to its trigger."""

    place: np.ndarray
    n_starts: np.ndarray
    trigger: np.ndarray

    def __getitem__(self, index: np.ndarray) -> Phrases:
        return Phrases(self.place[index], self.n_starts[index], self.trigger[index])

    def context_ends(self, length: int) -> np.ndarray:
        """Return the end offset of each phrase's last substring."""
        return self.place + self.n_starts - 1 + length


def trigger_shape(length: int) -> tuple[int, int]:
    """Return the maximum gap and the width of triggers so that any ``length`` bytes contain one."""
    gap = (length - LANE_BYTES + 1) // 2
    return gap, length - gap + 1


def parse_phrases(texts: Texts, length: int) -> Phrases:
    """Partition the start offsets of all substrings of ``length`` bytes into phrases.

    A window is a trigger if the minimum of its first ``gap + 1`` rolling hashes is the first or the
    last of them. Unlike testing a single hash against a modulus, this guarantees that triggers are
    at most ``gap`` apart in any text.
    """
    gap, _ = trigger_shape(length)
    hashes = (read_lanes(texts.data)[: len(texts.data)] * GOLDEN_GAMMA >> 32).astype(
        np.uint32
    )
    window_min = hashes
    for step in doubling_steps(gap + 1):
        window_min = np.minimum(window_min[:-step], window_min[step:])
    triggers = np.flatnonzero(
        (window_min == hashes[:-gap]) | (window_min == hashes[gap:])
    )
    text_ids = segment_ids(np.searchsorted(triggers, texts.offsets))
    first_start = np.maximum(np.append(0, triggers + 1)[:-1], texts.offsets[text_ids])
    last_start = np.minimum(triggers, texts.offsets[text_ids + 1] - length)
    return Phrases(first_start, last_start - first_start + 1, triggers)[
        first_start <= last_start
    ]


def build_suffix_array(
    data: np.ndarray, phrases: Phrases, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the phrases' suffix array and the offsets of runs sharing a ``length``-byte prefix."""
    gap, width = trigger_shape(length)
    lead_lengths = phrases.trigger - phrases.place

    _, first_indices, phrase_ranks = _sort_distinct_strings(
        data, phrases.place, lead_lengths + width, length
    )
    sizes = lead_lengths[first_indices] + 1
    suffixes = concat_ranges(phrases.place[first_indices], sizes)
    ends = np.repeat(phrases.trigger[first_indices] + width, sizes)
    _, _, dictionary_ranks = _sort_distinct_strings(
        data, suffixes, ends - suffixes, length
    )

    parse_ranks, lcp = _rank_parse_suffixes(data, phrases, length)
    # A substring starting k bytes before its trigger needs only length - k more bytes to match.
    parse_runs = np.cumsum(lcp[:-1] < length - np.arange(gap)[:, None], axis=1)

    starts = concat_ranges(phrases.place, phrases.n_starts)
    dictionary_keys = dictionary_ranks[
        concat_ranges(lengths_to_offsets(sizes)[phrase_ranks], phrases.n_starts)
    ]
    parse_keys = np.repeat(parse_ranks, phrases.n_starts)
    run_ids = parse_runs[
        np.repeat(phrases.trigger, phrases.n_starts) - starts, parse_keys
    ]
    order = np.lexsort([parse_keys, dictionary_keys])
    return starts[order], run_offsets(dictionary_keys[order], run_ids[order])


def _rank_parse_suffixes(
    data: np.ndarray, phrases: Phrases, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rank of the parse after each phrase and the longest common prefix (LCP) array.

    The LCP array holds the number of bytes each rank shares with the previous one. Phrases are
    prefix-free, so phrase sequences sort in the same order as their underlying bytes.
    """
    sizes = phrases.context_ends(length) - phrases.trigger
    rows, _, ranks = _sort_distinct_strings(data, phrases.trigger, sizes, length)
    return ranks, np.concatenate([[0], np.argmax(rows[1:] != rows[:-1], axis=1), [0]])


def _sort_distinct_strings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted, zero-padded distinct strings, their first indices and each input's rank."""
    rows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    rows *= np.arange(width) < sizes[:, None]
    strings = rows.view(f"S{width}").ravel()
    _, first_indices, ranks = np.unique(strings, return_index=True, return_inverse=True)
    return rows[first_indices], first_indices, ranks


def _trigger_hashes(texts: Texts, phrases: Phrases, length: int) -> np.ndarray:
    lanes = read_lanes(texts.data)
    last_offset = trigger_shape(length)[1] - LANE_BYTES
    parts = (
        lanes[phrases.trigger + offset]
        for offset in [*range(0, last_offset, LANE_BYTES), last_offset]
    )
    return reduce(combine, parts, np.zeros(len(phrases.trigger), np.uint64))


def _build_trigger_requests(block: Block, length: int) -> pa.Table:
    phrases = parse_phrases(block.texts, length)
    return WindowRequests(
        block, _trigger_hashes(block.texts, phrases, length)
    ).to_count()


def _classify_phrases(block: Block, phrases: Phrases, length: int) -> np.ndarray:
    """Classify each phrase as ALONE, WHOLE, SPLIT or COPY based on the trigger counts."""
    statuses = WindowRequests(
        block, _trigger_hashes(block.texts, phrases, length)
    ).verdicts()
    categories = np.select(
        [statuses & UNIQUE > 0, statuses & RARE > 0], [ALONE, WHOLE], COPY
    )
    frequent = np.flatnonzero(categories == COPY)
    _, first_indices = np.unique(
        _context_hashes(block, phrases[frequent], length), return_index=True
    )
    categories[frequent[first_indices]] = SPLIT
    return categories.astype(np.uint8)


def _select_contexts(
    phrases: Phrases, categories: np.ndarray
) -> tuple[Phrases, np.ndarray]:
    """Return the contexts to rank and a mask of those split from a frequent trigger's phrase."""
    is_split = categories == SPLIT
    n_contexts = np.where(is_split, phrases.n_starts, categories == WHOLE)
    n_starts = np.repeat(np.where(is_split, 1, phrases.n_starts), n_contexts)
    contexts = Phrases(
        concat_ranges(phrases.place, n_contexts),
        n_starts,
        np.repeat(phrases.trigger, n_contexts),
    )
    return contexts, np.repeat(is_split, n_contexts)


def _context_hashes(
    block: Block, contexts: Phrases, length: int, seed: int = 0
) -> np.ndarray:
    return xxh64(block.texts.data, contexts.place, contexts.context_ends(length), seed)


def _doc_ids(block: Block, phrases: Phrases) -> np.ndarray:
    return block.doc_ids[
        segment_ids(np.searchsorted(phrases.place, block.texts.offsets))
    ]


def _build_context_requests(block: Block, length: int) -> pa.Table:
    phrases = parse_phrases(block.texts, length)
    categories = _classify_phrases(block, phrases, length)
    contexts, _ = _select_contexts(phrases, categories)
    hashes, check_hashes = (
        _context_hashes(block, contexts, length, seed) for seed in (0, 1)
    )
    return WindowRequests(block, hashes).to_rank(
        check_hashes, _doc_ids(block, contexts), categories
    )


def _split_contexts_by_rank(block: Block, length: int) -> tuple[Phrases, list[Phrases]]:
    """Return the contexts to send to the shards and those that fully duplicate an earlier one."""
    phrases = parse_phrases(block.texts, length)
    categories = block.note()
    if not len(categories):
        categories = np.full(len(phrases.place), ALONE)
    contexts, is_split = _select_contexts(phrases, categories)
    is_duplicate = (
        WindowRequests(block, _context_hashes(block, contexts, length)).verdicts()
        & FIRST
        == 0
    )
    return contexts[~is_duplicate & ~is_split], [
        contexts[is_duplicate],
        phrases[categories == COPY],
    ]


def _distinct_contexts(block: Block, length: int) -> pa.Table:
    contexts, _ = _split_contexts_by_rank(block, length)
    sizes = contexts.context_ends(length) - contexts.place
    content = block.texts.data[concat_ranges(contexts.place, sizes)]
    shards = _trigger_hashes(block.texts, contexts, length) % (
        block.count * SHARDS_PER_BLOCK
    )
    return pa.table(
        {
            "shard": shards.astype(np.int64),
            "context": binary_array(content, lengths_to_offsets(sizes)),
            "lead": contexts.trigger - contexts.place,
            "doc_id": _doc_ids(block, contexts),
            "place": contexts.place,
        }
    )


def _find_repeats_in_shard(shard: pa.Table, length: int) -> pa.Table:
    """Find runs of start offsets whose substring also starts in an earlier context of the shard."""
    shard = shard.sort_by([("doc_id", "ascending"), ("place", "ascending")])
    texts = Texts.of(shard["context"])
    context_starts = texts.offsets[:-1]
    n_starts = np.diff(texts.offsets) - length + 1
    contexts = Phrases(
        context_starts, n_starts, context_starts + shard["lead"].to_numpy()
    )

    ranks, lcp = _rank_parse_suffixes(texts.data, contexts, length)
    shares_trigger = np.maximum(lcp[ranks], lcp[ranks + 1]) >= trigger_shape(length)[1]
    shares_trigger |= np.bincount(ranks)[ranks] > 1
    starts, runs = build_suffix_array(texts.data, contexts[shares_trigger], length)
    earliest_starts = np.repeat(np.minimum.reduceat(starts, runs[:-1]), np.diff(runs))
    duplicate_starts = np.sort(starts[starts != earliest_starts])

    run_bounds = run_offsets(duplicate_starts - np.arange(len(duplicate_starts)))
    run_starts = duplicate_starts[run_bounds[:-1]]
    row_ids = np.searchsorted(context_starts, run_starts, "right") - 1
    return pa.table(
        {
            "doc_id": shard["doc_id"].to_numpy()[row_ids],
            "place": shard["place"].to_numpy()[row_ids]
            + run_starts
            - context_starts[row_ids],
            "n_starts": np.diff(run_bounds),
        }
    )


def _remove_repeats(block: Block, length: int) -> pa.Table:
    texts = block.texts
    _, duplicate_contexts = _split_contexts_by_rank(block, length)
    repeats = block.replies.select(["place", "n_starts"]).drop_null()
    start_mask = np.zeros(len(texts.data), bool)
    for contexts in duplicate_contexts:
        start_mask[concat_ranges(contexts.place, contexts.n_starts)] = True
    start_mask[
        concat_ranges(repeats["place"].to_numpy(), repeats["n_starts"].to_numpy())
    ] = True
    is_removed = window_coverage_mask(start_mask, length)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "kept": texts.keeping(~is_removed).to_arrow(),
            "n_bytes": np.diff(texts.offsets),
            "removed": Spans.of_runs(is_removed, texts.offsets).to_arrow(texts.offsets),
        }
    )
