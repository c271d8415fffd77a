"""Find duplicates and first occurrences among billions of text windows in a corpus.

One row per window would shuffle many times the corpus size. Instead, documents are partitioned into
*blocks* of a few megabytes. Each block pre-aggregates its windows by hash and sends one packed row
of requests to each *bucket* of the hash space. The bucket responds with one byte per request.

A hot key costs one request per block, and its bucket compacts those while streaming, so memory use
is independent of skew. Block assignment depends only on ``doc_id``, so a retried task produces the
same requests. All steps of an operator form one query plan and reuse one shuffle of the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from tripmart.llm.arrays import (
    binary_array,
    binary_values,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from tripmart.llm.tasks import Batches, select_id_and_text
from tripmart.llm.texts import Texts

BLOCK_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 16
AGGREGATION_BUFFER_BYTES = 8 << 20

REQUEST_SCHEMA = (
    "bucket long, block long, slot long, keys binary, counts binary, doc_ids binary"
)
RESPONSE_SCHEMA = "block long, slot long, verdicts binary"

# Bit flags in the ``verdicts`` column. A request with no response has no flags set.
FIRST, UNIQUE, RARE = 1, 2, 4
MAX_COUNT = np.iinfo(np.uint16).max

# Slot reserved for block metadata, which the bucket passes through unchanged.
METADATA_SLOT = -1


@dataclass(frozen=True)
class Block:
    """Block ``number`` of ``count``, with its documents (sorted by id and text) and responses."""

    number: int
    count: int
    doc_ids: np.ndarray
    texts: Texts
    replies: pa.Table | None

    def note(self) -> np.ndarray:
        """Return the metadata bytes sent with this block's last requests; empty if it made none."""
        return binary_values(
            self.replies.filter(pc.field("slot") == METADATA_SLOT)["verdicts"], np.uint8
        )[0]


class BlockedCorpus:
    """Documents hash-partitioned by id into blocks of about ``block_bytes``."""

    def __init__(self, documents: DataFrame, block_bytes: int = BLOCK_BYTES):
        self._texts = select_id_and_text(documents)
        total_bytes = (
            self._texts.agg(F.sum(octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0]
            or 0
        )
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        self.count = max(total_bytes // block_bytes + 1, parallelism)

    def block_of(self, id_column: str) -> Column:
        """Return an expression that maps a document id to its ``block``."""
        return pmod(xxhash64(id_column), lit(self.count)).alias("block")

    def apply(
        self,
        func: Callable[[Block], pa.Table],
        schema: str,
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block, cogrouped with any ``responses`` for that ``block``."""
        block_count = self.count

        def process_block(rows: pa.Table, block_responses: pa.Table | None) -> pa.Table:
            rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
            block_id = rows["home"][0].as_py()
            doc_ids = rows["doc_id"].to_numpy()
            return func(
                Block(
                    block_id,
                    block_count,
                    doc_ids,
                    Texts.of(rows["text"]),
                    block_responses,
                )
            )

        def process_without_responses(rows: pa.Table) -> pa.Table:
            return process_block(rows, None)

        blocks = self._texts.withColumn("home", self.block_of("doc_id")).groupBy("home")
        if responses is None:
            return blocks.applyInArrow(process_without_responses, schema)
        return blocks.cogroup(responses.groupBy("block")).applyInArrow(
            process_block, schema
        )


class WindowRequests:
    """A block's window hashes, given in text order, deduplicated into one request per hash.

    The step that reads the responses rebuilds the same requests.
    """

    def __init__(self, block: Block, hashes: np.ndarray):
        self._block = block
        self._order = np.argsort(hashes)
        self._runs = run_offsets(hashes[self._order])
        self._firsts = np.minimum.reduceat(self._order, self._runs[:-1])
        self._hashes = hashes[self._firsts]

    def to_count(self, metadata: np.ndarray | None = None) -> pa.Table:
        """Build rows for ``count_occurrences``. Collisions of the 32-bit keys can inflate counts."""
        return self._rows(self._hashes.astype(np.uint32), None, metadata)

    def to_rank(
        self, secondary_hashes: np.ndarray, doc_ids: np.ndarray, metadata: np.ndarray
    ) -> pa.Table:
        """Build rows for ``rank_occurrences`` from each window's secondary hash and document id.

        The primary hash selects the bucket and the secondary hash is the key within it. Buckets
        don't grow with the corpus, so the collision probability stays about 1 in 10 ** 13.
        """
        return self._rows(
            secondary_hashes[self._firsts], doc_ids[self._firsts], metadata
        )

    def verdicts(self) -> np.ndarray:
        """Return each window's flags. Among duplicates, only the earliest can have ``FIRST``."""
        responses = self._block.replies.filter(pc.field("slot") != METADATA_SLOT)
        response_flags, offsets = binary_values(responses["verdicts"], np.uint8)
        slot_flags = np.zeros(len(self._hashes), np.uint8)
        slot_flags[concat_ranges(responses["slot"].to_numpy(), np.diff(offsets))] = (
            response_flags
        )
        window_flags = np.empty(len(self._order), np.uint8)
        window_flags[self._order] = np.repeat(
            slot_flags & (UNIQUE | RARE), np.diff(self._runs)
        )
        window_flags[self._firsts] = slot_flags
        return window_flags

    def _rows(
        self, keys: np.ndarray, doc_ids: np.ndarray | None, metadata: np.ndarray | None
    ) -> pa.Table:
        block_id = self._block.number
        buckets = ((self._hashes >> 32) * self._block.count >> 32).astype(np.int64)
        offsets = run_offsets(buckets)
        slots = offsets[:-1]
        counts = np.minimum(np.diff(self._runs), MAX_COUNT).astype(np.uint16)
        null_doc_ids = pa.nulls(len(slots), pa.binary())
        rows = pa.table(
            {
                "bucket": buckets[slots],
                "block": np.full(len(slots), block_id),
                "slot": slots,
                "keys": binary_array(keys, offsets),
                "counts": binary_array(counts, offsets),
                "doc_ids": (
                    null_doc_ids if doc_ids is None else binary_array(doc_ids, offsets)
                ),
            }
        )
        if metadata is None or not len(slots):
            return rows
        metadata_row = {
            "bucket": block_id,
            "block": block_id,
            "slot": METADATA_SLOT,
            "keys": metadata.tobytes(),
        }
        return pa.concat_tables(
            [rows, pa.Table.from_pylist([metadata_row], rows.schema)]
        )


def count_occurrences(requests: DataFrame, rare_limit: int = 1) -> DataFrame:
    """Flag windows as ``UNIQUE`` if they occur once, and ``RARE`` up to ``rare_limit`` times."""
    if not 1 <= rare_limit < MAX_COUNT:
        raise ValueError(f"the limit must lie between 1 and {MAX_COUNT - 1}")
    return _resolve_requests(requests, rare_limit, ranked=False)


def rank_occurrences(requests: DataFrame) -> DataFrame:
    """For each distinct window, flag the request with the smallest ``doc_id`` as ``FIRST``."""
    return _resolve_requests(requests, 1, ranked=True)


def _resolve_requests(requests: DataFrame, rare_limit: int, ranked: bool) -> DataFrame:
    def aggregate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for rows in _coalesce_batches(batches):
            metadata_rows = rows.filter(pc.field("slot") == METADATA_SLOT).select(
                ["block", "slot", "keys"]
            )
            yield from metadata_rows.rename_columns({"keys": "verdicts"}).to_batches()
            entries = _unpack_requests(
                rows.filter(pc.field("slot") != METADATA_SLOT), ranked
            )
            if state is not None:
                entries = pa.concat_tables(
                    [_compact_frequent_keys(*state, rare_limit), entries]
                )
            state = entries, *_rank_and_count(entries, ranked)
        yield _pack_responses(*state, rare_limit)

    return requests.groupBy("bucket").applyInArrow(aggregate_bucket, RESPONSE_SCHEMA)


def _coalesce_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= AGGREGATION_BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _unpack_requests(rows: pa.Table, ranked: bool) -> pa.Table:
    """Explode packed rows into one entry per request."""
    keys, offsets = binary_values(rows["keys"], np.uint64 if ranked else np.uint32)
    entries = {
        "count": binary_values(rows["counts"], np.uint16)[0],
        "key": keys,
        "block": rows["block"].to_numpy()[segment_ids(offsets)],
        "slot": concat_ranges(rows["slot"].to_numpy(), np.diff(offsets)),
    }
    if ranked:
        entries["doc_id"] = binary_values(rows["doc_ids"], np.int64)[0]
    return pa.table(entries)


def _rank_and_count(entries: pa.Table, ranked: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each entry ranks first for its key, and that key's total count."""
    keys = entries["key"].to_numpy()
    order = (
        np.lexsort([entries["doc_id"].to_numpy(), keys]) if ranked else np.argsort(keys)
    )
    offsets = run_offsets(keys[order])
    key_counts = np.minimum(
        segment_sums(entries["count"].to_numpy()[order], offsets), MAX_COUNT
    )
    is_first = np.zeros(len(keys), bool)
    totals = np.empty(len(keys), np.uint16)
    is_first[order[offsets[:-1]]] = True
    totals[order] = np.repeat(key_counts, np.diff(offsets))
    return is_first, totals


def _compact_frequent_keys(
    entries: pa.Table, is_first: np.ndarray, totals: np.ndarray, rare_limit: int
) -> pa.Table:
    """Merge each frequent key's counts into its first entry; dropped entries get no response."""
    is_rare = totals <= rare_limit
    counts = np.where(is_rare, entries["count"].to_numpy(), totals)
    return entries.set_column(0, "count", pa.array(counts)).filter(is_first | is_rare)


def _pack_responses(
    entries: pa.Table, is_first: np.ndarray, totals: np.ndarray, rare_limit: int
) -> pa.RecordBatch:
    flags = is_first * FIRST + (totals == 1) * UNIQUE + (totals <= rare_limit) * RARE
    blocks = entries["block"].to_numpy()
    slots = entries["slot"].to_numpy()
    offsets = run_offsets(blocks, slots - np.arange(len(slots)))
    packed = binary_array(flags.astype(np.uint8), offsets)
    return pa.record_batch(
        {"block": blocks[offsets[:-1]], "slot": slots[offsets[:-1]], "verdicts": packed}
    )
