"""Pack documents into fixed-length training sequences with few splits and little padding."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
)

from tripmart.llm.arrays import (
    binary_array,
    binary_values,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from tripmart.llm.encoding import Encoder
from tripmart.llm.packing_plan import PackingPlan, plan_packing
from tripmart.llm.tasks import Batches, select_id_and_text, ship_package
from tripmart.operators.running import with_running_totals
from tripmart.storage.scratch import materialize

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    documents: DataFrame, encoder: Encoder, window: int = 2048, min_fill: float = 0.98
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``window`` tokens.

    Each document is split into full-window chunks and a remainder. Only the histogram of chunk
    lengths is collected to the driver for ``plan_packing``; chunks then look up their position by
    rank. A chunk is split again only if a sequence's fill ratio would otherwise be below
    ``min_fill``. Set it to 0 to disable these extra splits.

    Returns one row per chunk with ``doc_id``, its ``start`` in the document, ``length``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence (both contiguous from 0), and its
    token ``ids`` as bytes of ``encoder.id_type``.

    A null or empty text produces only the end-of-document id, long texts are never truncated, and
    empty input yields no rows. Rows with a null id are dropped and other columns are ignored. Rows
    with duplicate ids are packed as separate documents. Chunks of equal length are assigned in
    ``doc_id`` order.
    """
    if window < 1:
        raise ValueError("sequences need at least one token")
    split_documents = partial(_split_into_windows, encoder=encoder, window=window)
    chunks = select_id_and_text(documents).mapInArrow(split_documents, PIECE_SCHEMA)
    chunks = materialize(
        chunks.withColumn("piece", monotonically_increasing_id()), "zstd"
    )

    histogram = np.zeros(window + 1, np.int64)
    for length, count in chunks.groupBy("length").count().collect():
        histogram[length] = count
    assignments = _assign_to_sequences(
        chunks.drop("ids"), plan_packing(histogram, min_fill), window
    )

    bytes_per_id = np.dtype(encoder.id_type).itemsize
    first_byte = col("skipped") * bytes_per_id + 1
    n_bytes = col("length") * bytes_per_id
    return assignments.join(chunks.drop("length"), "piece").select(
        "doc_id",
        (col("start") + col("skipped")).alias("start"),
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        substring("ids", first_byte.cast("int"), n_bytes.cast("int")).alias("ids"),
    )


def assemble_sequences(
    chunks: DataFrame, encoder: Encoder, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate chunks into one row per ``sequence_id``, with ``input_ids`` padded to ``window``.

    ``doc_ids`` and ``lengths`` describe the chunks in order, so a trainer can build an attention
    mask that prevents attention across chunks.
    """

    def pad_sequences(column: pa.Array) -> pa.Array:
        ids, offsets = binary_values(column, encoder.id_type)
        rows = np.full((len(column), window), pad_id, np.int32)
        rows[np.arange(window) < np.diff(offsets)[:, None]] = ids
        return pa.FixedSizeListArray.from_arrays(rows.ravel(), window).cast(
            pa.list_(pa.int32())
        )

    ship_package(chunks.sparkSession)
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            arrow_udf(pad_sequences, "array<int>")(concatenated_ids).alias("input_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _split_into_windows(batches: Batches, encoder: Encoder, window: int) -> Batches:
    for doc_ids, ids, offsets in encoder.encode_batches(batches):
        doc_tokens = np.diff(offsets)
        n_chunks = -(-doc_tokens // window)
        doc_idx = segment_ids(lengths_to_offsets(n_chunks))
        starts = concat_ranges(0 * n_chunks, n_chunks) * window
        chunk_offsets = np.append(offsets[doc_idx] + starts, len(ids))
        yield pa.record_batch(
            {
                "doc_id": doc_ids[doc_idx],
                "start": starts,
                "length": np.diff(chunk_offsets),
                "doc_tokens": doc_tokens[doc_idx],
                "ids": binary_array(ids, chunk_offsets),
            }
        )


def _assign_to_sequences(
    chunks: DataFrame, plan: PackingPlan, window: int
) -> DataFrame:
    """Assign each chunk a sequence and offset, splitting it if it crosses a sequence boundary."""

    def lookup_positions(ranks: pa.Array) -> pa.Array:
        return pa.array(plan.positions(ranks.to_numpy()))

    order_cols = ["length", "doc_id", "start", "piece"]
    ranked = with_running_totals(
        chunks.select(*order_cols, lit(1).alias("rank")), [], order_cols, ["rank"]
    )
    position = arrow_udf(lookup_positions, "long")(col("running_rank") - 1)
    positioned = ranked.select(
        "piece", "length", "running_rank", position.alias("position")
    )

    length = col("length")
    head_length = least(length, window - col("position") % window)
    splits = array(
        struct(lit(0).cast("long").alias("skipped"), head_length.alias("length")),
        struct(head_length.alias("skipped"), (length - head_length).alias("length")),
    )
    parts = positioned.select(
        "piece", "running_rank", "position", inline(splits)
    ).filter("length > 0")
    parts = parts.withColumn("sequence_id", expr(f"(position + skipped) div {window}"))
    window_spec = Window.partitionBy("sequence_id").orderBy(
        "position", desc("running_rank")
    )
    offset = F.sum("length").over(window_spec) - length
    return parts.select(
        "piece", "skipped", "length", "sequence_id", offset.alias("offset")
    )
