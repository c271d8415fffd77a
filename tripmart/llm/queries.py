"""Queries that run each corpus operator with production settings on a folder of tables.

Results contain digests instead of texts and token ids, so two runs can be compared row by row.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tripmart.llm.arrays import binary_values
from tripmart.llm.decontamination import find_benchmark_items
from tripmart.llm.packing import pack_documents
from tripmart.llm.pii import BASE_KINDS, find_pii
from tripmart.llm.quality import score_quality, train_quality_model
from tripmart.llm.sharding import link_exact_duplicates, shard_documents
from tripmart.llm.simhash import near_duplicate_groups
from tripmart.llm.substring_dedup import remove_repeated_passages
from tripmart.llm.suffix_dedup import remove_repeated_bytes
from tripmart.llm.tables import byte_encoder, read_corpus_table, word_encoder
from tripmart.llm.token_files import read_token_documents, write_token_files
from tripmart.storage.scratch import scratch_folder

SHARDS = 24


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first, and return per-document removal stats."""
    deduplicated = remove_repeated_bytes(
        read_corpus_table(spark, folder, "documents"), 100
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality model on the labels, then score each document with the rules and model."""
    documents = read_corpus_table(spark, folder, "documents")
    model = train_quality_model(documents, read_corpus_table(spark, folder, "labels"))
    return score_quality(documents, model)


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group (Hamming distance <= 2)."""
    groups = near_duplicate_groups(read_corpus_table(spark, folder, "documents"), 3, 2)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files, then read back each document's start, token count and checksum."""

    def summarize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids = batch["ids"].values.to_numpy()
        offsets = batch["ids"].offsets.to_numpy()
        with_counts = batch.drop_columns("ids").append_column(
            "n_tokens", np.diff(offsets).astype(int)
        )
        return with_counts.append_column("ids_crc32", _id_checksums(token_ids, offsets))

    output_dir = str(scratch_folder(spark, "tokens"))
    write_token_files(
        read_corpus_table(spark, folder, "documents"), output_dir, word_encoder()
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return read_token_documents(spark, output_dir, summarize_batch, schema)


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of 2,048 tokens."""
    return packed_pieces(read_corpus_table(spark, folder, "documents")).drop("ids")


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return chunks with token ids and checksums."""
    encoder = byte_encoder()
    id_type = encoder.id_type

    def compute_checksums(token_ids: pa.Array) -> pa.Array:
        return _id_checksums(*binary_values(token_ids, id_type))

    ids_crc32 = arrow_udf(compute_checksums, "long")("ids").alias("ids_crc32")
    return pack_documents(documents, encoder, 2048).select(
        "doc_id",
        "start",
        "length",
        ids_crc32,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report metrics for the best match."""
    documents = read_corpus_table(spark, folder, "documents")
    doc_matches = find_benchmark_items(
        documents, read_corpus_table(spark, folder, "benchmark")
    )
    best_match = get("matches", 0)
    return doc_matches.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        *[
            best_match[name].alias(name)
            for name in ("item_id", "overlap", "cosine", "answer_found")
        ],
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_pii(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards of roughly equal byte size, co-locating exact duplicates."""
    documents = read_corpus_table(spark, folder, "documents")
    return shard_documents(documents, link_exact_duplicates(documents), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first, and return per-document removal stats."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, folder, "documents"), 20
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _id_checksums(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute the CRC-32 of each segment of token ids, encoded as little-endian uint32."""
    segments = (
        token_ids[start:end].astype("<u4") for start, end in pairwise(offsets.tolist())
    )
    return pa.array(map(zlib.crc32, segments), pa.int64())
