"""Cluster near-duplicate documents using SimHash and covering locality-sensitive hashing (LSH).

Each hash table is keyed on the bits selected by one mask. For any set of up to ``radius`` differing
bits, at least one mask excludes all of them, so there are no false negatives (Pagh,
"Locality-sensitive hashing without false negatives", 2016).
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    struct,
    to_json,
    xxhash64,
)

from tripmart.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from tripmart.llm.hashing import xxh64
from tripmart.llm.tasks import (
    Batches,
    select_id_and_text,
    ship_package,
    apply_text_udf,
    sanitized_text,
)
from tripmart.llm.texts import WHITE_SPACE, Texts
from tripmart.operators.frames import literal_frame, union_all
from tripmart.operators.graph import connected_components
from tripmart.operators.joins import lookup_join
from tripmart.storage.scratch import materialize, materialize_with_count

FINGERPRINT_BITS = 64
SEED = 42
MAX_BUCKET_SIZE = 256

# A hash of the text distinguishes rows with the same id.
ROW_KEY = ["doc_id", "digest"]


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``radius`` are linked, and each connected component is
    identified by its smallest ``doc_id``. See ``fingerprints`` for how they are computed.

    Null texts and texts without words get fingerprint 0 and are linked like any other. Texts are
    never truncated, and empty input yields empty output. Rows with a null id are dropped and other
    columns are ignored. Rows with the same id are separate documents, each with its own output row.
    """
    fingerprints_df, groups = _fingerprint_and_group(
        documents, shingle_words, radius, max_bucket
    )
    groups = materialize(
        groups.select("fingerprint", col("keeper.doc_id").alias("component_id"))
    )
    return lookup_join(
        fingerprints_df.select("doc_id", "fingerprint"), groups, "fingerprint"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` from each ``near_duplicate_groups`` component.

    All columns are preserved, regardless of name. Exact duplicate rows are reduced to one, and rows
    with a null id are dropped. The lookup holds only the keys of rows to remove, so no text is
    shuffled as long as those keys fit within the broadcast limit.
    """
    fingerprints_df, groups = _fingerprint_and_group(
        documents, shingle_words, radius, max_bucket
    )
    canonical_keys = groups.filter("first = keeper").select(
        "keeper.*", lit(True).alias("stays")
    )
    statuses = union_all([fingerprints_df, canonical_keys]).groupBy(*ROW_KEY)
    statuses = statuses.agg(
        (count("stays") > 0).alias("stays"), count("fingerprint").alias("rows")
    )
    duplicate_keys = statuses.filter("NOT stays OR rows > 1").drop("rows")
    duplicate_keys, n_repeated_canonical = materialize_with_count(
        duplicate_keys, col("stays")
    )

    doc_id = col("doc_id").cast("long")
    digest = xxhash64(sanitized_text())
    keyed_df = documents.select(
        doc_id.alias("doc_id"), digest.alias("digest"), struct("*").alias("row")
    )
    keyed_df = lookup_join(
        keyed_df.dropna(subset="doc_id"),
        duplicate_keys,
        ROW_KEY,
        keys_from=fingerprints_df,
    )
    retained_df = keyed_df.filter("stays IS NULL").select("row")
    if n_repeated_canonical:
        tiebreaker = xxhash64(to_json("row"))
        row_number = F.row_number().over(
            Window.partitionBy(*ROW_KEY).orderBy(tiebreaker)
        )
        deduplicated_df = (
            keyed_df.filter("stays").withColumn("copy", row_number).filter("copy = 1")
        )
        retained_df = retained_df.union(deduplicated_df.select("row"))
    return retained_df.select("row.*")


def fingerprints(column: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the SimHash of each text as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words`` words
    (or all words, if there are fewer) is joined with spaces and hashed with XXH64. A fingerprint
    bit is set if it is set in more than half of the shingle hashes.
    """
    texts = Texts.of(pc.ascii_lower(column))
    is_word_byte = ~texts.among(WHITE_SPACE)
    normalized = Texts(np.where(is_word_byte, texts.data, ord(" ")), texts.offsets)
    texts = normalized.keeping(is_word_byte | np.roll(is_word_byte, 1))
    words = texts.words()

    width = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(width > 0, words.counts - width + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], n_shingles)
    last_words = first_words + np.repeat(width - 1, n_shingles)
    hashes = xxh64(
        texts.data, words.starts[first_words], words.ends[last_words], SEED
    ).view(np.int64)

    result = np.zeros(len(texts), np.int64)
    offsets = lengths_to_offsets(n_shingles)
    for bit in range(FINGERPRINT_BITS):
        result |= (2 * segment_sums(hashes >> bit & 1, offsets) > n_shingles).astype(
            np.int64
        ) << bit
    return pa.array(result)


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build masks extending ``base_mask`` so that any ``radius`` other bits are excluded by some mask.

    Each free bit is assigned a nonzero vector of ``radius + 1`` bits. A vector's mask selects the
    bits whose assigned vector has an odd dot product with it. Coverage holds because some nonzero
    vector is orthogonal to any ``radius`` assigned vectors.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not base_mask >> bit & 1]
    bit_vectors = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    bit_values = {
        bit: -(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit
        for bit in free_bits
    }
    return [
        base_mask
        + sum(
            bit_values[bit]
            for bit, v in bit_vectors.items()
            if (v & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def find_near_duplicate_links(
    distinct_df: DataFrame, radius: int, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (``src``, ``dst``) connecting distinct ``fingerprint`` values within ``radius``.

    Only buckets with at most ``max_bucket`` fingerprints are searched. Members of an oversized
    bucket differ only outside its mask, so it is recursively split with covering masks over the
    remaining bits until every sub-bucket is small enough.
    """
    if max_bucket < 1 << radius:
        raise ValueError("buckets must be able to hold 2 ** radius fingerprints")
    spark = distinct_df.sparkSession
    bucket_cols = ["mask", "key"]
    ship_package(spark)
    is_oversized = col("count") > max_bucket
    key = col("fingerprint").bitwiseAND(col("mask"))
    masks = explode(lit(covering_masks(radius)).cast("array<long>"))
    members = distinct_df.select(masks.alias("mask"), "fingerprint")
    bucket_dfs = []
    while True:
        members = members.withColumn("key", key)
        bucket_sizes = materialize(
            members.groupBy(*bucket_cols).count().filter("count > 1")
        )
        members = materialize(lookup_join(members, bucket_sizes, bucket_cols, "inner"))
        small_buckets = members.filter(~is_oversized).groupBy(*bucket_cols)
        bucket_dfs.append(
            small_buckets.agg(collect_list("fingerprint").alias("members"))
        )
        masks_to_refine = (
            bucket_sizes.filter(is_oversized).select("mask").distinct().collect()
        )
        if not masks_to_refine:
            break
        mask_lookup = [
            (mask, finer)
            for (mask,) in masks_to_refine
            for finer in covering_masks(radius, mask)
        ]
        mask_lookup = broadcast(
            literal_frame(spark, mask_lookup, "mask long, finer long")
        )
        members = members.filter(is_oversized).join(mask_lookup, "mask")
        members = members.select(col("finer").alias("mask"), "fingerprint").distinct()
    buckets = union_all(bucket_dfs).select("members")
    return buckets.mapInArrow(
        partial(_search_buckets, radius=radius), "src long, dst long"
    )


def _search_buckets(batches: Batches, radius: int) -> Batches:
    """Link each bucket's fingerprints within ``radius``, emitting one edge per node, not per pair."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        nodes, node_ids = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        left = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            left = left[left + offset < bucket_ends[left]]
            differing_bits = (members[left] ^ members[left + offset]).view(np.uint64)
            matches = left[np.bitwise_count(differing_bits) <= radius]
            roots = _union_roots(roots, node_ids[matches], node_ids[matches + offset])
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch(
            {"src": nodes[is_non_root], "dst": nodes[roots][is_non_root]}
        )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each (``left``, ``right``) pair with union-find and return every node's root."""
    while not np.array_equal(roots[left], roots[right]):
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _fingerprint_and_group(
    documents: DataFrame, shingle_words: int, radius: int, max_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-document fingerprints, and each distinct one's first and canonical row keys."""
    if shingle_words < 1 or radius < 0:
        raise ValueError("shingles need a word, and the radius can't be negative")
    simhash = partial(fingerprints, shingle_words=shingle_words)
    fingerprint = apply_text_udf(documents.sparkSession, simhash, "long").alias(
        "fingerprint"
    )
    digest = xxhash64("text").alias("digest")
    fingerprints_df = materialize(
        select_id_and_text(documents).select("doc_id", digest, fingerprint)
    )

    first_key = F.min(struct("doc_id", "digest")).alias("first")
    distinct_df = materialize(fingerprints_df.groupBy("fingerprint").agg(first_key))
    components = connected_components(
        find_near_duplicate_links(distinct_df, radius, max_bucket)
    )
    linked_df = materialize(
        distinct_df.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    canonical_keys = linked_df.groupBy("component").agg(F.min("first").alias("keeper"))
    linked_df = lookup_join(linked_df, canonical_keys, "component").select(
        "fingerprint", "keeper"
    )
    groups = distinct_df.join(linked_df, "fingerprint", "left")
    return fingerprints_df, groups.withColumn("keeper", coalesce("keeper", "first"))
