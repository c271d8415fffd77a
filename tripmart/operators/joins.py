"""Skew-tolerant joins that handle hot keys by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import isqrt
from operator import eq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tripmart.functions.text import quoted
from tripmart.operators.frames import union_all

# Bounds on the fraction of rows at which a key counts as hot. The lower bound also caps the
# list of hot keys at 2,000 hashes.
MIN_HOT_KEY_FRACTION = 0.0005
MAX_HOT_KEY_FRACTION = 0.02

# A key that produces fewer joined rows than this isn't worth salting.
MIN_SPLIT_ROWS = 1000

FIELD_BYTES = 8


def can_broadcast(table: DataFrame) -> bool:
    """Return whether the table's in-memory size is within the session's broadcast threshold.

    Compressed file sizes greatly underestimate it, so a table with a small estimate is measured.
    """
    threshold = _get_broadcast_threshold(table)
    if _estimate_size_bytes(table) > threshold:
        return False
    row_size_sql = " + ".join([str(FIELD_BYTES), *map(_column_size_sql, table.schema)])
    [(size_bytes,)] = (
        table.coalesce(1).selectExpr(f"coalesce(sum({row_size_sql}), 0)").collect()
    )
    return size_bytes <= threshold


def _get_broadcast_threshold(table: DataFrame) -> int:
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_size_bytes(table: DataFrame) -> int:
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _column_size_sql(column: StructField) -> str:
    value_sql = quoted(column.name)
    if not isinstance(column.dataType, AtomicType):
        value_sql = f"CAST({value_sql} AS STRING)"
    elif not isinstance(column.dataType, StringType | BinaryType):
        return str(FIELD_BYTES)
    return f"{FIELD_BYTES} + coalesce(octet_length({value_sql}), 0L)"


def _get_parallelism_and_skew_threshold(df: DataFrame) -> tuple[int, float]:
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return n_partitions, min(
        max(1 / n_partitions, MIN_HOT_KEY_FRACTION), MAX_HOT_KEY_FRACTION
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
    keys_from: DataFrame | None = None,
    nulls_match: bool = False,
    hashed: bool = False,
) -> DataFrame:
    """Add a lookup table's non-key columns to a DataFrame whose join keys may be heavily skewed.

    ``table`` has one or a few rows per key, ``where`` is an extra join condition, and ``how`` is
    ``left`` or ``inner``. Null keys never match unless ``nulls_match`` is set.

    A table within the broadcast threshold is broadcast, so ``df`` is not shuffled. A larger one uses
    a shuffle join, after one scan of the key columns to find the hot keys (often including null).
    Their rows are salted across all partitions, and only their lookup rows are replicated.
    That scan reads ``keys_from`` if given: a DataFrame with the same keys that is cheaper to compute.

    A sort-merge join sorts all rows in each task. ``hashed`` streams them through a shuffled hash
    join instead. Its build side can't spill, so this suits a narrow table with unique keys.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    output_cols = df.columns + [name for name in table.columns if name not in join_keys]
    if can_broadcast(table):
        table = broadcast(table)
    else:
        df, table = _salt_hot_keys(
            df, table, join_keys, df if keys_from is None else keys_from
        )
        join_keys = [*join_keys, "_salt"]
        if hashed and _estimate_size_bytes(table) > _get_broadcast_threshold(table):
            table = table.hint("shuffle_hash")
    table = table.withColumnsRenamed({key: f"_table_{key}" for key in join_keys})
    equal = equal_null if nulls_match else eq
    conditions = [equal(col(key), col(f"_table_{key}")) for key in join_keys]
    if where is not None:
        conditions.append(where)
    return df.join(table, conditions, how).select(*output_cols)


def _salt_hot_keys(
    df: DataFrame, table: DataFrame, join_keys: list[str], keys_from: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to both sides that splits each hot key and is 0 for all other keys."""
    n_partitions, skew_threshold = _get_parallelism_and_skew_threshold(df)
    key_hash = xxhash64(
        *[col(key).cast(table.schema[key].dataType) for key in join_keys]
    )
    hashes = keys_from.select(key_hash.alias("key_hash"))
    is_hot = key_hash.isin(
        hashes.stat.freqItems(["key_hash"], skew_threshold).first()[0]
    )
    # Salt by input partition id: unlike a random number it is stable across task retries,
    # and unlike a row hash it also splits identical rows.
    row_salt = when(is_hot, spark_partition_id() % n_partitions).otherwise(0)
    table_salts = sequence(lit(0), when(is_hot, n_partitions - 1).otherwise(0))
    return df.withColumn("_salt", row_salt), table.withColumn(
        "_salt", explode(table_salts)
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    on: str,
    time_col: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the version of its key that was valid at the time in ``time_col``.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, open-ended if
    null). A key's versions must not overlap, so every input row appears exactly once.
    """
    event_time = col(time_col)
    valid_to = col("valid_to")
    is_valid = (col("valid_from") <= event_time) & (
        valid_to.isNull() | (event_time < valid_to)
    )
    return lookup_join(df, versions, on, where=is_valid, keys_from=keys_from)


def inner_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Inner join two DataFrames on shared columns, using null-safe equality.

    Join keys appear once, and other overlapping columns get their side's suffix. A key that is hot on
    both sides produces far more rows than adaptive query execution (AQE) can tell from input sizes.
    Hot keys are therefore salted on both sides, and each pair of salt buckets is joined separately.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    overlapping_cols = set(left.columns) & set(right.columns) - set(join_keys)
    left = left.withColumnsRenamed(
        {name: name + suffixes[0] for name in overlapping_cols}
    )
    right = right.withColumnsRenamed(
        {name: name + suffixes[1] for name in overlapping_cols}
    )
    output_cols = left.columns + [
        name for name in right.columns if name not in join_keys
    ]

    if min(map(_estimate_size_bytes, (left, right))) > _get_broadcast_threshold(left):
        key_schema = (
            left.select(*map(quoted, join_keys))
            .union(right.select(*map(quoted, join_keys)))
            .schema
        )
        key = struct(
            *[col(quoted(field.name)).cast(field.dataType) for field in key_schema]
        )
        if salt_factors := _compute_salt_factors(left, right, xxhash64(key)):
            left, right = _salt_and_replicate(
                left, key, salt_factors, side=0
            ), _salt_and_replicate(right, key, salt_factors, side=1)
            return left.join(right.drop(*join_keys), "_cell").select(
                *map(quoted, output_cols)
            )

    right_keys = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        equal_null(quoted(key), quoted(right_key))
        for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions).select(
        *map(quoted, output_cols)
    )


def _compute_salt_factors(
    left: DataFrame, right: DataFrame, key_hash: Column
) -> dict[int, list[int]]:
    """Map each hot key's hash to its number of salt buckets on the left and right sides."""
    n_partitions, skew_threshold = _get_parallelism_and_skew_threshold(left)
    hashes = union_all(
        [left.select(key_hash.alias("left")), right.select(key_hash.alias("right"))]
    )
    frequent_hashes = hashes.stat.freqItems(["left", "right"], skew_threshold).first()
    hash_col = coalesce("left", "right")
    candidates = hashes.filter(
        hash_col.isin(list({*frequent_hashes[0], *frequent_hashes[1]} - {None}))
    )
    counts = candidates.groupBy(hash_col).agg(count("left"), count("right"))

    salt_factors = {}
    max_bucket_pairs = 4 * n_partitions
    for hot_hash, left_count, right_count in counts.collect():
        if left_count * right_count >= MIN_SPLIT_ROWS:
            left_buckets = max(
                min(
                    isqrt(max_bucket_pairs * left_count // right_count),
                    left_count,
                    max_bucket_pairs,
                ),
                1,
            )
            salt_factors[hot_hash] = [
                left_buckets,
                min(max_bucket_pairs // left_buckets, right_count),
            ]
    return salt_factors


def _salt_and_replicate(
    df: DataFrame, key: Column, salt_factors: Mapping[int, list[int]], side: int
) -> DataFrame:
    """Assign each row a salt bucket on its own side and replicate it for every bucket on the other.

    ``_cell`` is the salted join key: the original key plus both salts. The partition count is
    explicit, because AQE would otherwise coalesce the partitions again.
    """

    def get_bucket_count(join_side: int) -> Column:
        counts = lit([factors[join_side] for factors in salt_factors.values()])
        counts_by_hash = map_from_arrays(
            lit(list(salt_factors)).cast("array<long>"), counts
        )
        return coalesce(try_element_at(counts_by_hash, xxhash64(key)), lit(1))

    hashable_cols = [
        quoted(name) for name, data_type in df.dtypes if "map<" not in data_type
    ]
    row_salt = pmod(
        F.hash(spark_partition_id(), *hashable_cols), get_bucket_count(side)
    )
    other_side_salts = explode(sequence(lit(0), get_bucket_count(1 - side) - 1))
    df = df.withColumn(f"_slice_{side}", row_salt).withColumn(
        f"_slice_{1 - side}", other_side_salts
    )
    # If the two sides' key types differed even in nullability, the join would cast and reshuffle them.
    salted_key = struct(key, "_slice_0", "_slice_1")
    salted_key = salted_key.cast(df.select(salted_key).schema.toNullable()[0].dataType)
    return df.withColumn("_cell", salted_key).repartition(
        _get_parallelism_and_skew_threshold(df)[0], "_cell"
    )
