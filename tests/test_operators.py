"""Tests for the generic operators: correctness against brute force, and handling of data skew."""

import random
from collections import Counter
from itertools import combinations_with_replacement
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    count_if,
    expr,
    grouping_id,
    lag,
    spark_partition_id,
)

from tests.support import create_df, session_settings, to_sorted_tuples
from tripmart.operators.cooccurrence import cooccurrences
from tripmart.operators.distributions import exact_percentiles, histogram
from tripmart.operators.joins import can_broadcast, inner_join, lookup_join, as_of_join
from tripmart.operators.running import with_running_totals
from tripmart.operators.subtotals import compute_subtotals
from tripmart.storage.scratch import materialize

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_large_lookup_join_distributes_hot_key_across_partitions(
    spark, without_broadcasts, hot_key
):
    df = spark.range(30_000, numPartitions=32).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS name").distinct()
    with session_settings(
        spark, {**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": "32"}
    ):
        joined = lookup_join(df, lookup_df, "key")
        partition_stats = joined.groupBy(spark_partition_id()).agg(
            F.count("*").alias("rows"), F.max("name")
        )
        assert max(stats.rows for stats in partition_stats.collect()) < 30_000 / 10
        assert to_sorted_tuples(joined) == to_sorted_tuples(
            df.join(lookup_df, "key", "left")
        )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_join_is_null_safe_only_when_requested(
    spark, broadcast_limit, nulls_match
):
    df = create_df(spark, "key string", zip(["a", None, None]))
    lookup_df = create_df(
        spark, "key string, name string", [("a", "first"), (None, "none")]
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        actual = to_sorted_tuples(
            lookup_join(df, lookup_df, "key", nulls_match=nulls_match)
        )
    assert actual == [("a", "first"), *[(None, "none" if nulls_match else None)] * 2]


def test_as_of_join_uses_half_open_validity_intervals(spark):
    versions = [(1, 10, 20, "old"), (1, 20, None, "new")]
    events = [(1, 9), (1, 10), (1, 19), (1, 20), (1, None), (None, 20)]
    joined = as_of_join(
        create_df(spark, "id long, at long", events),
        create_df(
            spark, "id long, valid_from long, valid_to long, name string", versions
        ),
        "id",
        "at",
    )
    assert [row[-1] for row in to_sorted_tuples(joined)] == [
        None,
        "old",
        "old",
        "new",
        None,
        None,
    ]


def test_inner_join_matches_pandas_merge(spark):
    left = create_df(
        spark, "price long, key string", enumerate(["a", "a", None, "", "b"], start=1)
    )
    right = create_df(
        spark,
        "key string, price long, n long",
        [("a", 6, 1), ("a", 7, 1), (None, 8, 1)],
    )
    expected = pd.merge(left.toPandas(), right.toPandas(), on="key")
    joined = inner_join(left, right, "key")
    assert joined.columns == list(expected.columns)
    assert to_sorted_tuples(joined) == sorted(
        expected.itertuples(index=False, name=None)
    )


@pytest.mark.parametrize(("lefts", "rights"), [(3000, 900), (60_000, 3), (3, 60_000)])
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_inner_join_distributes_hot_key_across_partitions(
    spark, without_broadcasts, lefts, rights, hot_key
):
    left, right = (
        spark.range(size, numPartitions=1).selectExpr(
            f"IF(id % 3 = 0, {hot_key}, id) AS key", "id"
        )
        for size in (lefts, rights)
    )
    agg_exprs = [
        F.count("*").alias("rows"),
        F.sum(F.hash("id_x", "id_y")).alias("checksum"),
    ]
    with session_settings(spark, NO_COALESCE_CONF):
        joined = inner_join(left, right, "key")
        partition_stats = joined.groupBy(spark_partition_id()).agg(*agg_exprs).collect()
    expected = left.toDF("a", "id_x").join(right.toDF("b", "id_y"), expr("a <=> b"))
    row_count, checksum = expected.agg(*agg_exprs).first()
    assert sum(stats.rows for stats in partition_stats) == row_count
    assert sum(stats.checksum for stats in partition_stats) == checksum
    assert max(stats.rows for stats in partition_stats) < row_count / 3


def test_small_hot_key_partitions_are_not_coalesced_into_one(spark, without_broadcasts):
    df = spark.range(3000).selectExpr("IF(id % 3 = 0, -1, id) AS key", "id")
    partition_sizes = (
        inner_join(df, df, "key").groupBy(spark_partition_id()).count().collect()
    )
    assert (
        max(size for _, size in partition_sizes)
        < sum(size for _, size in partition_sizes) / 3
    )


def test_can_broadcast_uses_row_data_size_not_compressed_file_size(spark):
    df = materialize(
        spark.range(400_000).selectExpr("id", "md5(string(id % 9)) AS key")
    )
    assert (
        sum(Path(urlparse(file).path).stat().st_size for file in df.inputFiles())
        < 5 * 2**20
    )
    assert not can_broadcast(df) and can_broadcast(df.where("id < 1000"))


@pytest.mark.parametrize("group", [["owner"], []])
@pytest.mark.parametrize("slices", [None, "day DIV 4"])
def test_sliced_running_totals_match_single_window(spark, group, slices):
    rng = random.Random(1)
    owners = [1, 1, 1, None, None, 2, 3, 4]
    rows = [
        (rng.choice(owners), rng.randrange(30), n, rng.randint(-9, 9))
        for n in range(400)
    ]
    df = create_df(
        spark, "owner long, day long, n long, spend long", [*rows, (9, 0, 400, 1)]
    )
    group_window = Window.partitionBy(*group)
    ordered_window = group_window.orderBy("day", "n")
    expected = df.select(
        "*",
        F.sum("spend").over(ordered_window),
        F.sum("spend").over(group_window),
        lag("day").over(ordered_window),
    )
    with session_settings(spark, NO_COALESCE_CONF):
        actual = with_running_totals(
            df, group, ["day", "n"], ["spend"], slices and expr(slices)
        )
        assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_running_totals_split_large_group_across_partitions(spark):
    df = spark.range(1_000_000).selectExpr("1 AS owner", "id", "1L AS one")
    with session_settings(spark, NO_COALESCE_CONF):
        totals_df = with_running_totals(df, ["owner"], ["id"], ["one"])
        is_correct = expr("running_one = id + 1 AND group_one = 1000000")
        partition_stats = (
            totals_df.groupBy(spark_partition_id()).agg(count_if(is_correct)).collect()
        )
    sizes = [size for _, size in partition_stats]
    assert sum(sizes) == 1_000_000 and max(sizes) < 1_000_000 / 2


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(2)
    groups = {
        "one": [5],
        "ties": [1, 1, 1, 2, 9, 9],
        "wide": [rng.randint(-(10**6), 10**6) for _ in range(501)],
        None: [-(2**40), 2**40],
    }
    df = create_df(
        spark, "name string, price long", [(k, v) for k in groups for v in groups[k]]
    )
    quantiles = {"p0": 0.0, "p25": 0.25, "p90": 0.9, "p100": 1.0}
    actual = exact_percentiles(
        histogram(df, ["name"], "price"), ["name"], "price", quantiles
    )
    assert {row.name: row[1:] for row in actual.collect()} == {
        name: pytest.approx(
            (len(v), min(v), max(v), *np.quantile(v, list(quantiles.values())))
        )
        for name, v in groups.items()
    }


@pytest.mark.parametrize("tile_items", [7, 1024])
def test_cooccurrences_match_brute_force_pair_counts(spark, tile_items):
    rng = random.Random(3)
    items = [*range(-5, 25), 2**62]
    baskets = [items, [], *[rng.sample(items, rng.randint(1, 5)) for _ in range(200)]]
    pair_counts = Counter(
        pair
        for basket in baskets
        for pair in combinations_with_replacement(sorted(basket), 2)
    )
    actual = cooccurrences(
        create_df(spark, "items array<long>", zip(baskets)), "items", tile_items
    )
    assert to_sorted_tuples(actual) == sorted(
        (*pair, count) for pair, count in pair_counts.items()
    )


def test_subtotals_match_four_column_cube(spark):
    rng, columns = random.Random(4), "abcd"
    rows = [
        [rng.choice([None, *range(n)]) for n in (2, 2, 2, 2, 40)] for _ in range(300)
    ]
    df = create_df(spark, "a long, b long, c long, d long, trip long", rows)
    grouping_sets = {
        mask: [name for bit, name in zip((8, 4, 2, 1), columns) if not mask & bit]
        for mask in range(16)
    }
    expected = df.cube(*columns).agg(
        grouping_id(), F.count("*"), count_distinct("trip")
    )
    actual = compute_subtotals(df, grouping_sets, "trip", [F.count("*").alias("seats")])
    assert to_sorted_tuples(
        actual.select(*columns, "level", "seats", "distinct_count")
    ) == to_sorted_tuples(expected)
