"""Tests for stored tables, transactions, upserts and scratch storage."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    raise_error,
    struct,
    udf,
    when,
    xxhash64,
)

from tests.support import create_df, to_sorted_tuples
from tripmart.sources.sql import fetch_dicts, run_query
from tripmart.storage.keyed import KeyedTable
from tripmart.storage.ranges import RANGE_BITS
from tripmart.storage.scratch import materialize
from tripmart.storage.screening import ScreenedRows
from tripmart.storage.tables import (
    PARTITIONED_WRITE_OPTIONS,
    SchemaMismatchError,
    PartitionSpec,
)
from tripmart.storage.transactions import StatementRejectedError, transaction
from tripmart.storage.views import publish_views

SCHEMA = "id long, price long"
ROWS = [(1, 10), (2, None), (3, -5)]


@pytest.fixture
def stored(spark, warehouse):
    table = warehouse.staging("prices")
    table.replace(create_df(spark, SCHEMA, ROWS))
    return table


def test_partitioned_write_stores_each_row_once_without_sorting(stored, writes_sort):
    spec = PartitionSpec(col("price"), {"ten": 10, "twenty": 20}, "other")
    assert to_sorted_tuples(
        stored.replace(stored.read().union(stored.read()), spec)
    ) == sorted(ROWS * 2)
    partitions = {
        name: to_sorted_tuples(stored.read(part=name))
        for name in stored.version().parts
    }
    assert partitions == {"ten": ROWS[:1] * 2, "other": sorted(ROWS[1:] * 2)}
    assert set(writes_sort.values()) == {False}


def test_partitioned_write_evaluates_each_row_once(spark, stored):
    call_count = spark.sparkContext.accumulator(0)

    @udf("long")
    def count_calls(price):
        call_count.add(1)
        return price

    df = create_df(spark, SCHEMA, [*ROWS, *ROWS, (None, None)]).withColumn(
        "price", count_calls("price")
    )
    stored.replace(
        df,
        PartitionSpec(
            col("price"), {"ten": 10, "price=-5%": -5, "none": None}, "other"
        ),
    )
    assert call_count.value == 7
    assert {
        name: to_sorted_tuples(stored.read(part=name))
        for name in stored.version().parts
    } == {
        "ten": [(1, 10)] * 2,
        "price=-5%": [(3, -5)] * 2,
        "other": [(2, None), (2, None), (None, None)],
    }


def test_partitioned_write_does_not_affect_other_session_writes(
    stored, tmp_path, writes_sort
):
    df = stored.replace(
        stored.read(), PartitionSpec(col("price"), {"ten": 10}, "other")
    )
    df.write.partitionBy("price").parquet(str(tmp_path / "by_price"))
    assert list(writes_sort.values()) == [False, True]


def test_partition_files_share_one_write_buffer(spark, stored, monkeypatch):
    monkeypatch.setitem(PARTITIONED_WRITE_OPTIONS, "parquet.block.size", 100_000)
    df = spark.range(60_000, numPartitions=1).withColumn("price", xxhash64("id"))
    files = stored.replace(
        df, PartitionSpec(col("id") % 3, {"a": 0, "b": 1}, "c")
    ).inputFiles()
    row_groups = [
        pq.read_metadata(file.removeprefix("file://")).row_group(0) for file in files
    ]
    assert (
        len(row_groups) == 3
        and sum(group.total_byte_size for group in row_groups) < 150_000
    )


def test_empty_partitioned_write_creates_no_partitions(stored):
    df = stored.replace(
        stored.read().limit(0), PartitionSpec(col("price"), {"ten": 10}, "other")
    )
    assert df.isEmpty() and stored.version().parts == {}


def test_failure_in_one_partition_leaves_table_unchanged(stored):
    price = when(col("id") == 3, raise_error("no price")).otherwise(col("price") + 1)
    with pytest.raises(Exception, match="no price"):
        stored.replace(
            stored.read().withColumn("price", price),
            PartitionSpec(col("id"), {"a": 1}, "b"),
        )
    assert to_sorted_tuples(stored.read()) == ROWS


def test_file_stamps_detect_same_size_overwrite(warehouse):
    file = warehouse.root / "a folder" / "prices.csv"
    file.create_text("10")
    path = Path(str(file))
    os.utime(path, (1, 1))
    assert list(warehouse.root.file_stamps()) == [(str(file), 2, 1000)]
    path.write_text("20")
    assert list(warehouse.root.file_stamps()) != [(str(file), 2, 1000)]


def test_replace_preserves_snapshot_isolation_for_readers(stored):
    before = stored.read()
    stored.replace(before.filter("id = 1"))
    assert to_sorted_tuples(before) == ROWS
    assert to_sorted_tuples(stored.read()) == [(1, 10)]
    assert len(stored.unused_folders()) == 1


def test_failed_write_leaves_table_unchanged(stored):
    failing_df = stored.read().withColumn(
        "price", expr("IF(id = 3, raise_error('disk full'), 0L)")
    )
    with pytest.raises(Exception, match="disk full"):
        stored.replace(failing_df)
    assert to_sorted_tuples(stored.read()) == ROWS


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.staging("nothing").read()


def test_append_matches_columns_by_name_without_rewriting_files(spark, stored):
    files = set(stored.read().inputFiles())
    stored.append(create_df(spark, "price long, id long", [(40, 4)]))
    assert to_sorted_tuples(stored.read()) == [*ROWS, (4, 40)]
    assert files < set(stored.read().inputFiles())


@pytest.mark.parametrize(
    "columns", ["id long", "id long, price string", f"{SCHEMA}, note string"]
)
def test_append_rejects_schema_mismatch(spark, stored, columns):
    with pytest.raises(SchemaMismatchError):
        stored.append(create_df(spark, columns, []))


def test_append_overwrites_partition_with_same_name(spark, stored):
    for price in (40, 41):
        stored.append(create_df(spark, SCHEMA, [(4, price)]), "monday")
    assert to_sorted_tuples(stored.read()) == [*ROWS, (4, 41)]


def test_validation_routes_each_row_to_table_or_quarantine(stored, warehouse):
    table = warehouse.model("sales")
    quarantine = warehouse.quarantine("sales")
    rejection = when(col("price") < 0, struct("id", lit("negative").alias("reason")))
    for _ in range(2):
        ScreenedRows(stored.read(), ["id", "price"], rejection).append(
            table, quarantine, "monday"
        )
    assert to_sorted_tuples(table.read()) == ROWS[:2]
    assert to_sorted_tuples(quarantine.read()) == [(3, "negative")]


def test_transaction_reads_own_writes_and_commits_atomically(spark, stored):
    with transaction(stored) as txn:
        assert txn.insert(create_df(spark, SCHEMA, [(4, 40)])) == 1
        assignments = {"id": "price", "price": "id + :extra"}
        assert (
            txn.update(assignments, "price > :least", {"extra": 100, "least": 0}) == 2
        )
        assert txn.delete("price < 0") == 1
        assert to_sorted_tuples(stored.read()) == ROWS
    assert to_sorted_tuples(stored.read()) == [(2, None), (10, 101), (40, 104)]


def test_delete_all_returns_total_row_count(stored):
    with transaction(stored) as txn:
        assert txn.delete("true") == 3
    assert to_sorted_tuples(stored.read()) == []


def test_write_failure_rolls_back_transaction(stored):
    with pytest.raises(Exception, match="disk full"), transaction(stored) as txn:
        txn.delete("id = 1")
        txn.update({"price": "IF(id = 3, raise_error('disk full'), 0)"})
    assert to_sorted_tuples(stored.read()) == ROWS


def test_transaction_fails_on_concurrent_commit(spark, stored):
    with pytest.raises(FileExistsError), transaction(stored) as txn:
        txn.delete("id = 1")
        stored.append(create_df(spark, SCHEMA, [(4, 40)]))
    assert to_sorted_tuples(stored.read()) == [*ROWS, (4, 40)]


def test_dml_rewrites_only_matching_partitions_and_preserves_metadata(spark, stored):
    stored.replace_parts(
        create_df(spark, SCHEMA, [(4, 40), (5, 50)]), concat(lit("a b:"), "id")
    )
    stored.append(create_df(spark, SCHEMA, [(6, 60)]), run_date="2025-01-11")
    before = stored.version()
    with transaction(stored) as txn:
        assert txn.delete("price = 999") == 0
        assert (
            txn.update({"price": "0"}, among=create_df(spark, "id long", [(5,), (5,)]))
            == 1
        )
    after = stored.version()
    assert (
        list(after.parts) == list(before.parts)
        and after.note["run_date"] == "2025-01-11"
    )
    assert len(after.parts.items() - before.parts.items()) == 1
    assert to_sorted_tuples(stored.read()) == [*ROWS, (4, 40), (5, 0), (6, 60)]


def test_keyed_and_streaming_tables_reject_dml(spark, warehouse):
    KeyedTable(warehouse.live("keyed"), ["id"]).upsert(create_df(spark, SCHEMA, ROWS))
    warehouse.live("streamed").append(create_df(spark, SCHEMA, ROWS), batch=0)
    for name in ("keyed", "streamed"):
        with pytest.raises(StatementRejectedError), transaction(
            warehouse.live(name)
        ) as txn:
            txn.delete("false")
        assert to_sorted_tuples(warehouse.tables()[name]) == ROWS


def test_key_lookup_reads_only_matching_ranges(spark, warehouse):
    table = KeyedTable(warehouse.live("prices"), ["id"])
    lookup_key = 5 << RANGE_BITS
    table.upsert(
        create_df(spark, SCHEMA, [(range_id << RANGE_BITS, 1) for range_id in range(8)])
    )
    table.upsert(create_df(spark, SCHEMA, [(0, 2), (lookup_key, 2)]))
    result = table.read(among=create_df(spark, "id long", [(lookup_key,)]))
    assert to_sorted_tuples(result) == [(lookup_key, 2)]
    assert len(result.inputFiles()) == 2 and len(table.read().inputFiles()) == 10


def test_upserts_replace_all_rows_per_key_across_compactions(spark, warehouse):
    table, expected = KeyedTable(warehouse.live("prices"), ["id"], max_layers=3), []
    batches = [
        [(1, 1), (1, 2), (2, 3)],
        [(1, 4)],
        [(3, 5), (2, 6), (2, 7)],
        [],
        [(2, 8)],
        [(1, 9)],
    ]
    for batch_id, batch in enumerate(batches):
        table.upsert(create_df(spark, SCHEMA, batch), batch=batch_id)
        expected = sorted(
            [row for row in expected if row[0] not in dict(batch)] + batch
        )
        assert to_sorted_tuples(table.read()) == expected
        assert len(table.stored.version().parts) < 3
        assert table.stored.version().note["batch"] == batch_id


def test_view_reads_last_published_version(spark, warehouse, stored):
    stored.append(create_df(spark, SCHEMA, [(4, 40)]))
    warehouse.staging("nothing").replace_parts(create_df(spark, SCHEMA, []), col("id"))
    warehouse.schemas = {"staging": "shop"}
    assert publish_views(warehouse) == ["shop.nothing", "shop.prices"]
    assert spark.table("shop.nothing").dtypes == stored.read().dtypes
    assert to_sorted_tuples(spark.table("shop.nothing")) == []

    stored.replace_parts(
        create_df(spark, SCHEMA, [(5, 50), (6, 60)]), col("id"), dropped=["all"]
    )
    assert to_sorted_tuples(spark.table("shop.prices")) == [*ROWS, (4, 40)]
    publish_views(warehouse)
    assert to_sorted_tuples(spark.table("shop.prices")) == [(4, 40), (5, 50), (6, 60)]


def test_run_query_binds_parameters_without_leaking_temp_views(spark):
    # The SQL injection payload is synthetic test data.
    notes = create_df(spark, "note string", [("a",), ("x' OR '1'='1",)])
    query = """
        WITH found AS (SELECT * FROM notes WHERE note = :note)
        SELECT note, '{}' AS braces FROM found;
    """
    result = run_query(spark, query, {"note": "x' OR '1'='1"}, {"notes": notes})
    assert fetch_dicts(result) == [{"note": "x' OR '1'='1", "braces": "{}"}]
    assert not spark.catalog.tableExists("notes")


def test_fetch_dicts_rejects_result_over_row_limit(spark):
    with pytest.raises(ValueError):
        fetch_dicts(spark.range(4), row_limit=3)


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(root) for file in files)
