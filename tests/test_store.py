"""Tests for store commits, dry runs, partitioning and scratch space."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from orderledger import schemas, scratch
from orderledger.partitions import collect_distinct_days
from orderledger.plans import upkeep
from orderledger.slices import TableSlice, read_days, replace_days, filter_by_keys
from orderledger.store import Store
from tests.compare import assert_rows
from tests.executed import physical_plan
from tests.shop import append_input_file, export

ORDERS = [
    {"order_id": "a", "order_date": "2026-01-01"},
    {"order_id": "b", "order_date": "2026-01-02"},
    {"order_id": "c"},
]


def test_failure_before_commit_leaves_tables_unchanged(spark, shop, out):
    data_dir = shop(shop_orders=ORDERS)
    with pytest.raises(RuntimeError), Store(spark, data_dir, out) as store:
        store.write_all(
            shop_orders=store.table("shop_orders").limit(1), extra=spark.range(2)
        )
        assert store.table("shop_orders").count() == 1
        raise RuntimeError("stopped")
    reopened = Store(spark, data_dir, out)
    assert reopened.table("shop_orders").count() == 3
    assert not reopened.has_written("extra")


def test_second_concurrent_writer_fails_to_commit(spark, shop, out):
    first, second = (Store(spark, shop(), out) for _ in range(2))
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()


def test_dry_run_writes_no_output(spark, shop, out):
    with Store(spark, shop(), out, dry_run=True) as store:
        assert store.write("extra", spark.range(2)).count() == 2
    assert not Path(out).exists()


def get_partition_filters(df):
    return re.findall(r"PartitionFilters: \[(.*?)\], PushedFilters", physical_plan(df))


def order(spark, order_id, day, batch_id=0):
    row_df = spark.sql(
        f"SELECT '{order_id}' AS order_id, DATE'{day}' AS order_date, {batch_id}L AS batch_id"
    )
    return (
        spark.createDataFrame([], schemas.TABLE_SCHEMAS["shop_orders"])
        .limit(0)
        .unionByName(row_df, allowMissingColumns=True)
    )


def test_replace_days_preserves_other_days(spark, shop, out):
    data_dir = shop(shop_orders=ORDERS)
    for source, predicate in (
        ("first", "order_id != 'b'"),
        ("second", "order_id = 'a'"),
    ):
        with Store(spark, data_dir, out) as store:
            days = collect_distinct_days(store.table("shop_orders").where(predicate))
            updated_df = read_days(store, "shop_orders", days).withColumn(
                "source", F.lit(source)
            )
            replace_days(store, "shop_orders", updated_df, days)
    stored_df = Store(spark, data_dir, out).table("shop_orders")
    assert_rows(
        stored_df.select("order_id", "source"),
        [("a", "second"), ("b", None), ("c", "first")],
    )


def test_repeated_updates_to_one_month_do_not_rewrite_other_months_or_grow_plan(
    spark, shop, out
):
    store = Store(spark, shop(shop_orders=ORDERS), out)
    plans = []
    for batch_id in range(40):
        day = f"2026-06-{batch_id % 20 + 1:02d}"
        replace_days(store, "shop_orders", order(spark, day, day, batch_id), [day])
        plans.append(physical_plan(store.table("shop_orders")))
    assert_rows(
        store.table("shop_orders").select("batch_id"),
        [(None,)] * 3 + [(batch_id,) for batch_id in range(20, 40)],
    )
    assert len(list(Path(out, "shop_orders").glob("*/*=2026-01"))) == 1
    assert [len(folders) for folders in store.folders("shop_orders").values()] == [
        1,
        1,
        1,
    ]
    assert {(plan.count("\n"), plan.count("FileScan")) for plan in plans} == {
        (plans[0].count("\n"), 1)
    }
    (partition_filter,) = get_partition_filters(
        read_days(store, "shop_orders", ["2026-01-02"])
    )
    assert "2026-01" in partition_filter


def test_daily_partitioning_is_fixed_at_store_creation(spark, shop, out):
    data_dir = shop(shop_orders=ORDERS)
    for partition_by in ("day", "month"):
        with Store(spark, data_dir, out).with_settings(
            partition_by=partition_by
        ) as store:
            replace_days(
                store,
                "shop_orders",
                order(spark, partition_by, "2026-01-02"),
                ["2026-01-02"],
            )
    assert set(store.folders("shop_orders")) == {"2026-01-01", "2026-01-02", "undated"}
    assert_rows(
        store.table("shop_orders").select("order_id"), [("a",), ("month",), ("c",)]
    )


@pytest.mark.parametrize("n_keys", [2, 3000], ids=["listed", "joined"])
def test_replace_by_key_reads_and_rewrites_only_matching_partitions(
    spark, shop, out, n_keys
):
    store = Store(spark, shop(), out)
    links_df = spark.range(30).selectExpr(
        "string(id) AS order_id", "make_date(2026, 1 + id DIV 10, 1) AS filed_under"
    )
    store.write("order_links", links_df)
    folders_before = store.folders("order_links")
    keys_df = scratch.materialize(
        spark.range(n_keys).selectExpr("string(IF(id < 2, id + 11, -id)) AS order_id")
    )
    table_slice = TableSlice.find(store, "order_links", keys_df)
    assert (
        table_slice.partitions == {"2026-02"}
        and "2026-02" in get_partition_filters(table_slice.rows())[0]
    )
    table_slice.replace(
        links_df.where("order_id = '12'").withColumn(
            "filed_under", F.expr("DATE'2026-03-09'")
        )
    )
    expected = [
        (str(key), 3 if key == 12 else 1 + key // 10) for key in range(30) if key != 11
    ]
    assert_rows(
        store.table("order_links").select("order_id", F.month("filed_under")), expected
    )
    folders_after = store.folders("order_links")
    assert (
        folders_after["2026-01"] == folders_before["2026-01"]
        and folders_after["2026-03"][:1] == folders_before["2026-03"]
    )


def test_bloom_filter_skips_rows_when_lookup_key_is_absent(spark, shop, out):
    store = Store(spark, shop(), out)
    even_ids_df = spark.range(0, 4000, 2)
    store.write(
        "shop_orders",
        even_ids_df.selectExpr("string(id) AS order_id", "current_date AS order_date"),
    )
    for key, rows_read in (("1001", 0), ("1002", 2000)):
        matched_df = filter_by_keys(
            store.table("shop_orders"),
            scratch.materialize(spark.sql(f"SELECT '{key}' AS order_id")),
        )
        assert len(matched_df.collect()) == bool(rows_read)
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() == rows_read


def test_appended_rows_are_unioned_with_growing_input_table(spark, shop, out):
    data_dir = shop(chat_rows=None)
    append_input_file(data_dir, "chat_rows", export(0, [{}]))
    for batch_id, dry_run in ((1, False), (2, False), (3, True)):
        with Store(spark, data_dir, out, dry_run=dry_run) as store:
            store.append("chat_rows", spark.sql(f"SELECT {batch_id}L AS batch_id"))
    append_input_file(data_dir, "chat_rows", export(4, [{}]))
    assert_rows(store.table("chat_rows").select("batch_id"), zip(range(5)))
    assert_rows(
        Store(spark, data_dir, out).table("chat_rows").select("batch_id"),
        zip([0, 1, 2, 4]),
    )


def test_compacts_partition_with_many_appends(spark, shop, out, monkeypatch):
    monkeypatch.setattr(upkeep, "MAX_FOLDERS", 2)
    store = Store(spark, shop(chat_rows=export(0, [{}])), out)
    for batch_id in range(1, 5):
        store.append("chat_rows", spark.sql(f"SELECT {batch_id}L AS batch_id"))
        upkeep.compact_partitions(store)
    assert_rows(store.table("chat_rows").select("batch_id"), zip(range(5)))
    assert len(store.folders("chat_rows")[store.this_period]) == 2


def test_missing_table_reads_as_empty_only_if_rule_table_exists(spark, shop, tmp_path):
    assert (
        Store(spark, shop(shop_orders=None))
        .table("shop_orders")
        .select("order_id")
        .isEmpty()
    )
    with pytest.raises(AnalysisException):
        Store(spark, tmp_path / "mistyped").table("shop_orders")


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        shared_dir in file for file in scratch.materialize(spark.range(3)).inputFiles()
    )
    assert scratch.checkpoint(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_materialize_coalesced_limits_file_count(spark):
    parallelism = spark.sparkContext.defaultParallelism
    stored_df = scratch.materialize_coalesced(
        spark.range(1000).repartition(3 * parallelism)
    )
    assert stored_df.count() == 1000 and len(stored_df.inputFiles()) <= parallelism


def test_out_dir_defaults_to_scratch_folder(spark, shop):
    assert Store(spark, shop()).out_dir.startswith(scratch.get_scratch_folder(spark))


def mock_session_without_conf(master, checkpoint_dir):
    context = Mock(master=master, **{"getCheckpointDir.return_value": checkpoint_dir})
    return Mock(sparkContext=context, **{"conf.get.return_value": None})


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_session_without_conf(master, None))


def test_context_checkpoint_dir_takes_precedence_over_temp_dir():
    assert (
        scratch.get_shared_folder(
            mock_session_without_conf("local[2]", "hdfs://shop/shared")
        )
        == "hdfs://shop/shared"
    )
