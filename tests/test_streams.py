"""Test that streaming results match batch results when input is split, duplicated or interrupted."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from orderledger import scratch
from orderledger.operators import revenue
from orderledger.store import Store
from orderledger.streaming.deliveries import LATE_EVENTS_TABLE, stream_delivery_counts
from orderledger.streaming.revenue import stream_revenue_restatement
from tests.compare import assert_rows
from tests.messy_shop import MessyShopGenerator
from tests.shop import append_input_file, write_table


@pytest.fixture(scope="module")
def tables():
    """Return the same rows as in ``messy_dir``."""
    return MessyShopGenerator(seed=1).tables()


def test_watermark_deduplicates_across_restarts_and_quarantines_late_events(
    spark, shop, out, monkeypatch
):
    def ingest_events(*events):
        rows = [
            {
                "event_id": 1,
                "order_id": key,
                "event_date": f"2026-06-{day}",
                "status": "s",
            }
            for key, day in events
        ]
        append_input_file(data_dir, "delivery_events", rows)
        return stream_delivery_counts(spark, data_dir, out, max_delay_days=7)

    def commit_then_fail(store, original_commit=Store.commit):
        original_commit(store)
        raise OSError("stopped")

    data_dir = shop(delivery_events=None)
    ingest_events(("a", "01"), ("a", "01"), ("b", "13"), ("c", "20"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Store, "commit", commit_then_fail)
        ingest_events(("b", "13"), ("d", "13"), ("e", "12"), ("a", "01"))
    counts_df = ingest_events(("d", "13"), ("c", "20"), ("f", "20"))
    assert_rows(
        counts_df.selectExpr("day(event_date)", "orders"), [(1, 1), (13, 2), (20, 2)]
    )
    store = Store(spark, data_dir, out)
    assert_rows(store.table(LATE_EVENTS_TABLE).select("order_id"), [("a",), ("e",)])
    assert store.notes[LATE_EVENTS_TABLE] == 2
    with pytest.raises(ValueError, match="begun with max_delay_days=7"):
        stream_delivery_counts(spark, data_dir, out)


def test_running_stream_processes_new_files_and_cleans_up_scratch_data(
    spark, shop, out
):
    data_dir = shop(delivery_events=None)
    scratch_dir = Path(scratch.get_scratch_folder(spark))
    event = {"event_id": 1, "event_date": "2026-06-01", "status": "delivered"}
    initial_scratch_paths = set(scratch_dir.iterdir())

    def await_commits(count):
        deadline = time.monotonic() + 120
        while (
            len(list(Path(out, "_commits").glob("[0-9]*.json"))) < count
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)

    append_input_file(data_dir, "delivery_events", [{**event, "order_id": "a"}])
    with ThreadPoolExecutor(max_workers=1) as executor:
        stream_future = executor.submit(
            stream_delivery_counts, spark, data_dir, out, every="1 second"
        )
        await_commits(1)
        write_table(
            Path(out, "late.parquet"),
            "delivery_events",
            [{**event, "order_id": key} for key in "ab"],
        )
        Path(data_dir, "delivery_events.parquet", "late.parquet").hardlink_to(
            Path(out, "late.parquet")
        )
        await_commits(2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert_rows(stream_future.result().drop("event_date"), [("delivered", 2)])
    assert set(scratch_dir.iterdir()) == initial_scratch_paths


def test_restates_only_affected_days_and_rewrites_only_their_month_partitions(
    spark, shop, out, monkeypatch
):
    orders = [
        {"order_id": key, "order_date": f"2026-{month_day}", "amount_inc_vat": 10}
        for key, month_day in zip("abc", ["05-01", "06-02", "06-03"])
    ]
    monkeypatch.setattr(
        revenue, "reconcile", reconcile_spy := Mock(wraps=revenue.reconcile)
    )
    data_dir = shop(shop_orders=orders, revenue_inputs=None)
    for overrides in ([(5, "a")], [(6, "b"), (4, "a")]):
        append_input_file(
            data_dir,
            "revenue_inputs",
            [
                {"input_id": number, "kind": "override", "ref": key, "amount": number}
                for number, key in overrides
            ],
        )
        result_df = stream_revenue_restatement(spark, data_dir, out)
    assert [row.reported for row in result_df.orderBy("order_date").collect()] == [
        5,
        6,
        10,
    ]
    assert [call.args[0].count() for call in reconcile_spy.call_args_list] == [3, 1]
    assert sorted(
        spark.read.parquet(str(path)).count()
        for path in Path(out, "restated_revenue").iterdir()
    ) == [2, 3]
