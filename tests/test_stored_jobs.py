"""Tests for batch job behavior on reruns, restarts and out-of-order input."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marginbook import ReportWindow
from marginbook.operators.lines import order_lines, get_winner_lines
from marginbook.plans import backfill, history, incremental, load, rolling, upsert
from marginbook.plans.exports import export_order_lines
from marginbook.plans.sql_script import ORDER_LINES_SCRIPT, run_script
from marginbook.queries import changes as change_queries
from marginbook.queries.defaults import WINDOW
from marginbook.queries.margins import DAILY_REPORT_BACKFILL_SQL
from marginbook.schemas import ORDER_CHANGES, ORDER_ITEMS, ORDERS
from marginbook.sources.dataset import Dataset
from marginbook.sources.delivery import Delivery, DeliveryRejectedError
from tests import worked_example
from tests.builders import (
    make_df,
    item,
    record,
    rows,
    sorted_rows,
    spoil_other_buckets,
    make_multi_bucket_records,
    count_written_rows,
)
from tests.comparison import assert_matches_sql


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def make_overlapping_batches(changes_df):
    """Split the change feed into two overlapping batches, newest first."""
    return [changes_df.filter("change_id >= 150"), changes_df.filter("change_id < 250")]


def test_strict_load_replaces_tables_only_if_all_files_are_valid(
    spark, store, example_dir, tmp_path
):
    validation_df = load.load_if_valid(store, Delivery.from_folder(spark, example_dir))
    assert set(rows(validation_df, "load_accepted")) == {(True,)}

    invalid_dir = worked_example.write_files(
        tmp_path / "in", {**worked_example.FILES, "sellers.csv": "id\n"}
    )
    validation_df = load.load_if_valid(store, Delivery.from_folder(spark, invalid_dir))
    assert set(rows(validation_df, "load_accepted")) == {(False,)}
    load_counts = sorted_rows(
        load.reconcile_load(store.snapshot()), "source_name", "data_records", "loaded"
    )
    assert load_counts == [
        ("order_items", 14, 14),
        ("orders", 13, 13),
        ("sellers", 3, 3),
    ]


def test_empty_file_or_missing_source_leaves_tables_unchanged(
    spark, store, example_dir, tmp_path
):
    assert set(
        rows(load.load_if_complete(store, example_dir), "verdict", "load_accepted")
    ) == {("ok", True)}
    empty_orders_dir = worked_example.write_files(
        tmp_path / "emptied", {**worked_example.FILES, "orders.csv": ""}
    )
    delivery = Delivery.from_folder(spark, empty_orders_dir)
    failures_df = load.load_if_valid(store, delivery).filter("NOT passed")
    assert rows(failures_df) == [
        ("orders", "orders.csv", False, 0, 0, None, False, False)
    ]
    with pytest.raises(DeliveryRejectedError, match="orders.csv: no_header"):
        load.load_delivery(store, delivery)

    partial_dir = worked_example.write_files(
        tmp_path / "partial", {"orders.csv": "", "sellers.csv": "id,name\nx,y"}
    )
    assert sorted_rows(load.load_if_complete(store, partial_dir)) == [
        ("order_items", 0, "missing_source", False, 14),
        ("orders", 1, "no_header", False, 13),
        ("sellers", 1, "faulty", False, 3),
    ]


def test_single_row_batch_reads_only_affected_buckets(spark, store, example):
    records_df = make_df(spark, ORDERS, make_multi_bucket_records())
    upsert.write_records(store, records_df)
    history.initialize_history(store, records_df)
    items_df = make_df(
        spark, ORDER_ITEMS, [item(row["id"]) for row in make_multi_bucket_records()]
    )
    incremental.publish_summary(store, records_df, items_df, example.sellers, WINDOW)

    change_df = make_df(
        spark,
        ORDER_CHANGES,
        [record(0, "k0", "2025-07-01", status="shipped", change_id=1)],
    )
    with spoil_other_buckets(store, id={0}, external_id={"k0"}):
        upsert.merge_changes(store, change_df)
        history.update_history(store, change_df)
        incremental.refresh_summary(
            store, "one", change_df, make_df(spark, ORDER_ITEMS, [item(0)])
        )
    assert rows(
        upsert.read_merged_records(store.snapshot()).filter(
            "merge_action != 'unchanged'"
        ),
        "id",
    ) == [(0,)]
    assert store.read(history.HISTORY_TABLE).count() == 41
    assert rows(
        store.read(incremental.SUMMARY_TABLE), "items_count", "unique_orders"
    ) == [(41, 40)]


def test_refresh_drops_stale_partitions_and_read_prunes_months_before_cutoff(
    spark, store, example
):
    load.refresh_tables(
        store, {"orders": make_df(spark, ORDERS, [record(99, "old", "2025-07-01")])}
    )
    load.refresh_tables(store, {"orders": example.records})
    assert sorted_rows(load.read_orders(store.snapshot())) == sorted_rows(
        example.records
    )

    for path in Path(store.fixed_path("orders"), "order_month=2025-02-01").iterdir():
        path.write_text("corrupted for the test: reading this file would fail")
    recent_df = load.read_orders(
        store.snapshot(), ReportWindow(date(2025, 3, 15), days=0)
    )
    assert sorted_rows(recent_df, "id") == [(11,), (12,), (13,)]


@pytest.mark.usefixtures("as_if_large")
def test_export_is_sorted_across_files(data, store):
    export_order_lines(store, data.records, data.items, data.sellers, WINDOW)
    files = sorted(Path(store.snapshot().folders("order_lines")[0]).glob("*.parquet"))
    exported_lines = [
        line for file in files for line in pq.ParquetFile(file).read().to_pylist()
    ]
    sorted_by_key = sorted(
        exported_lines, key=lambda line: (line["external_id"], line["sku"])
    )
    assert len(files) > 1
    assert exported_lines == sorted(
        sorted_by_key, key=lambda line: line["date"], reverse=True
    )


def test_sql_script_matches_export_and_leaves_temp_views_unchanged(spark, data):
    spark.range(3).createTempView("orders")
    tables = data.records, data.items, data.sellers
    script_df = run_script(ORDER_LINES_SCRIPT, *tables, WINDOW)
    assert spark.table("orders").count() == 3 and spark.catalog.dropTempView("orders")
    assert not spark.catalog.tableExists("order_items")
    assert sorted_rows(script_df) == sorted_rows(order_lines(*tables, WINDOW))


def test_merge_is_idempotent_and_independent_of_batching(data, store):
    upsert.write_records(store, data.records)
    for batch_df in [*make_overlapping_batches(data.changes), data.changes]:
        upsert.merge_changes(store, batch_df)
    assert_matches_sql(
        upsert.read_merged_records(store.snapshot()),
        data.folder,
        change_queries.ORDER_UPSERT_SQL,
    )


def test_late_changes_are_inserted_into_history_in_order(data, store):
    history.initialize_history(store, data.records)
    for batch_df in make_overlapping_batches(data.changes):
        history.update_history(store, batch_df)
    assert_matches_sql(
        store.read(history.HISTORY_TABLE),
        data.folder,
        change_queries.ORDER_STATUS_HISTORY_SQL,
    )


def test_incremental_refresh_is_idempotent_and_matches_full_rebuild(data, store):
    incremental.publish_summary(store, data.records, data.items, data.sellers, WINDOW)
    first_batch_df, second_batch_df = make_overlapping_batches(data.changes)
    incremental.refresh_summary(
        store, "monday", first_batch_df, data.added_items.filter("qty = 1")
    )
    incremental.refresh_summary(
        store, "tuesday", second_batch_df, data.added_items.filter("qty != 1")
    )
    incremental.refresh_summary(
        store, "monday", first_batch_df, data.added_items.filter("qty = 1")
    )
    rebuild_sql = change_queries.INCREMENTAL_SUMMARY_REFRESH_SQL
    assert_matches_sql(store.read(incremental.SUMMARY_TABLE), data.folder, rebuild_sql)


def test_incremental_refresh_does_not_rewrite_unchanged_state(spark, store, example):
    records_df = make_df(spark, ORDERS, [record(n, f"k{n}") for n in range(500)])
    items_df = make_df(spark, ORDER_ITEMS, [item(n) for n in range(500)])
    incremental.publish_summary(store, records_df, items_df, example.sellers, WINDOW)
    initial_row_count = count_written_rows(store)
    changes_df = make_df(
        spark,
        ORDER_CHANGES,
        [record(n, f"k{n}", channel="shop", change_id=n) for n in range(20)],
    )
    incremental.refresh_summary(
        store, "one", changes_df, items_df.filter("order_id BETWEEN 15 AND 24")
    )
    assert count_written_rows(store) - initial_row_count == 2 * 20 + 10
    summary = sorted_rows(
        store.read(incremental.SUMMARY_TABLE),
        "channel",
        "revenue",
        "items_count",
        "unique_orders",
    )
    assert summary == [("shop", 250, 25, 20), ("web", 4850, 485, 480)]


def test_replacing_winner_removes_its_empty_summary_group(spark, store, example):
    records = [record(1, "A", channel="shop"), record(2, "A")]
    items_df = make_df(spark, ORDER_ITEMS, [item(1), item(2, revenue=7)])
    incremental.publish_summary(
        store, make_df(spark, ORDERS, records), items_df, example.sellers, WINDOW
    )
    backdated_change = record(
        1, "A", "2025-01-01", updated_at="2025-07-01", change_id=1
    )
    empty_items_df = make_df(spark, ORDER_ITEMS, [])
    incremental.refresh_summary(
        store, "fix", make_df(spark, ORDER_CHANGES, [backdated_change]), empty_items_df
    )
    assert rows(store.read(incremental.SUMMARY_TABLE)) == [
        ("web", "North", 7, 6, 1, 1, 1)
    ]


def test_roll_forward_matches_full_recompute(data, store):
    rolling.write_lines(
        store, data.records, data.items, ReportWindow(date(2025, 3, 1), days=0)
    )
    for cutoff in (date(2025, 3, 3), date(2025, 4, 8), date(2025, 6, 1)):
        window = ReportWindow(cutoff, days=0)
        rolling.roll_forward(store, data.records, data.items, window)
        expected_df = get_winner_lines(data.records, data.items, window)
        assert sorted_rows(rolling.read_lines(store.snapshot())) == sorted_rows(
            expected_df
        )

    version = store.snapshot().version
    rolling.roll_forward(store, data.records, data.items, window)
    assert store.snapshot().version == version
    with pytest.raises(ValueError, match="roll back"):
        rolling.roll_forward(store, data.records, data.items, WINDOW)


def test_backfill_resumes_after_failure_and_reruns_single_days(
    data, store, monkeypatch
):
    june_range = date(2025, 6, 1), date(2025, 6, 30)
    original_margins_as_of = backfill.margins_as_of

    def fail_on_second_pass(records, items, report_days, days):
        if report_days[0].day > 1:
            raise TimeoutError
        return original_margins_as_of(records, items, report_days, days)

    with monkeypatch.context() as patch, pytest.raises(TimeoutError):
        patch.setattr(backfill, "margins_as_of", fail_on_second_pass)
        backfill.backfill_margins(
            store, data.records, data.items, *june_range, days_per_pass=20
        )
    resumed_days = backfill.backfill_margins(
        store, data.records, data.items, *june_range
    )
    assert [day.day for day in resumed_days] == list(range(21, 31))
    margins_df = store.read(backfill.DAILY_MARGINS)
    assert_matches_sql(margins_df, data.folder, DAILY_REPORT_BACKFILL_SQL)

    day = date(2025, 6, 15)
    backfill.backfill_margins(
        store, data.records, data.items.filter("false"), day, day, rerun=True
    )
    other_days_df = margins_df.filter(margins_df.as_of != day)
    assert sorted_rows(store.read(backfill.DAILY_MARGINS)) == sorted_rows(other_days_df)
