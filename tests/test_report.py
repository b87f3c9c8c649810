"""Test the report's business rules against a hand-computed example."""

from datetime import date
from decimal import Decimal

import pytest

from marginbook import ReportWindow
from marginbook.operators import checks, lines
from marginbook.operators.constraints import find_orphan_rows
from marginbook.operators.dedup import filter_to_window, select_winners
from marginbook.operators.funnel import status_funnel
from marginbook.operators.summary import aggregate_lines_by_order, get_reported_orders
from marginbook.plans.report import (
    REPORT_TABLES,
    get_report_metrics_from_paths,
    run_full_report,
    publish_report,
    get_report_metrics,
)
from marginbook.schemas import ORDERS
from marginbook.sources.delivery import DeliveryRejectedError
from marginbook.sources.store import TableStore
from tests.awkward_data import LONG_MULTILINE_KEY
from tests.builders import rows, sorted_rows
from tests.worked_example import FILES, WINDOW, write_files


@pytest.fixture(scope="module")
def report(spark, example_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("report"))
    run_full_report(spark, example_dir, output_dir, WINDOW.as_of, strict=True)
    return TableStore(spark, output_dir).snapshot()


def test_selects_highest_priority_record_per_external_id(example):
    selected_ids = dict(
        rows(select_winners(example.records, WINDOW), "external_id", "id")
    )
    assert selected_ids == {"A": 1, "B": 4, "C": 6, "D": 8, "E": 9, "F": 11, "G": 13}


def test_order_lines_are_written_newest_first(report):
    assert rows(
        report.read("order_lines"), "order_id", "seller", "sku", "qty", "margin"
    ) == [
        (13, "South", "BED-2", 3, Decimal("90.50")),
        (9, "UNKNOWN_SELLER", "SOFA-1", -1, 70),
        (6, "North", "LAMP-1", 0, 0),
        (4, "South", "DESK-1", 1, -20),
        (1, "North", "BED-1", 1, 50),
        (1, "North", "BED-1", 2, 100),
        (8, "UNKNOWN_SELLER", "RACK-1", -1, -30),
    ]


def test_summary_is_sorted_by_margin_descending(report):
    assert rows(report.read("summary")) == [
        ("web", "North", 450, 300, 150, 3, 2, 1),
        ("market", "South", Decimal("470.50"), 400, Decimal("70.50"), 2, 2, 2),
        ("desk", "UNKNOWN_SELLER", -130, -170, 40, 2, 2, 3),
    ]


def test_channel_margin(report):
    assert rows(report.read("channel_margin")) == [
        ("desk", 40),
        ("market", Decimal("70.50")),
        ("web", 150),
    ]


def test_funnel_counts_current_statuses_and_handles_empty_stage(report):
    assert rows(
        report.read("funnel"),
        "status",
        "order_count",
        "step_conv_label",
        "total_conv_label",
    ) == [
        ("created", 1, "100.0%", "100.0%"),
        ("paid", 1, "100.0%", "100.0%"),
        ("prod_started", 0, "0.0%", "0.0%"),
        ("shipped", 1, "0.0%", "100.0%"),
        ("delivered", 2, "200.0%", "200.0%"),
    ]


def test_total_conversion_is_null_without_created_orders(example):
    orders_df = get_reported_orders(
        example.records, example.items, ReportWindow(WINDOW.as_of, days=89)
    )
    assert set(
        rows(status_funnel(orders_df), "total_conv_pct", "total_conv_label")
    ) == {(None, None)}


def test_quality_checks_count_and_list_violations(report):
    assert rows(report.read("check_summary")) == [
        (1, "non_positive_qty", 3, False),
        (2, "negative_margin", 2, False),
        (3, "unknown_seller", 2, False),
        (4, "duplicate_external_id", 0, True),
    ]
    assert sorted_rows(report.read("check_violations"), "check_name", "order_id") == [
        *[("negative_margin", order_id) for order_id in (4, 8)],
        *[("non_positive_qty", order_id) for order_id in (6, 8, 9)],
        *[("unknown_seller", order_id) for order_id in (8, 9)],
    ]


def test_duplicate_check_fails_when_deduplication_is_skipped(example):
    joined_df = lines.join_items(
        filter_to_window(example.records, WINDOW), example.items
    )
    export_df = lines.select_export_columns(
        lines.join_sellers(lines.line_margin(joined_df), example.sellers)
    )
    expected = [(key,) for key in "AAABBCCEE"]

    assert (
        sorted_rows(checks.duplicate_external_id(export_df), "external_id") == expected
    )
    violations_df = checks.check_violations(export_df).filter(
        "check_name = 'duplicate_external_id'"
    )
    assert sorted_rows(violations_df, "external_id") == expected
    summary_df = checks.check_summary(
        aggregate_lines_by_order(export_df, *checks.failure_count_aggregates())
    )
    assert rows(summary_df)[-1] == (4, "duplicate_external_id", 9, False)


def test_orphan_check_ignores_null_foreign_keys(example):
    assert rows(
        find_orphan_rows(example.records, example.sellers, "seller_id"), "id"
    ) == [(8,)]
    assert rows(
        find_orphan_rows(example.items, example.records, "order_id"), "order_id"
    ) == [(77,)]


def test_rejects_negative_window_days(spark, example_dir, store):
    with pytest.raises(ValueError, match="negative"):
        run_full_report(spark, example_dir, store.root, WINDOW.as_of, days=-1)


def test_empty_report_is_published_with_warning(example, store, caplog):
    publish_report(store, *example, ReportWindow(date(2030, 1, 1)))
    assert rows(get_report_metrics(store.snapshot())) == [
        ("order_lines", 0, 0),
        ("summary", 0, 0),
        ("channel_margin", 0, 0),
        ("funnel", 5, None),
        ("check_summary", 4, None),
        ("check_violations", 0, 0),
    ]
    assert "the report is empty" in caplog.text


def test_csv_report_rows_match_default_format(example, report, store, caplog):
    publish_report(store, *example, WINDOW, file_format="csv")
    for name in REPORT_TABLES:
        collect_rows = sorted_rows if name == "check_violations" else rows
        assert collect_rows(store.read(name)) == collect_rows(report.read(name))
    assert "check negative_margin failed on 2 lines" in caplog.text


def test_invalid_record_is_quarantined_or_fails_strict_run(spark, store, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {**FILES, "sellers_2.csv": "name,id\nWest,four\n"}
    )
    with pytest.raises(DeliveryRejectedError, match="sellers_2.csv: bad_value"):
        run_full_report(spark, input_dir, store.root, WINDOW.as_of, strict=True)
    assert store.snapshot().version == 0

    metrics_df = run_full_report(spark, input_dir, store.root, WINDOW.as_of)
    assert rows(metrics_df)[0] == ("order_lines", 7, Decimal("260.50"))
    assert rows(store.read("quarantine")) == [
        ("sellers", "sellers_2.csv", 2, "bad_value", "West,four")
    ]


def test_long_multiline_key_is_preserved_and_empty_file_is_rejected(
    spark, store, tmp_path
):
    timestamp = "2025-05-01T00:00:00"
    files = {
        "sellers.csv": "id,name\n",
        "orders.csv": f'{",".join(ORDERS.columns)}\n1,"{LONG_MULTILINE_KEY}",{timestamp},web,,paid,{timestamp},\n',
        "order_items.csv": "order_id,sku,qty,revenue,cost\n1,A,1,2,1\n666,A,1,2,1\n",
    }
    run_full_report(
        spark, write_files(tmp_path / "in", files), store.root, WINDOW.as_of
    )
    with pytest.raises(DeliveryRejectedError, match="orders.csv: no_header"):
        run_full_report(
            spark,
            write_files(tmp_path / "cut", {**files, "orders.csv": ""}),
            store.root,
            WINDOW.as_of,
        )
    assert rows(store.read("order_lines"), "order_id", "external_id") == [
        (1, LONG_MULTILINE_KEY)
    ]


def test_path_based_readers_see_only_latest_report(spark, example, store):
    for window in (WINDOW, ReportWindow(date(2030, 1, 1))):
        publish_report(store, *example, window)
        assert rows(get_report_metrics_from_paths(spark, store.root)) == rows(
            get_report_metrics(store.snapshot())
        )


def test_failed_run_preserves_previous_report_and_can_be_retried(example, store):
    def fail_after_funnel_write(table):
        if table == "funnel":
            raise TimeoutError

    march_window = ReportWindow(WINDOW.as_of, days=31)
    publish_report(store, *example, WINDOW)
    previous_metrics = rows(get_report_metrics(store.snapshot()))
    with pytest.raises(TimeoutError):
        publish_report(
            store, *example, march_window, on_written=fail_after_funnel_write
        )
    assert rows(get_report_metrics(store.snapshot())) == previous_metrics
    assert [failure["error"] for failure in store.failures()] == ["TimeoutError()"]

    publish_report(store, *example, march_window)
    assert rows(store.read("order_lines"), "order_id") == [(13,), (9,), (6,)]
