"""Test analytics boundary conditions on examples small enough to check by hand."""

from datetime import date

import pytest

from marginbook.analytics import fulfilment, margins, products, quality
from marginbook.operators.lines import get_winner_lines
from marginbook.schemas import ORDER_ITEMS, ORDERS
from tests.builders import make_df, item, record, rows, sorted_rows


def make_latest_order_lines(spark, records, items):
    return get_winner_lines(
        make_df(spark, ORDERS, records), make_df(spark, ORDER_ITEMS, items), window=None
    )


def test_margin_bridge_effects_sum_to_total_change(spark):
    records = [record(1, "May", "2025-05-31"), record(2, "June", "2025-06-01")]
    items = [
        item(1, "kept", 2, 20, 12),
        item(2, "kept", 3, 36, 21),
        item(1, "gone", 1, 9, 2),
        item(2, "new"),
    ]
    bridge = margins.margin_bridge(
        make_latest_order_lines(spark, records, items), date(2025, 6, 30)
    )
    assert rows(bridge, "prev_margin", "margin") == [(15, 19)]
    assert rows(
        bridge, "volume_effect", "price_effect", "cost_effect", "range_effect"
    ) == [(4, 6, -3, -3)]


def test_delivery_curve_right_censors_open_orders(spark):
    records = [
        record(1, "quick", "2025-06-01", delivered_at="2025-06-03"),
        record(2, "slow", "2025-06-01", delivered_at="2025-06-11"),
        record(3, "open for 5 days", "2025-06-25"),
        record(4, "open for 29 days", "2025-06-01"),
        record(5, "cancelled", "2025-06-01", status="cancelled"),
    ]
    curve = fulfilment.delivery_curve(
        make_df(spark, ORDERS, records), date(2025, 6, 30)
    )
    assert sorted_rows(curve, "days", "waiting", "delivered_pct") == [
        (2, 4, 25),
        (10, 2, 62.5),
    ]


def test_backlog_excludes_order_from_its_close_date(spark):
    records = [
        record(1, "old", "2024-01-01", delivered_at="2025-05-02T23:59"),
        record(2, "never closes", "2025-05-03T23:59"),
        record(
            3,
            "closed before it opened",
            "2025-05-02",
            status="cancelled",
            updated_at="2025-05-01",
        ),
    ]
    tables = make_df(spark, ORDERS, records), make_df(
        spark, ORDER_ITEMS, [item(1), item(3)]
    )
    backlog = fulfilment.daily_open_backlog(*tables, date(2025, 5, 1), date(2025, 5, 3))
    assert [row[2:] for row in sorted_rows(backlog)] == [(1, 10), (0, 0), (1, 0)]


def test_abc_class_ends_at_cumulative_share_threshold(spark):
    margins_by_sku = {"a": 80, "b": 15, "c": 5, "d": 0, "e": -50}
    items = [
        item(1, sku, revenue=margin, cost=0) for sku, margin in margins_by_sku.items()
    ]
    classes = products.sku_abc_classes(
        make_latest_order_lines(spark, [record(1, "A")], items)
    )
    assert [row[3:] for row in sorted_rows(classes)] == [
        (80, "A"),
        (95, "B"),
        (100, "C"),
        *[(None, "N")] * 2,
    ]


def test_price_at_exactly_half_or_twice_median_is_not_outlier(spark):
    prices = [10] * 6 + ["4.99", 5, 20, "20.01"]
    items = [item(1, revenue=price) for price in prices] + [
        item(1, "rare", revenue=p) for p in prices[1:]
    ]
    outliers = quality.unit_price_outliers(make_df(spark, ORDER_ITEMS, items))
    assert [
        (sku, str(price)) for sku, price in sorted_rows(outliers, "sku", "unit_price")
    ] == [
        ("A-1", "4.99"),
        ("A-1", "20.01"),
    ]


def test_lateness_is_measured_against_all_channels(spark):
    records = [
        record(1, "first", "2025-05-02T12:00", channel="shop"),
        record(2**50, "an hour late", "2025-05-02T11:00"),
        record(2**60, "a second more", "2025-05-02T10:59:59"),
    ]
    assert sorted_rows(quality.late_record_audit(make_df(spark, ORDERS, records))) == [
        ("shop", "on_time", 1, pytest.approx(100)),
        ("web", "within_day", 1, pytest.approx(50)),
        ("web", "within_hour", 1, pytest.approx(50)),
    ]
