"""Test built-in jobs against hand-computed results for twelve order records that cover edge cases."""

import hashlib
from datetime import date

import pytest

from marginbook.queries.catalog import get_all_queries
from tests.builders import make_csv_records, item, record, sorted_rows, write_dataset

SELLER_NAMES = ["Oak", "Oak", " oak\t", "Elm", "Café", "Café"]
DELIVERED = {"status": "delivered"}
UPDATED_DELIVERY_RECORD = record(
    2, "A", change_id=1, updated_at="2025-06-02", delivered_at="2025-06-02", **DELIVERED
)

TABLES = {
    "sellers": [
        {"id": seller_id, "name": name}
        for seller_id, name in enumerate(SELLER_NAMES, start=1)
    ],
    "order_records": [
        record(1, "A", delivered_at="2025-05-10", **DELIVERED),
        record(2, "A", updated_at="2025-06-01", seller_id=None),
        record(3, "B", delivered_at="2025-05-03", **DELIVERED),
        record(
            4,
            "B",
            "2025-05-07",
            delivered_at="2025-05-09",
            channel="shop",
            seller_id=4,
            **DELIVERED,
        ),
        record(5, "C", updated_at="2025-05-02"),
        record(6, "C"),
        record(7, "D", "2025-04-01", seller_id=2),
        record(8, "D", "2025-04-01", seller_id=2),
        record(9, "E", "2025-03-31T23:59:59", delivered_at="2025-04-05", **DELIVERED),
        record(10, "E", "2025-05-07", status="created"),
        record(
            11, "a", "2025-05-08", updated_at="2025-05-07", delivered_at="2025-05-06"
        )
        | {"seller_id": 99, "status": "cancelled"},
        record(12, "F", "2025-07-01", **DELIVERED),
    ],
    "order_items": [
        *map(item, [1, 2, 6, 6, 10, 77]),
        item(1, qty=0, revenue=1, cost=3),
        item(4, revenue=6),
        item(7, revenue=2),
        item(9, revenue=6),
        item(11, revenue=20),
    ],
    "order_updates": [
        UPDATED_DELIVERY_RECORD,
        UPDATED_DELIVERY_RECORD,
        record(5, "C", change_id=3, updated_at="2025-05-02", status="cancelled"),
        record(5, "C", change_id=2, updated_at="2025-05-02", status="shipped"),
        record(
            12, "G", "2025-07-01", change_id=4, updated_at="2025-07-02", **DELIVERED
        ),
        record(
            7,
            "D",
            "2025-04-01",
            change_id=5,
            updated_at="2025-03-31T22:30",
            status="created",
        ),
    ],
    # The data quality issues in these files are synthetic.
    "seller_csv": [
        *make_csv_records(
            "a",
            [
                "id,name",
                "007,x",
                "7,",
                '"",y',
                ",NULL",
                "n/a, ",
                "n/a,z",
                "8,too,wide",
                "8,x",
            ],
        ),
        *make_csv_records("b", ["name,id", "x,7"]),
        *make_csv_records("c", ["id", "8"]),
    ],
}

MARCH, APRIL, MAY = (date(2025, month, 1) for month in (3, 4, 5))

# Job name -> (columns to compare, expected rows in sorted order). An empty string compares all columns.
EXPECTED = {
    "record_priority_rank": (
        "id rn",
        [
            (1, 1),
            (2, 2),
            (3, 2),
            (4, 1),
            (5, 1),
            (6, 2),
            (7, 1),
            (8, 2),
            (10, 1),
            (11, 1),
            (12, 1),
        ],
    ),
    "repeated_external_ids": (
        "id key_records",
        [(record_id, 2) for record_id in range(1, 11)],
    ),
    "lines_for_orders": ("order_id margin", [(1, -2), (1, 4), (7, -4)]),
    "primary_key_violations": ("", [("sellers", 7, 3, 2)]),
    "required_field_violations": (
        "",
        [
            *[
                ("order_items", name, 0, 0)
                for name in ("cost", "order_id", "qty", "revenue", "sku")
            ],
            *[
                ("orders", name, 0, 0)
                for name in "channel date external_id id status updated_at".split()
            ],
            ("sellers", "id", 8, 2),
            ("sellers", "name", 8, 1),
        ],
    ),
    "dedup_decisions": (
        "",
        [
            ("A", 2, 1, 2, "has_delivery", False, True, True),
            ("B", 2, 4, 3, "later_delivery", True, True, False),
            ("C", 2, 5, 6, "later_update", False, False, False),
            ("D", 2, 7, 8, "lower_id", False, False, False),
        ],
    ),
    "margin_reconciliation": (
        "",
        [
            ("orphan", 1, 1, 10, 6, 4),
            ("outside_window", 1, 1, 6, 6, 0),
            ("reported", 6, 5, 49, 33, 16),
            ("superseded", 3, 2, 30, 18, 12),
        ],
    ),
    "winners_without_lines": ("", [("C", 5, 6, 2, 8), ("F", 12, None, 0, 0)]),
    "cutoff_changed_winners": ("", [("E", 10, "created", 9, "delivered", 4)]),
    "winner_change_feed": (
        "",
        [
            ("A", "replaced", 1, "delivered", 2, "delivered"),
            ("C", "revised", 5, "paid", 5, "cancelled"),
            ("F", "removed", 12, "delivered", None, None),
            ("G", "added", None, None, 12, "delivered"),
        ],
    ),
    "status_transition_times": (
        "",
        [("created", "paid", 1, 1, 1.5, 1.5), ("paid", "delivered", 1, 1, 24, 24)],
    ),
    "monthly_seller_growth": (
        "",
        [
            ("Elm", MAY, 0, None, None, 3),
            ("Oak", MARCH, 0, None, None, 1),
            ("Oak", APRIL, -4, 0, None, 1),
            ("Oak", MAY, 2, -4, 150, 2),
            ("UNKNOWN_SELLER", MAY, 14, None, None, 1),
        ],
    ),
    "daily_channel_margin": (
        "",
        [
            ("shop", date(2025, 5, 7), 1, 0, 0, 0),
            ("web", APRIL, 1, -4, -4, -4),
            ("web", MAY, 1, 2, 2, -2),
            ("web", date(2025, 5, 7), 1, 4, 6, 2),
            ("web", date(2025, 5, 8), 1, 14, 18, 16),
        ],
    ),
    "weekly_reached_funnel": (
        "week_start channel stage_pos order_count reached_pct",
        [
            (
                week,
                channel,
                stage,
                int(stage == current_stage),
                100 * (stage <= current_stage),
            )
            for week, channel, current_stage in [
                (date(2025, 3, 31), "web", 2),
                (date(2025, 4, 28), "web", 5),
                (date(2025, 5, 5), "shop", 5),
                (date(2025, 5, 5), "web", 1),
            ]
            for stage in range(1, 6)
        ],
    ),
    "audit_sample": (
        "order_id margin weight",
        [(1, 2, 1), (4, 0, 1), (7, -4, 1), (10, 4, 1), (11, 14, 1)],
    ),
    "seller_name_collisions": (
        "seller_id name_key merged_in_report unique_orders margin",
        [
            (1, "oak", True, 2, 6),
            (2, "oak", True, 1, -4),
            (3, "oak", False, 0, 0),
            (5, "café", False, 0, 0),
            (6, "café", False, 0, 0),
        ],
    ),
    "seller_quality_scorecard": (
        "",
        [
            ("Elm", 1, 0, 0, 0, 0, 0, 0),
            ("Oak", 4, 1, 2, 2, 2, 50, 8),
            ("UNKNOWN_SELLER", 1, 0, 0, 1, 1, 100, 0),
        ],
    ),
    "order_time_checks": (
        "",
        [
            (11, "delivery_before_order", "a"),
            (11, "time_without_delivered", "a"),
            (11, "update_before_order", "a"),
            (12, "delivered_without_time", "F"),
            (12, "future_order", "F"),
        ],
    ),
    "column_profile": (
        "",
        [
            ("order_items", "cost", 11, 0, 2, 10),
            ("order_items", "order_id", 11, 0, 9, 2),
            ("order_items", "qty", 11, 0, 2, 10),
            ("order_items", "revenue", 11, 0, 5, 6),
            ("order_items", "sku", 11, 0, 1, 11),
            ("order_records", "channel", 12, 0, 2, 11),
            ("order_records", "date", 12, 0, 6, 5),
            ("order_records", "delivered_at", 12, 7, 5, 1),
            ("order_records", "external_id", 12, 0, 7, 2),
            ("order_records", "id", 12, 0, 12, 1),
            ("order_records", "seller_id", 12, 1, 4, 7),
            ("order_records", "status", 12, 0, 4, 5),
            ("order_records", "updated_at", 12, 0, 7, 3),
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("hand-worked"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, data_dir, name):
    columns, expected = EXPECTED[name]
    assert (
        sorted_rows(get_all_queries()[name].run(spark, data_dir), *columns.split())
        == expected
    )


def test_large_stratum_is_sampled_by_hash_and_reweighted(spark, tmp_path):
    keys = [f"ключ {n}" for n in range(30)]
    tables = {
        "order_records": list(map(record, range(30), keys)),
        "order_items": list(map(item, range(30))),
    }
    sample_df = get_all_queries()["audit_sample"].run(
        spark, write_dataset(tmp_path, tables)
    )
    expected_keys = sorted(
        keys, key=lambda key: hashlib.sha256(key.encode()).hexdigest()
    )[:25]
    assert sorted_rows(sample_df, "external_id", "weight") == [
        (key, 1.2) for key in sorted(expected_keys)
    ]
