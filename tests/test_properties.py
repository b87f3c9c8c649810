"""Property-based tests for invariants that must hold for any input."""

from collections import Counter
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from marginbook.operators import checks, summary
from marginbook.operators.dedup import select_winners
from marginbook.operators.lines import order_lines
from marginbook.queries.defaults import WINDOW
from marginbook.schemas import ORDER_ITEMS, ORDERS, SELLERS
from tests.builders import make_df, item, record, rows, sorted_rows

property_test_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)

timestamps = st.sampled_from(
    ["2025-03-31T23:59:59", "2025-04-01", "2025-05-01", "2025-08-01"]
)
amounts = st.decimals(-50, 50, places=2)
items = st.lists(
    st.builds(
        item, st.integers(0, 9), st.just("A-1"), st.integers(-1, 2), amounts, amounts
    )
)


@st.composite
def records(draw):
    return [
        record(
            record_id,
            draw(st.sampled_from(["A", "a", ""])),
            draw(timestamps),
            channel=draw(st.sampled_from(["web", "shop"])),
            seller_id=draw(st.sampled_from([1, 2, None])),
            updated_at=draw(timestamps),
            delivered_at=draw(st.none() | timestamps),
        )
        for record_id in draw(st.permutations(range(9)))
    ]


@property_test_settings
@given(records())
def test_deduplication_follows_priority_for_any_input_order_and_is_idempotent(
    spark, records
):
    recent_records = [row for row in records if row["date"].date() >= WINDOW.cutoff]
    by_priority = sorted(
        recent_records,
        key=lambda r: (r["delivered_at"] or datetime.min, r["updated_at"], -r["id"]),
    )
    expected = sorted({row["external_id"]: row["id"] for row in by_priority}.items())

    deduplicated_df = select_winners(make_df(spark, ORDERS, records), WINDOW)
    assert sorted_rows(deduplicated_df, "external_id", "id") == expected
    assert (
        sorted_rows(select_winners(deduplicated_df, WINDOW), "external_id", "id")
        == expected
    )


@property_test_settings
@given(records(), items)
def test_report_tables_reconcile(spark, records, items):
    sellers_df = make_df(spark, SELLERS, [{"id": 1, "name": "North"}])
    lines_df = order_lines(
        make_df(spark, ORDERS, records),
        make_df(spark, ORDER_ITEMS, items),
        sellers_df,
        WINDOW,
    )
    lines_df = spark.createDataFrame(lines_df.toArrow(), lines_df.schema)
    orders_df = summary.aggregate_lines_by_order(
        lines_df, *checks.failure_count_aggregates()
    )

    tables = (
        lines_df,
        summary.build_seller_summary(orders_df),
        summary.channel_margin(orders_df),
    )
    assert (
        len({sum(margin for (margin,) in rows(table, "margin")) for table in tables})
        == 1
    )
    violation_counts = Counter(
        dict(rows(checks.check_summary(orders_df), "check_name", "violations"))
    )
    assert violation_counts == Counter(
        name for (name,) in rows(checks.check_violations(lines_df), "check_name")
    )
