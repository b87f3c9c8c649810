"""Test that approximate jobs stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from marginbook.queries import fulfilment, margins, products
from marginbook.queries import sql_parts as sql
from tests.builders import rows
from tests.comparison import connect_duckdb


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, sample_data, awkward_dir, empty_dir):
    return {
        "sample": str(sample_data / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def test_distinct_orders(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT channel, date_trunc('month', date)::DATE AS month, count(*), count(DISTINCT external_id)
           FROM order_records GROUP BY ROLLUP (channel, month)"""
    )
    expected = {
        (channel, month): counts for channel, month, *counts in exact.fetchall()
    }
    for grain, channel, month, records, estimate in rows(
        fulfilment.approx_distinct_orders(spark, data_dir)
    ):
        exact_records, exact_orders = expected.pop((channel, month))
        assert grain == (
            "channel_month" if month else "total" if channel is None else "channel"
        )
        assert records == exact_records
        assert abs(estimate - exact_orders) <= max(2, 0.05 * exact_orders)
    assert not expected


def test_margin_quantiles(spark, data_dir):
    query = f"WITH {sql.LINES_CTES} SELECT channel, list(margin ORDER BY margin) FROM lines GROUP BY ALL"
    sorted_margins = dict(connect_duckdb(data_dir).sql(query).fetchall())
    result = rows(margins.approx_margin_quantiles(spark, data_dir))
    assert len(result) == 7 * len(sorted_margins)
    for channel, pct, line_count, margin in result:
        min_rank = bisect_left(sorted_margins[channel], margin) + 1
        max_rank = bisect_right(sorted_margins[channel], margin)
        tolerance = line_count / 1000 + 1
        assert line_count == len(sorted_margins[channel]) and min_rank <= max_rank
        assert min_rank - tolerance <= line_count * pct / 100 <= max_rank + tolerance


def test_frequent_skus(spark, data_dir):
    counts = dict(
        connect_duckdb(data_dir)
        .sql("SELECT sku, count(*) FROM order_items GROUP BY ALL")
        .fetchall()
    )
    line_count = sum(counts.values())
    result = rows(products.approx_frequent_skus(spark, data_dir))
    assert {sku for sku in counts if counts[sku] >= 0.005 * line_count} <= {
        sku for sku, _, _ in result
    }
    for sku, estimate, total in result:
        assert total == line_count and counts[sku] >= 0.004 * line_count
        assert abs(estimate - counts[sku]) <= line_count / 1000
