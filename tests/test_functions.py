"""Test column expressions against plain Python equivalents."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
from pyspark.sql import functions as F

from marginbook.functions import money, ratios, text, times
from tests.builders import make_df_from_columns, rows


def evaluate(spark, expression, **columns):
    return [
        value
        for (value,) in rows(make_df_from_columns(spark, **columns).select(expression))
    ]


def test_percent_handles_zero_denominator(spark):
    amounts = {"part": [1, 1], "whole": [4, 0]}
    assert evaluate(spark, ratios.percent("part", "whole"), **amounts) == [25, None]
    assert evaluate(spark, ratios.percent("part", "whole", on_zero=0), **amounts) == [
        25,
        0,
    ]


def test_percent_label_rounding_matches_python_float_formatting(spark):
    pairs = [
        (part, whole)
        for part in range(400)
        for whole in (2, 3, 16, 80, 400, 2000, 20_000, 10**9)
    ]
    parts, wholes = zip(*pairs, strict=True)
    labels = evaluate(
        spark,
        ratios.percent_label(ratios.percent("part", "whole")),
        part=parts,
        whole=wholes,
    )
    assert labels == [f"{part / whole * 100:.1f}%" for part, whole in pairs]


def test_unit_price_rounds_half_away_from_zero(spark):
    amounts = [
        "0.05",
        "-0.05",
        "0.01",
        "100.01",
        "0",
        "9999999999999999.99",
        "-9999999999999999.99",
    ]
    pairs = [
        (Decimal(amount), qty)
        for amount in amounts
        for qty in (1, 2, 3, -2, 10, 2**63 - 1)
    ]
    revenue, qty = zip(*pairs, (Decimal(1), 0), strict=True)
    prices = evaluate(
        spark,
        money.unit_price("revenue", "qty"),
        revenue=pa.array(revenue, pa.decimal128(18, 2)),
        qty=qty,
    )
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        assert prices == [
            *[(amount / units).quantize(Decimal("0.01")) for amount, units in pairs],
            None,
        ]


def test_round_money_rounds_half_to_even(spark):
    rounded = evaluate(
        spark, money.round_money("amount"), amount=[Decimal("0.125"), Decimal("0.135")]
    )
    assert rounded == [Decimal("0.12"), Decimal("0.14")]


def test_time_functions_ignore_session_timezone_dst_gap(spark):
    result = spark.sql(
        "SELECT TIMESTAMP_NTZ '2025-03-09 02:30:05.999999' AS time"
    ).select(
        times.format_iso_seconds("time"),
        times.hour_start("time"),
        times.week_start("time"),
        times.month_start("time"),
        times.seconds_between("time", times.start_of_day(date(2025, 3, 9))),
    )
    expected = (
        "2025-03-09T02:30:05",
        datetime(2025, 3, 9, 2),
        date(2025, 3, 3),
        date(2025, 3, 1),
    )
    assert rows(result) == [(*expected, Decimal("-9005.999999"))]


def test_sku_category(spark):
    categories = {
        "bed-1-x": "BED",
        " rug -2": "RUG",
        "éß-1": "éß",
        "BED1": "UNKNOWN",
        " -1": "UNKNOWN",
    }
    assert evaluate(spark, text.sku_category("sku"), sku=list(categories)) == list(
        categories.values()
    )


def test_normalize_name(spark):
    names = ["Décor  Ltd", " DÉCOR\r\n\tltd "]
    assert evaluate(spark, text.normalize_name("name"), name=names) == ["décor ltd"] * 2


def test_labels_skip_false_and_null_conditions(spark):
    conditions = {"positive": F.col("n") > 0, "large": F.col("n") > 9}
    numbers = [10, 1, None]
    labels = evaluate(spark, text.matching_labels(conditions), n=numbers)
    assert labels == [["positive", "large"], ["positive"], []]
    assert evaluate(spark, text.first_matching_label(conditions), n=numbers) == [
        "positive",
        "positive",
        None,
    ]
