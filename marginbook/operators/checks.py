"""The report's four data-quality checks.

Violations are counted per line, and a line may fail several checks. A failed check never fails the
run. The duplicate check is a post-condition: it fails only if deduplication was skipped or faulty.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions.text import matching_labels
from marginbook.operators.skew import lookup_join, semi_join
from marginbook.runtime.scratch import stage_if_large
from marginbook.schemas import UNKNOWN_SELLER

# Map each check name to the SQL predicate that matches failing lines.
AMOUNT_CHECKS = {"non_positive_qty": "qty <= 0", "negative_margin": "revenue < cost"}
LINE_CHECKS = {**AMOUNT_CHECKS, "unknown_seller": f"seller = '{UNKNOWN_SELLER}'"}
DUPLICATE_CHECK = "duplicate_external_id"

_DUPLICATE_KEY_CONDITION = "min(order_id) != max(order_id)"


def non_positive_qty(lines: DataFrame) -> DataFrame:
    """Return lines with a quantity of zero or less."""
    return lines.filter(LINE_CHECKS["non_positive_qty"])


def negative_margin(lines: DataFrame) -> DataFrame:
    """Return lines sold below cost. A margin of zero passes."""
    return lines.filter(LINE_CHECKS["negative_margin"])


def unknown_seller(lines: DataFrame) -> DataFrame:
    """Return lines whose seller is missing or not in the sellers table."""
    return lines.filter(LINE_CHECKS["unknown_seller"])


def find_duplicate_external_ids(df: DataFrame) -> DataFrame:
    """Return the `external_id` values that map to more than one `order_id` in lines or orders."""
    keys = df.groupBy("external_id").agg(
        F.expr(f"{_DUPLICATE_KEY_CONDITION} AS key_is_shared")
    )
    return keys.filter("key_is_shared")


def duplicate_external_id(df: DataFrame) -> DataFrame:
    """Return the lines or orders whose `external_id` is shared with another order."""
    return semi_join(df, find_duplicate_external_ids(df), "external_id")


def explode_failed_checks(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Emit each row once per SQL predicate in `checks` that it matches, prepending `check_name`."""
    failed_checks = matching_labels(
        {name: F.expr(condition) for name, condition in checks.items()}
    )
    failing_rows = df.filter(
        " OR ".join(f"({condition})" for condition in checks.values())
    )
    return failing_rows.select(F.explode(failed_checks).alias("check_name"), "*")


def failure_count_aggregates() -> list[Column]:
    """Return one aggregate per amount check that counts failing lines, aliased to the check name."""
    return [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in AMOUNT_CHECKS.items()
    ]


def check_summary(orders: DataFrame) -> DataFrame:
    """Return the failing line count and a pass flag for every check, even for empty input.

    `orders` has one row per order, with its seller, `items_count` and `failure_count_aggregates`.
    """
    count_exprs = {
        **{name: f"sum({name})" for name in AMOUNT_CHECKS},
        "unknown_seller": f"sum(if({LINE_CHECKS['unknown_seller']}, items_count, 0))",
        DUPLICATE_CHECK: f"if({_DUPLICATE_KEY_CONDITION}, sum(items_count), 0)",
    }
    counts_by_key = orders.groupBy("external_id").agg(
        *[F.expr(f"{expression} AS {name}") for name, expression in count_exprs.items()]
    )
    summary_structs = ", ".join(
        f"struct({position} AS check_pos, '{name}' AS check_name,"
        f" coalesce(sum({name}), 0) AS violations)"
        for position, name in enumerate(count_exprs, start=1)
    )
    return (
        counts_by_key.selectExpr(f"array({summary_structs}) AS checks")
        .selectExpr("inline(checks)")
        .selectExpr("*", "violations = 0 AS passed")
    )


def check_violations(lines: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """Return failing lines with all of their columns, once per failed check.

    If the lines' distinct `order_id` and `external_id` pairs are already available, pass them as
    `orders` to avoid an extra scan of `lines` for the duplicate check.
    """
    duplicate_keys = stage_if_large(
        find_duplicate_external_ids(lines if orders is None else orders), "shared-keys"
    )
    flagged = lookup_join(lines, duplicate_keys, "external_id", "left")
    failures = explode_failed_checks(
        flagged, {**LINE_CHECKS, DUPLICATE_CHECK: "key_is_shared"}
    )
    return failures.select("check_name", *lines.columns)
