"""Exact monetary arithmetic. Sums use decimals, so results do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginbook.functions.columns import ColumnOrName
from marginbook.schemas import MONEY, MONEY_TOTAL

TOTAL_TYPE = MONEY_TOTAL.simpleString()


def total(amount: str, alias: str | None = None) -> Column:
    """Sum a money column or SQL expression, returning 0 if there are no non-null values."""
    return F.expr(
        f"CAST(coalesce(sum({amount}), 0) AS {TOTAL_TYPE}) AS {alias or amount}"
    )


def round_money(amount: ColumnOrName) -> Column:
    """Round an amount to cents (half to even) and cast it to the type used for reported totals."""
    return F.bround(amount, 2).cast(TOTAL_TYPE)


def unit_price(amount: str, qty: str) -> Column:
    """Divide a line total by `qty`, rounding to cents (half away from zero). Return null if `qty` is 0."""
    # Integer division on cents gives the same result as decimal division at a third of the cost.
    cents = f"bigint({amount} * 100)"
    units = f"nullif({qty}, 0)"
    rounded_cents = f"2 * {cents} DIV {units} - {cents} DIV {units}"
    return F.expr(f"CAST({rounded_cents} AS decimal(18,0)) * 0.01").cast(MONEY)
