"""Column expressions for computing and formatting percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginbook.functions.columns import ColumnOrName, as_column


def percent(
    numerator: ColumnOrName, denominator: ColumnOrName, on_zero: float | None = None
) -> Column:
    """Return the ratio as an unrounded percentage, or `on_zero` for a zero denominator or null input."""
    pct = F.try_divide(as_column(numerator).cast("double"), denominator) * 100
    return pct if on_zero is None else F.coalesce(pct, F.lit(float(on_zero)))


def percent_label(pct: ColumnOrName) -> Column:
    """Format a percentage with one decimal (half to even) and no thousands separator, e.g. `3600.0%`."""
    formatted = F.call_function("format_number", as_column(pct), F.lit("0.0"))
    return F.concat(formatted, F.lit("%"))
