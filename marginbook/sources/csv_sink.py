"""Write CSV files in the format expected by the loader."""

from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampNTZType

from marginbook.functions.times import format_iso_seconds

# Spark's defaults would escape quotes with a backslash, trim whitespace and quote empty strings.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Reader options for files written by `write_csv`, which all share the same column order.
READ_BACK_OPTIONS = {**_DIALECT, "multiLine": True, "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new folder of UTF-8 CSV files, each with a header row.

    Timestamps have second precision and no time zone. Nulls and empty strings are written as empty
    fields, and a field is quoted only if it contains a comma, a quote or a line break.
    """
    formatted_timestamps = {
        field.name: format_iso_seconds(field.name)
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType)
    }
    df.withColumns(formatted_timestamps).write.options(**_DIALECT, emptyValue="").csv(
        path
    )
