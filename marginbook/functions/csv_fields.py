"""Column expressions for parsing a CSV record into typed values.

Fields are comma-separated. A double-quoted field may contain commas, line breaks and escaped
(doubled) quotes. Backslashes are literal, whitespace is not trimmed, and an empty field is null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = '[^"]*+(?:""[^"]*+)*+'
_FIELD_AND_COMMA = f'("{_QUOTED_CONTENT}"|[^,]*+),'
_ENDS_INSIDE_QUOTES = (
    rf'\A(?:(?:"{_QUOTED_CONTENT}"|(?!")[^,]*+),)*+"{_QUOTED_CONTENT}\z'
)
_CLOSES_QUOTED_FIELD = rf'\A{_QUOTED_CONTENT}"(?:,|\r?\z)'

# Valid formats per type. A cast alone would also accept ` 7`, `1e3` or a time zone offset.
_TYPE_PATTERNS = {
    LongType: r"-?[0-9]++",
    DecimalType: r"-?[0-9]++(?:\.[0-9]++)?",
    TimestampNTZType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def strip_trailing_cr(col_name: str) -> Column:
    """Remove a single trailing carriage return, if present."""
    return F.expr(
        rf"if(endswith({col_name}, '\r'), left({col_name}, length({col_name}) - 1), {col_name})"
    )


def split_fields(col_name: str) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    unquoted = """if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    raw_fields = f"regexp_extract_all({col_name} || ',', r'{_FIELD_AND_COMMA}')"
    return F.expr(
        f"""if(contains({col_name}, '"'), transform({raw_fields}, field -> {unquoted}), split({col_name}, ','))"""
    )


def parse_typed_value(col_name: str, data_type: DataType) -> Column:
    """Cast a string column to `data_type`, returning null for malformed values."""
    if isinstance(data_type, StringType):
        return F.col(col_name)
    pattern = rf"\A{_TYPE_PATTERNS[type(data_type)]}\z"
    cast_expr = f"try_cast({col_name} AS {data_type.simpleString()})"
    return F.expr(f"CASE WHEN {col_name} RLIKE r'{pattern}' THEN {cast_expr} END")


def has_unpaired_quote(col_name: str) -> Column:
    """Check whether a line has an odd quote count, as the first and last lines of a multi-line record do."""
    quote_count = (
        f"""octet_length({col_name}) - octet_length(replace({col_name}, '"', ''))"""
    )
    return F.expr(f"""contains({col_name}, '"') AND getbit({quote_count}, 0) = 1""")


def ends_inside_quotes(col_name: str) -> Column:
    """Check whether a line, parsed as the start of a record, ends in an unterminated quoted field."""
    return F.col(col_name).rlike(_ENDS_INSIDE_QUOTES)


def closes_quoted_field(col_name: str) -> Column:
    """Check whether a line, parsed as the continuation of a quoted field, closes that field properly."""
    return F.col(col_name).rlike(_CLOSES_QUOTED_FIELD)
