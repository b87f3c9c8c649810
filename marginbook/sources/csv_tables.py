"""Parse raw CSV records into typed rows that match a table's schema.

Fields are mapped to columns using each file's own header. A record is rejected with the first of
the `REJECT_REASONS` that applies, which is recorded in the `reason` column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.csv_fields import (
    split_fields,
    parse_typed_value,
    strip_trailing_cr,
)
from marginbook.operators.skew import lookup_join
from marginbook.runtime.scratch import stage_if_large
from marginbook.schemas import Table
from marginbook.sources.csv_files import CsvFiles

REJECT_REASONS = (
    "bad_header",
    "wrong_width",
    "missing_value",
    "bad_value",
    "duplicate_id",
)

PROVENANCE_COLUMNS = ("file_name", "record_no", "record_text")


def parse_file_layouts(files: CsvFiles, table: Table) -> DataFrame:
    """Parse each file's header into its `width`, the `positions` of the table's columns, and `header_ok`.

    A header is invalid if it has an unknown or duplicate column name, lacks a required column, or is
    missing (`has_header` is false). A leading byte-order mark is ignored.
    """
    known_columns, required_columns = (
        "array({})".format(", ".join(f"'{name}'" for name in names))
        for names in (table.columns, table.required)
    )
    layouts = (
        files.headers.withColumn("has_header", F.isnotnull("record_text"))
        .withColumn(
            "record_text",
            F.regexp_replace(F.coalesce("record_text", F.lit("")), "^\ufeff", ""),
        )
        .withColumn("record_text", strip_trailing_cr("record_text"))
        .withColumn("names", split_fields("record_text"))
        .selectExpr(
            "file_name",
            "has_header",
            "record_no AS header_no",
            "size(names) AS width",
            f"transform({known_columns}, name -> CAST(array_position(names, name) AS int)) AS positions",
            f"size(array_intersect(names, {known_columns})) = size(names)"
            f" AND size(array_except({required_columns}, names)) = 0 AS header_ok",
        )
    )
    return stage_if_large(layouts, "csv-layouts")


def parse_fields(records: DataFrame, layouts: DataFrame, table: Table) -> DataFrame:
    """Split each data record into string fields, with its `PROVENANCE_COLUMNS` and any structural error."""
    split_records = (
        lookup_join(records, layouts, "file_name")
        .filter("record_no != header_no")
        .withColumn("record_text", strip_trailing_cr("record_text"))
        # Using a generator (explode) evaluates the split once, instead of in every filter on a field.
        .withColumn("fields", F.explode(F.array(split_fields("record_text"))))
    )
    return split_records.selectExpr(
        *PROVENANCE_COLUMNS,
        """CASE WHEN NOT header_ok THEN 'bad_header'
                WHEN size(fields) != width THEN 'wrong_width' END AS reason""",
        *[
            f"nullif(get(fields, positions[{i}] - 1), '') AS {name}"
            for i, name in enumerate(table.columns)
        ],
    )


def scan_csv(files: CsvFiles, table: Table) -> DataFrame:
    """Return `file_name` and the string fields of each record with a valid header and field count."""
    parsed = parse_fields(files.records, parse_file_layouts(files, table), table)
    return parsed.filter("reason IS NULL").select("file_name", *table.columns)


def cast_to_schema(raw_df: DataFrame, table: Table) -> DataFrame:
    """Cast the table's string columns to their declared types, and flag rows that cannot be loaded.

    An invalid field becomes null and the others keep their values. `bad_columns` lists the
    invalid fields and the empty required ones, and `rejected` is true if there are any.
    """
    typed_df = raw_df.withColumns(
        {
            f"_{field.name}": parse_typed_value(field.name, field.dataType)
            for field in table.schema
        }
    )
    bad_column_exprs = []
    for field in table.schema:
        null_guard = f" AND {field.name} IS NOT NULL" if field.nullable else ""
        bad_column_exprs.append(
            f"CASE WHEN _{field.name} IS NULL{null_guard} THEN '{field.name}' END"
        )
    return typed_df.selectExpr(
        *[
            f"_{name} AS {name}" if name in table.columns else name
            for name in raw_df.columns
        ],
        f"concat_ws(',', {', '.join(bad_column_exprs)}) AS bad_columns",
    ).selectExpr(*raw_df.columns, "bad_columns != '' AS rejected", "bad_columns")


def validate_records(records: DataFrame, layouts: DataFrame, table: Table) -> DataFrame:
    """Return every data record with typed values and its first row-level reject reason, if any."""
    missing_required_expr = " OR ".join(f"{name} IS NULL" for name in table.required)
    parsed = parse_fields(records, layouts, table).withColumn(
        "lacks_value", F.expr(missing_required_expr)
    )
    return cast_to_schema(parsed, table).selectExpr(
        *PROVENANCE_COLUMNS,
        """CASE WHEN reason IS NOT NULL THEN reason
                WHEN lacks_value THEN 'missing_value'
                WHEN rejected OR NOT is_valid_utf8(record_text) THEN 'bad_value' END AS reason""",
        *table.columns,
    )
