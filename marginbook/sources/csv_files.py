"""Read CSV files as numbered raw records.

Spark's CSV reader is unsuitable for record-level validation: it assumes the same column order in
all files, skips empty records, does not report a record's position, and reads each file in a single
task in multiline mode. Files are therefore read as text, which is splittable at any line boundary.

The first pass collects only metadata: line counts per split, headers and the positions of lines
with an unpaired quote. The second pass uses it to assign line numbers, and the few multiline
records are reassembled with a join. The record text itself is never materialized.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from marginbook.functions.csv_fields import (
    ends_inside_quotes,
    closes_quoted_field,
    has_unpaired_quote,
)
from marginbook.operators.ordered import over_preceding, add_running_aggregates
from marginbook.operators.skew import lookup_join
from marginbook.runtime.filesystem import FileSystem, literal
from marginbook.runtime.scratch import stage, pin_partitions

# Chunk size for generating the line numbers of a long multiline record.
_LISTED_LINES = 4096


@dataclass(frozen=True)
class CsvFiles:
    """The raw content of a set of CSV files.

    Both DataFrames have the columns `file_name`, `record_no` and `record_text`. `records` holds every
    record. `headers` holds the first record of each file, with null text if the file is empty.
    """

    headers: DataFrame
    records: DataFrame


def from_record_table(records: DataFrame) -> CsvFiles:
    """Build `CsvFiles` from a table with one row per raw CSV record."""
    headers = records.groupBy("file_name").agg(
        F.expr("min(record_no) AS record_no"),
        F.expr("min_by(record_text, record_no) AS record_text"),
    )
    return CsvFiles(headers, records)


def read_csv_files(
    spark: SparkSession, folder: str, prefix: str | None = None
) -> CsvFiles:
    """Recursively read the UTF-8 files under `folder`, optionally filtering top-level entries by `prefix`."""
    paths = [folder]
    if prefix is not None:
        paths = [
            f"{folder}/{name}"
            for name in FileSystem(spark, folder).names(folder, f"{prefix}*")
        ]
    lines = read_text_lines(spark.read, paths)
    files = from_lines(lines, folder)
    # Empty files produce no rows, so they appear only in the file listing.
    listing = spark.createDataFrame(
        pa.table({"file_path": pa.array(lines.inputFiles(), pa.string())})
    )
    file_names = listing.select(_relative_name(spark, folder).alias("file_name"))
    return CsvFiles(
        lookup_join(file_names, files.headers, "file_name", "left"), files.records
    )


def read_text_lines(
    reader: DataFrameReader | DataStreamReader, path: str | list[str]
) -> DataFrame:
    """Read the text lines under `path`, each with its file path and the start offset of its input split."""
    escaped_path = literal(path) if isinstance(path, str) else list(map(literal, path))
    lines = reader.schema("value string").text(
        escaped_path, lineSep="\n", recursiveFileLookup=True
    )
    return lines.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        "value AS record_text",
    )


def from_lines(lines: DataFrame, folder: str) -> CsvFiles:
    """Assemble CSV records from the output of `read_text_lines`.

    File names are relative to `folder`, and `record_no` is the line number on which a record starts.
    """
    indexed_lines = pin_partitions(lines).withColumn(
        "place", F.monotonically_increasing_id()
    )
    scan_metadata = stage(_scan_record_boundaries(indexed_lines), "csv-notes")
    splits = stage(_compute_split_offsets(scan_metadata, folder), "csv-splits")

    def assign_line_numbers(df: DataFrame, *columns: str) -> DataFrame:
        with_offsets = lookup_join(
            df, splits.drop("header"), ["file_path", "split_start"]
        )
        return with_offsets.selectExpr(
            "file_name", "place + line_shift AS record_no", *columns
        )

    join_keys = ["file_name", "record_no"]
    numbered_lines = assign_line_numbers(indexed_lines, "record_text")
    headers = splits.filter("split_start = 0").selectExpr(
        "file_name", "1L AS record_no", "header AS record_text"
    )
    quote_boundaries = scan_metadata.filter("can_open IS NOT NULL")
    if quote_boundaries.isEmpty():
        return CsvFiles(headers, numbered_lines)

    multiline_index = stage(
        _find_multiline_record_lines(
            assign_line_numbers(quote_boundaries, "can_open", "can_close")
        ),
        "spanned-lines",
    )
    sorted_lines_expr = (
        "sort_array(collect_list(struct(record_no, record_text))).record_text"
    )
    multiline_records = (
        lookup_join(numbered_lines, multiline_index, join_keys)
        .groupBy("file_name", "first_line")
        .agg(F.expr(rf"array_join({sorted_lines_expr}, '\n')"))
    )
    return CsvFiles(
        headers,
        lookup_join(numbered_lines, multiline_index, join_keys, "left_anti").union(
            multiline_records
        ),
    )


def _scan_record_boundaries(indexed_lines: DataFrame) -> DataFrame:
    """Summarize each split as one row per quote boundary or header candidate, plus one for all other lines.

    A quote boundary (`edge`) is a line with an unpaired quote. Only these lines can start or end a
    multiline record.
    """
    is_boundary = has_unpaired_quote("record_text")
    # Column names never contain a digit, whereas every valid record does.
    is_header_candidate = (F.col("split_start") == 0) & ~F.col("record_text").rlike(
        "[0-9]"
    )
    return indexed_lines.groupBy(
        "file_path",
        "split_start",
        F.when(is_header_candidate, F.col("record_text")).alias("header"),
        F.when(is_boundary, F.col("place")).alias("edge"),
        F.when(is_boundary, ends_inside_quotes("record_text")).alias("can_open"),
        F.when(is_boundary, closes_quoted_field("record_text")).alias("can_close"),
    ).agg(F.expr("min(place) AS place"), F.expr("count(*) AS lines"))


def _compute_split_offsets(scan_metadata: DataFrame, folder: str) -> DataFrame:
    """Compute each split's `line_shift`, the offset from row IDs (`place`) to line numbers.

    `header` holds the split's first line if it is a header candidate, and is empty otherwise.
    """
    splits = scan_metadata.groupBy("file_path", "split_start").agg(
        F.expr("min(place) AS first_place"),
        F.expr("sum(lines) AS lines"),
        F.expr("coalesce(min_by(header, place), '') AS header"),
    )
    last_line_expr = "sum(lines) OVER (PARTITION BY file_path ORDER BY split_start)"
    return splits.select(
        "file_path",
        "split_start",
        "header",
        F.expr(f"{last_line_expr} - lines + 1 - first_place AS line_shift"),
        _relative_name(scan_metadata.sparkSession, folder).alias("file_name"),
    )


def _relative_name(spark: SparkSession, folder: str) -> Column:
    depth = FileSystem(spark, folder).depth(folder)
    encoded_path = F.regexp_replace(
        "file_path", f"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{depth}}}/", ""
    )
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def _find_multiline_record_lines(quote_boundaries: DataFrame) -> DataFrame:
    """Map each line of a multiline record to the record's `first_line`.

    A multiline record runs from a quote boundary that opens a field to the next boundary, provided
    that one can close it. A stray quote, as in `72" wide`, therefore does not affect later records.
    """
    order_by = ["record_no"]
    numbered_boundaries = add_running_aggregates(
        quote_boundaries,
        "file_name",
        order_by,
        edge_no=over_preceding("sum", "1"),
        first_line=over_preceding("max", "record_no"),
    ).fillna({"edge_no": 0})
    # Boundaries that can both open and close a field alternate, starting from the last one with no open field.
    parity_reset_expr = "CASE WHEN NOT can_open THEN edge_no + 1 WHEN NOT can_close THEN edge_no ELSE 0 END"
    return (
        add_running_aggregates(
            numbered_boundaries,
            "file_name",
            order_by,
            fresh_start=over_preceding("max", parity_reset_expr),
        )
        .filter("can_close AND getbit(edge_no - fresh_start, 0) = 1")
        .selectExpr(
            "*", f"explode(sequence(first_line, record_no, {_LISTED_LINES})) AS listed"
        )
        .selectExpr(
            "file_name",
            "first_line",
            f"explode(sequence(listed, least(listed + {_LISTED_LINES - 1}, record_no))) AS record_no",
        )
    )
