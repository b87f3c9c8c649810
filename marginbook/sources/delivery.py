"""Split a delivery of CSV files for the input tables into valid and rejected records."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.operators.combine import union_with_labels
from marginbook.operators.constraints import find_primary_key_violations
from marginbook.operators.skew import lookup_join
from marginbook.runtime.filesystem import FileSystem
from marginbook.runtime.scratch import stage_if_large, stage
from marginbook.runtime.session import run_concurrently
from marginbook.schemas import INPUT_TABLES, Table
from marginbook.sources.csv_files import CsvFiles, read_csv_files
from marginbook.sources.csv_tables import parse_file_layouts, validate_records


class DeliveryRejectedError(Exception):
    """Raised when a delivery is incomplete, or a strict run finds an invalid header or a rejected record."""


@dataclass(frozen=True)
class _Source:
    table: Table
    layouts: DataFrame
    judged: DataFrame


class Delivery:
    """Parses and validates each source once, marking every data record as valid or rejected.

    Foreign keys between the tables are not enforced: orders of unknown sellers and line items of
    unknown orders are considered valid.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_files: Callable[[Table], CsvFiles],
        tables: Sequence[Table] = INPUT_TABLES,
    ) -> None:
        sources = run_concurrently(
            spark, lambda table: _validate_source(read_files(table), table), tables
        )
        self._sources = {source.table.name: source for source in sources}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, *, may_lack_sources: bool = False
    ) -> "Delivery":
        """Read each table from the files and subfolders of `folder` prefixed with the table name.

        For example `orders.csv`, `orders_0001.csv.gz` and everything under `orders/`.
        """
        fs = FileSystem(spark, folder)
        for table in INPUT_TABLES:
            if not (may_lack_sources or fs.last_name(folder, f"{table.name}*")):
                raise FileNotFoundError(
                    f"{folder} holds nothing whose name starts with {table.name!r}"
                )
        return cls(spark, lambda table: read_csv_files(spark, folder, table.name))

    def sound_rows(self, table: Table) -> DataFrame:
        return (
            self._sources[table.name]
            .judged.filter("reason IS NULL")
            .select(*table.columns)
        )

    def quarantine(self) -> DataFrame:
        """Return every rejected record with its location, reason and raw text, so that it can be repaired."""
        records = self._per_source(
            lambda source: source.judged.select(
                "file_name", "record_no", "reason", "record_text"
            )
        )
        return records.filter("reason IS NOT NULL")

    def file_verdicts(self) -> DataFrame:
        """Return each file's record and reject counts, first reject reason and whether it `passed`."""
        file_keys = ["source_name", "file_name"]
        headers = self._per_source(
            lambda source: source.layouts.select("file_name", "header_ok")
        )
        file_stats = (
            self._per_source(
                lambda source: source.judged.select("file_name", "record_no", "reason")
            )
            .groupBy(*file_keys, "reason")
            .agg(F.expr("count(*) AS records"), F.expr("min(record_no) AS first_no"))
            .groupBy(*file_keys)
            .agg(
                F.expr("sum(records) AS data_records"),
                F.expr("sum(records) FILTER (WHERE reason IS NOT NULL) AS rejected"),
                F.expr(
                    "min_by(reason, first_no) FILTER (WHERE reason IS NOT NULL) AS first_reason"
                ),
            )
        )
        return (
            headers.join(file_stats, file_keys, "left")
            .fillna({"data_records": 0, "rejected": 0})
            .withColumn("passed", F.expr("header_ok AND rejected = 0"))
        )

    def source_verdicts(self) -> DataFrame:
        """Return each source's file count and `verdict`: `missing_source`, `no_header`, `faulty` or `ok`."""

        def summarize_source(source: _Source) -> DataFrame:
            files = source.layouts.selectExpr(
                "true AS is_file", "has_header", "header_ok AS sound"
            )
            rejects = source.judged.filter("reason IS NOT NULL").selectExpr(
                "false", "true", "false"
            )
            return files.union(rejects).selectExpr(
                "count_if(is_file) AS files",
                """CASE WHEN count_if(is_file) = 0 THEN 'missing_source'
                        WHEN NOT every(has_header) THEN 'no_header'
                        WHEN NOT every(sound) THEN 'faulty'
                        ELSE 'ok' END AS verdict""",
            )

        return self._per_source(summarize_source)

    def require_headers(self) -> None:
        """Raise `DeliveryRejectedError` if a file is empty, since that indicates a failed transfer."""
        empty_files = self._per_source(
            lambda source: source.layouts.filter("NOT has_header").select("file_name")
        )
        if (file_name := empty_files.agg(F.min("file_name")).first()[0]) is not None:
            raise DeliveryRejectedError(f"{file_name}: no_header")

    def require_flawless(self) -> None:
        """Raise `DeliveryRejectedError` for the first file that fails validation, if any."""
        first_failure = (
            self.file_verdicts()
            .filter("NOT passed")
            .orderBy("source_name", "file_name")
            .first()
        )
        if first_failure is not None:
            raise DeliveryRejectedError(
                f"{first_failure.file_name}: {first_failure.first_reason or 'bad_header'}"
            )

    def _per_source(self, build_view: Callable[[_Source], DataFrame]) -> DataFrame:
        views = {name: build_view(source) for name, source in self._sources.items()}
        return union_with_labels(views, "source_name")


def _validate_source(files: CsvFiles, table: Table) -> _Source:
    layouts = parse_file_layouts(files, table)
    validated = validate_records(files.records, layouts, table)
    if table.primary_key is None:
        # Without a primary key no later check can reject a valid record, so its raw text can be dropped.
        rejected_text = F.expr("CASE WHEN reason IS NOT NULL THEN record_text END")
        validated = validated.withColumn("record_text", rejected_text)
        return _Source(table, layouts, stage(validated, table.name))
    return _Source(
        table,
        layouts,
        _reject_duplicate_keys(stage(validated, table.name), table.primary_key),
    )


def _reject_duplicate_keys(validated: DataFrame, key: str) -> DataFrame:
    """Reject all otherwise valid records that share a key, since the correct one cannot be determined."""
    duplicate_keys = stage_if_large(
        find_primary_key_violations(validated.filter("reason IS NULL"), key),
        "shared-ids",
    )
    reason_expr = (
        "coalesce(reason, CASE WHEN record_count IS NOT NULL THEN 'duplicate_id' END)"
    )
    flagged = lookup_join(validated, duplicate_keys, key, "left")
    return flagged.withColumn("reason", F.expr(reason_expr)).drop("record_count")
