"""A versioned table store with atomic multi-table commits.

If a job fails while overwriting a folder in place, readers see a partial table, or a mix of two
runs if there are several tables. To avoid this, every write goes to a new folder, and a small
manifest, written last, lists the folders that make up each table. A table exported for other tools
is then moved to its fixed path, and the version it replaces is moved back under `_versions`:

    <root>/<table>/part-*
    <root>/_versions/<table>/write_id=<id>/[<partition column>=<value>/]part-*
    <root>/_commits/<version>.json
    <root>/_failures/<version>-<run>.json

Published data is never modified or deleted. A store supports only one writer at a time.
"""

import json
import logging
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from marginbook.operators.skew import anti_join
from marginbook.runtime.filesystem import FileSystem, literal
from marginbook.runtime.scratch import create_scratch_folder, stage
from marginbook.runtime.session import STATE_BUCKETS, get_setting
from marginbook.sources.csv_sink import READ_BACK_OPTIONS, write_csv

FILE_FORMATS = ("parquet", "csv")

# IDs increase over time and nearby IDs tend to change together, so each block of this size shares a bucket.
_ID_BLOCK_SIZE = 4096
# Once appends have spread a bucket over this many folders, it is compacted into one.
_MAX_FOLDERS_PER_BUCKET = 16
# Marker file that records which write produced an exported folder.
_ORIGIN = "_ORIGIN"

log = logging.getLogger(__name__)


@dataclass
class _Layout:
    """The storage layout of one table. Folders are relative to `_versions/<table>`."""

    schema: dict[str, Any]
    file_format: str = "parquet"
    partition_by: str | None = None
    bucket_by: str | None = None
    buckets: int = 1
    exposed: bool = False
    folders: list[str] = field(default_factory=list)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def bucket(self) -> Column:
        key_type = self.columns[self.bucket_by].dataType
        key = F.col(self.bucket_by).cast(key_type)
        hash_input = (
            F.call_function("div", key, F.lit(_ID_BLOCK_SIZE))
            if key_type == LongType()
            else key
        )
        return F.pmod(F.xxhash64(hash_input), F.lit(self.buckets)).alias("bucket")


class Snapshot:
    """The tables of a store as of one commit, along with the commit's metadata (`notes`)."""

    def __init__(
        self, spark: SparkSession, root: str, manifest: dict[str, Any]
    ) -> None:
        self.spark = spark
        self.version: int = manifest["version"]
        self.notes: dict[str, Any] = manifest["notes"]
        self._root = root
        self._files = FileSystem(spark, root)
        self._tables = {
            name: _Layout(**layout) for name, layout in manifest["tables"].items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def folders(self, name: str) -> list[str]:
        """Return the full paths of the folders that currently hold a table's files."""
        return self._paths(name, self._layout(name).folders)

    def read(self, name: str) -> DataFrame:
        return self._scan(name, self._layout(name).folders)

    def read_near(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read only the buckets of a table that the keys in `keys_df` map to (bucket pruning)."""
        return self._scan(name, self._buckets_of(name, keys_df))

    def _layout(self, name: str) -> _Layout:
        if name not in self._tables:
            raise LookupError(f"no table {name!r} has been published in {self._root}")
        return self._tables[name]

    def _buckets_of(self, name: str, keys_df: DataFrame) -> list[str]:
        layout = self._layout(name)
        if not layout.bucket_by:
            raise ValueError(f"table {name!r} is not bucketed")
        if not layout.folders:
            return []
        bucket_ids = {
            str(row.bucket)
            for row in keys_df.select(layout.bucket).distinct().collect()
        }
        return [
            folder
            for folder in layout.folders
            if _partition_value(folder) in bucket_ids
        ]

    def _versions(self, name: str) -> str:
        return f"{self._root}/_versions/{name}"

    def _occupant(self, name: str) -> str | None:
        """Return the name of the version folder currently at the table's fixed path, if any."""
        marker_path = f"{self._root}/{name}/{_ORIGIN}"
        return (
            self._files.read_text(marker_path)
            if self._files.exists(marker_path)
            else None
        )

    def _paths(self, name: str, folders: list[str]) -> list[str]:
        if self._tables[name].exposed and folders == [self._occupant(name)]:
            return [f"{self._root}/{name}"]
        return [f"{self._versions(name)}/{folder}" for folder in folders]

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        layout = self._tables[name]
        reader = self.spark.read.format(layout.file_format).schema(layout.columns)
        if folders and not layout.exposed:
            reader.option("basePath", self._versions(name))
        if layout.file_format == "csv":
            reader.options(**READ_BACK_OPTIONS)
        return reader.load(list(map(literal, self._paths(name, folders)))).select(
            *layout.columns.names
        )


class Update(Snapshot):
    """A transaction that builds the next snapshot. Its writes are visible only to itself until commit."""

    def __init__(
        self, spark: SparkSession, root: str, manifest: dict[str, Any]
    ) -> None:
        super().__init__(spark, root, manifest)
        self.version += 1
        self.run_id = f"{self.version:010d}-{uuid4().hex[:12]}"
        self._writes = count()

    def create(
        self, name: str, schema: StructType, bucket_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        self._tables.setdefault(name, self._new_layout(schema, bucket_by=bucket_by))

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        bucket_by: str | None = None,
    ) -> None:
        """Overwrite a table with `df`. Set `bucket_by` for the table to support upserts."""
        if partition_by and bucket_by:
            raise ValueError("a table is either partitioned or bucketed")
        layout = self._new_layout(
            df.schema, partition_by=partition_by, bucket_by=bucket_by
        )
        layout.folders = self._write(name, layout, df)
        self._tables[name] = layout

    def export(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        """Overwrite a table that other tools read at `<root>/<name>`. It supports only full overwrites."""
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"file_format must be one of {FILE_FORMATS}, got {file_format!r}"
            )
        if partition_by and file_format != "parquet":
            raise ValueError("only Parquet tables can be partitioned")
        if self._files.exists(f"{self._root}/{name}") and self._occupant(name) is None:
            raise FileExistsError(
                f"{self._root}/{name} was not published here, and is in the way"
            )
        layout = _Layout(df.schema.jsonValue(), file_format, partition_by, exposed=True)
        layout.folders = (folder,) = self._write(name, layout, df)
        self._files.write_text(f"{self._versions(name)}/{folder}/{_ORIGIN}", folder)
        self._tables[name] = layout

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append `df` to a table, creating it with the given partitioning if it does not exist.

        Returns the appended rows backed by the written files, so they are cheap to read again.
        """
        layout = self._tables.setdefault(
            name, self._new_layout(df.schema, partition_by=partition_by)
        )
        if layout.exposed:
            raise ValueError(f"table {name!r} is an export")
        if layout.bucket_by:
            self._merge_crowded_buckets(name)
        new_folders = self._write(name, layout, df)
        layout.folders += new_folders
        return self._scan(name, new_folders).select(*df.columns)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        remove: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert `df`, replacing all stored rows with the same `key` and rewriting only the affected buckets.

        Stored rows whose key is in `remove` are deleted even if `df` has no row for that key. The key
        must include the bucket column and have no nulls. Returns `df` staged, so it is cheap to read again.
        """
        if self._layout(name).bucket_by not in key:
            raise ValueError(f"table {name!r} is not bucketed by one of {key}")
        df = stage(df, "upserted-rows")
        keys_df = (
            df.select(*key)
            if remove is None
            else df.select(*key).union(remove.select(*key))
        )
        bucket_folders = self._buckets_of(name, keys_df)
        self._rewrite(
            name,
            bucket_folders,
            anti_join(self._scan(name, bucket_folders), keys_df, key).unionByName(df),
        )
        return df

    def drop_partitions(self, name: str, should_drop: Callable[[str], bool]) -> None:
        """Drop the partitions whose string value satisfies `should_drop`. No data is read."""
        layout = self._layout(name)
        if not layout.partition_by or layout.exposed:
            raise ValueError(f"table {name!r} has no partitions that could be dropped")
        layout.folders = [
            folder
            for folder in layout.folders
            if not should_drop(_partition_value(folder))
        ]

    def compact(self, name: str) -> None:
        """Rewrite a table into one folder, using the session's current bucket count."""
        layout = self._layout(name)
        if not layout.exposed:
            self.replace(name, self.read(name), layout.partition_by, layout.bucket_by)

    def commit(self) -> None:
        """Commit this update as the latest snapshot, and move its exports to their fixed paths."""
        tables = {name: asdict(layout) for name, layout in self._tables.items()}
        tmp_path = f"{self._root}/_commits/{self.run_id}.pending"
        self._files.write_text(
            tmp_path,
            json.dumps(
                {"version": self.version, "notes": self.notes, "tables": tables}
            ),
        )
        self._files.rename(tmp_path, f"{self._root}/_commits/{self.version:010d}.json")

        current_exports = {
            name: self._occupant(name)
            for name, layout in self._tables.items()
            if layout.exposed
        }
        stale_tables = [
            name
            for name, folder in current_exports.items()
            if [folder] != self._tables[name].folders
        ]
        # Move all stale exports out before moving new ones in, so that the fixed paths never mix two runs.
        for name in filter(current_exports.get, stale_tables):
            self._files.rename(
                f"{self._root}/{name}",
                f"{self._versions(name)}/{current_exports[name]}",
            )
        for name in stale_tables:
            self._files.rename(*self.folders(name), f"{self._root}/{name}")

    def _new_layout(self, schema: StructType, **partitioning: str | None) -> _Layout:
        return _Layout(
            schema.jsonValue(),
            buckets=get_setting(self.spark, STATE_BUCKETS),
            **partitioning,
        )

    def _merge_crowded_buckets(self, name: str) -> None:
        folders = self._tables[name].folders
        folder_counts = Counter(map(_partition_value, folders))
        to_compact = [
            folder
            for folder in folders
            if folder_counts[_partition_value(folder)] >= _MAX_FOLDERS_PER_BUCKET
        ]
        if to_compact:
            self._rewrite(name, to_compact, self._scan(name, to_compact))

    def _rewrite(self, name: str, old_folders: list[str], df: DataFrame) -> None:
        layout = self._tables[name]
        new_folders = self._write(name, layout, df)
        layout.folders = (
            sorted(set(layout.folders).difference(old_folders)) + new_folders
        )

    def _write(self, name: str, layout: _Layout, df: DataFrame) -> list[str]:
        folder = f"write_id={self.run_id}-{next(self._writes):04d}"
        path, partition_by = f"{self._versions(name)}/{folder}", layout.partition_by
        if layout.bucket_by:
            df, partition_by = (
                df.select("*", layout.bucket).hint("rebalance", "bucket"),
                "bucket",
            )
        if layout.file_format == "csv":
            write_csv(df, path)
        else:
            df.write.parquet(path, partitionBy=partition_by)
        if layout.exposed or not partition_by:
            return [folder]
        return [
            f"{folder}/{partition}"
            for partition in self._files.names(path, f"{partition_by}=*")
        ]


class TableStore:
    """A folder of tables that are updated together atomically."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Read several tables from one snapshot for a consistent view."""
        return Snapshot(self.spark, self.root, self._latest_manifest())

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def fixed_path(self, name: str) -> str:
        """Return the path where other tools read an exported table. It holds only the current version."""
        return f"{self.root}/{name}"

    @contextmanager
    def update(self) -> Iterator[Update]:
        """Commit all writes inside the block atomically, or none of them if the block is interrupted."""
        update = Update(self.spark, self.root, self._latest_manifest())
        try:
            yield update
            update.commit()
        except BaseException as error:
            log.error(
                "run %s failed; run it again to bring %s up to date",
                update.run_id,
                self.root,
            )
            failure = json.dumps({"run_id": update.run_id, "error": repr(error)})
            self._files.write_text(
                f"{self.root}/_failures/{update.run_id}.json", failure
            )
            raise

    def publish(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Export a single table to its fixed path, and return it as stored."""
        with self.update() as update:
            update.export(name, df, file_format=file_format)
        return update.read(name)

    def failures(self) -> list[dict[str, str]]:
        """Return the `run_id` and `error` of every failed update."""
        folder = f"{self.root}/_failures"
        return [
            json.loads(self._files.read_text(f"{folder}/{name}"))
            for name in self._files.names(folder, "*.json")
        ]

    def obsolete_folders(self) -> list[str]:
        """List the folders of superseded or failed runs, which can be expired once no reader uses them."""
        snapshot = self.snapshot()
        versions_root = f"{self.root}/_versions"
        in_progress_prefix = f"write_id={snapshot.version + 1:010d}"
        obsolete = []
        for table in self._files.names(versions_root, "*"):
            live_folders = set(snapshot.folders(table) if table in snapshot else [])
            for write_folder in self._files.names(
                f"{versions_root}/{table}", "write_id=*"
            ):
                folder = f"{versions_root}/{table}/{write_folder}"
                if write_folder < in_progress_prefix and folder not in live_folders:
                    partitions = {
                        f"{folder}/{name}" for name in self._files.names(folder, "*=*")
                    }
                    obsolete += (
                        sorted(partitions - live_folders)
                        if partitions & live_folders
                        else [folder]
                    )
        return obsolete

    def _latest_manifest(self) -> dict[str, Any]:
        name = self._files.last_name(f"{self.root}/_commits", "*.json")
        if name is None:
            return {"version": 0, "notes": {}, "tables": {}}
        return json.loads(self._files.read_text(f"{self.root}/_commits/{name}"))


def create_scratch_store(spark: SparkSession, label: str) -> TableStore:
    """Create a store in a new scratch folder, for tables that need not outlive the application."""
    return TableStore(spark, create_scratch_folder(spark, label))


def _partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
