"""Read a landing directory as a stream and apply each micro-batch to a table store exactly once."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from marginbook.runtime.filesystem import FileSystem, literal
from marginbook.runtime.scratch import scratch_scope
from marginbook.runtime.session import configured, get_shuffle_partitions
from marginbook.schemas import Table
from marginbook.sources.store import TableStore, Update

# State holds one entry per key and never expires, so keep it in RocksDB rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Batch size, trigger and state settings for a streaming query.

    With an `interval` such as `"1 minute"`, the query runs on a processing-time trigger. Without
    one, it processes all available files and stops, which suits scheduled jobs. `state_partitions`
    defaults to the session's shuffle partitions and cannot be changed after the first run.
    """

    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        # The default maxFileAge would skip files more than a week older than the newest file.
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )


CATCH_UP = StreamOptions()


class SinkTable(NamedTuple):
    """An output table of a streaming query. `bucket_by` is required if its rows are ever replaced."""

    name: str
    schema: StructType
    bucket_by: str | None = None


class CheckpointMismatchError(Exception):
    """Raised when a stream's checkpoint is missing or does not match its stored tables."""


def read_table_stream(
    spark: SparkSession, landing_dir: str, table: Table, options: StreamOptions
) -> DataFrame:
    """Read the Parquet files under `landing_dir` recursively as a streaming DataFrame."""
    return (
        options.reader(spark)
        .schema(table.schema)
        .parquet(literal(landing_dir), recursiveFileLookup=True)
    )


def start_foreach_batch_query(
    store: TableStore,
    tables: Sequence[SinkTable],
    stream_df: DataFrame,
    apply_batch: Callable[[Update, DataFrame], object],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that passes each micro-batch, or its updated aggregates, to `apply_batch`.

    Missing `tables` are created empty, so they are readable before data arrives. The batch ID and
    query ID are committed atomically with the tables. A batch replayed after a restart therefore
    leaves the store unchanged, and a mismatched checkpoint raises `CheckpointMismatchError`.
    """
    checkpoint = f"{store.root}/_checkpoint"
    snapshot = store.snapshot()
    if snapshot.notes.get("query_id") not in (
        None,
        _read_query_id(store.spark, checkpoint),
    ):
        raise CheckpointMismatchError(
            f"restore {checkpoint}, or start the stream on a new store"
        )
    if any(table.name not in snapshot for table in tables):
        with store.update() as update:
            for table in tables:
                update.create(*table)

    batch_settings = {
        "spark.sql.shuffle.partitions": get_shuffle_partitions(store.spark)
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.snapshot().notes.get("batch_id", -1)
        if batch_id == last_batch_id:
            # Already committed, but Spark must still execute the batch to update its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        if batch_id != last_batch_id + 1:
            raise CheckpointMismatchError(
                f"{checkpoint} is at batch {batch_id}, but the tables are at {last_batch_id}"
            )
        # AQE sizes partitions to the data, so a large batch need not be limited to the state partition count.
        session = batch_df.sparkSession
        aqe_enabled = session.conf.get("spark.sql.adaptive.enabled") == "true"
        with configured(
            session, batch_settings if aqe_enabled else {}
        ), scratch_scope(), store.update() as update:
            apply_batch(update, batch_df)
            update.notes.update(
                batch_id=batch_id, query_id=_read_query_id(store.spark, checkpoint)
            )

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    conf = store.spark.conf
    settings = {
        name: value
        for name, value in _STATE_DEFAULTS.items()
        if conf.get(name, None) is None
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = options.state_partitions
    # The query copies the session config on start, so the overrides can be reverted afterwards.
    with configured(store.spark, settings):
        return writer.start()


def _read_query_id(spark: SparkSession, checkpoint: str) -> str | None:
    fs = FileSystem(spark, checkpoint)
    metadata_path = f"{checkpoint}/metadata"
    return (
        json.loads(fs.read_text(metadata_path))["id"]
        if fs.exists(metadata_path)
        else None
    )
