"""Staging of intermediate results in the shared folder set by `spark.checkpoint.dir`.

Staged results survive executor loss and let Spark plan downstream joins using actual sizes
rather than estimates.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from marginbook.runtime.filesystem import FileSystem, TemporaryFolder, literal
from marginbook.runtime.session import SMALL_INPUT_BYTES, get_setting

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    root = _shared_root(spark)
    return FileSystem(spark, root).temporary_folder(root, f"marginbook-{label}")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder that is deleted when the enclosing `scratch_scope` or the application exits."""
    folder = _create_temp_folder(spark, label)
    if (scope := _scope.get()) is not None:
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit. Intended for jobs that write their own output."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet in a scratch folder and return a DataFrame that reads it back."""
    return _write_and_read_back(df, create_scratch_folder(df.sparkSession, label))


def stage_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Stage the result of `compute` and delete any intermediate results it staged."""
    folder = create_scratch_folder(spark, label)
    with scratch_scope():
        return _write_and_read_back(compute(), folder)


@contextmanager
def staged_briefly(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Stage `df` for the duration of a block. Other results staged in the block are not deleted on exit."""
    folder = _create_temp_folder(df.sparkSession, label)
    try:
        yield _write_and_read_back(df, folder.path)
    finally:
        folder.remove()


def _write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(literal(f"{folder}/rows"))


def pin_partitions(df: DataFrame) -> DataFrame:
    """Pin the physical plan of `df` so every action uses the same partitions, even if the cluster resizes."""
    internal_rdd = df._jdf.queryExecution().toRdd()
    pinned_jdf = df.sparkSession._jsparkSession.internalCreateDataFrame(
        internal_rdd, df._jdf.schema(), False
    )
    return DataFrame(pinned_jdf, df.sparkSession)


def input_bytes(df: DataFrame) -> int:
    """Return the total on-disk size of the inputs to `df`. Unknown sizes are treated as very large."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )


def is_small(df: DataFrame) -> bool:
    return input_bytes(df) <= get_setting(df.sparkSession, SMALL_INPUT_BYTES)


def stage_if_large(df: DataFrame, label: str) -> DataFrame:
    """Stage `df` for reuse, unless its inputs are small enough to recompute it cheaply."""
    return df if is_small(df) else stage(df, label)
