"""Materialise and join intermediate tables, which can be about as large as the corpus itself."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from marginbook.operators import skew
from marginbook.runtime.scratch import stage, stage_result
from marginbook.runtime.session import SMALL_INPUT_BYTES, configured, get_setting

_LOW_DISK_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Without this, shuffle files stay on disk until the driver JVM runs garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# Tables of ids and hashes expand to 15x their on-disk size when broadcast.
_BROADCAST_BYTES = 1 << 20


def low_disk_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which writes use zstd compression and clean up shuffle files after commit."""
    return configured(spark, _LOW_DISK_SETTINGS)


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Materialise `df` in the shared scratch folder so it survives executor loss."""
    with low_disk_writes(df.sparkSession):
        return stage(df, label)


def materialise_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialise the result of `compute` and delete its intermediate tables to free disk space for later jobs."""
    with low_disk_writes(spark):
        return stage_result(spark, compute, label)


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, on: skew.Keys, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if `lookup_df` is verified to be very small; otherwise join with hot keys salted."""
    spark = df.sparkSession
    with configured(
        spark,
        {
            SMALL_INPUT_BYTES: min(
                get_setting(spark, SMALL_INPUT_BYTES), _BROADCAST_BYTES
            )
        },
    ):
        return skew.lookup_join(df, lookup_df, on, how)
