"""Spark session setup, library tuning settings and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Inputs up to this size on disk may be broadcast or recomputed, and skip skew detection.
SMALL_INPUT_BYTES = "spark.marginbook.smallInputBytes"
# Keys with at least this many rows are treated as skewed and distributed across tasks.
HOT_KEY_ROWS = "spark.marginbook.hotKeyRows"
# Number of buckets used when creating a state table that is upserted by key.
STATE_BUCKETS = "spark.marginbook.stateBuckets"

_DEFAULTS = {
    SMALL_INPUT_BYTES: 10 * 1024 * 1024,
    HOT_KEY_ROWS: 100_000,
    STATE_BUCKETS: 16,
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def session_builder(app_name: str = "marginbook") -> SparkSession.Builder:
    """Return a session builder with recommended settings, none of which affect query results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew from AQE.
        .config("spark.shuffle.accurateBlockSkewedFactor", "5")
        # Prefer shuffled hash join to sort-merge join when every partition is small at runtime.
        .config("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m")
        # Jobs run many distinct stages; a larger codegen cache avoids recompiling them.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def get_setting(spark: SparkSession, key: str) -> int:
    """Return a library setting from the session config, falling back to its default."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Apply session settings for the duration of a block."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` concurrently for a few items, so that small jobs do not underutilize the cluster.

    Waits for all jobs to finish before returning or raising.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
