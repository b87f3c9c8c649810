import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, SparkSession

from marginbook.runtime.session import (
    HOT_KEY_ROWS,
    SMALL_INPUT_BYTES,
    configured,
    session_builder,
)
from marginbook.schemas import ORDER_ITEMS, ORDERS, SELLERS
from marginbook.sources.store import TableStore
from tests.awkward_data import generate_edge_case_tables
from tests.builders import write_dataset
from tests.worked_example import write_files


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        session_builder("marginbook-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Deliberately not UTC: results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample datasets `sf0.001`, `sf0.01` and `sf0.1`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the worked example as input CSV files and return their directory."""
    return write_files(tmp_path_factory.mktemp("example"))


class Tables(NamedTuple):
    records: DataFrame
    items: DataFrame
    sellers: DataFrame


@pytest.fixture(scope="session")
def example(spark: SparkSession, example_dir: str) -> Tables:
    """Read the worked example with Spark's CSV reader, bypassing the loader under test."""
    tables = (ORDERS, ORDER_ITEMS, SELLERS)
    return Tables(
        *[
            spark.read.csv(f"{example_dir}/{t.name}.csv", t.schema, header=True)
            for t in tables
        ]
    )


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-input code paths: disable broadcast joins and set the hot-key threshold to 40 rows."""
    settings = {
        SMALL_INPUT_BYTES: 0,
        HOT_KEY_ROWS: 40,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 4,
    }
    with configured(spark, settings):
        yield
