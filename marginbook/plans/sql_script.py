"""Run user-supplied Spark SQL against the loaded tables."""

from collections.abc import Mapping
from contextlib import ExitStack
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marginbook.schemas import ORDER_ITEMS, ORDERS, SELLERS
from marginbook.window import ReportWindow

# SQL version of the order lines export. Run it as is or use it as a template for custom queries.
ORDER_LINES_SCRIPT = resources.files(__package__) / "order_lines.sql"

_temp_view_lock = Lock()


def run_sql_query(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    params: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a query with `tables` registered as temp views and `params` bound to its `:name` markers.

    The views exist only while the query is resolved; existing views with the same names are restored.
    """
    with _temp_view_lock, ExitStack() as cleanup:
        for name, df in tables.items():
            try:
                df.createTempView(name)
                cleanup.callback(spark.catalog.dropTempView, name)
            except AnalysisException:
                cleanup.callback(spark.table(name).createOrReplaceTempView, name)
                cleanup.callback(spark.catalog.dropTempView, name)
                df.createOrReplaceTempView(name)
        return spark.sql(query, args=dict(params or {}))


def run_script(
    script: Path | Traversable,
    records: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    window: ReportWindow,
) -> DataFrame:
    """Run a SQL file against `orders`, `order_items` and `sellers`, binding `:as_of` and `:days`."""
    return run_sql_query(
        records.sparkSession,
        script.read_text(encoding="utf-8"),
        {ORDERS.name: records, ORDER_ITEMS.name: items, SELLERS.name: sellers},
        {"as_of": window.as_of, "days": window.days},
    )
