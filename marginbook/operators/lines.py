"""Build the export used by every report: lines of deduplicated orders, with seller name and margin."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.text import fill_null_label
from marginbook.operators.dedup import filter_to_window, select_winners
from marginbook.operators.ordered import SortOrder, number_rows, sort_rows
from marginbook.operators.skew import lookup_join, semi_join
from marginbook.runtime.scratch import is_small
from marginbook.schemas import UNKNOWN_SELLER
from marginbook.window import ReportWindow

EXPORT_COLUMNS = (
    "order_id",
    "date",
    "channel",
    "seller",
    "external_id",
    "sku",
    "qty",
    "revenue",
    "cost",
    "margin",
    "status",
)


def line_margin(items: DataFrame) -> DataFrame:
    """Add `margin`: revenue minus cost, unrounded."""
    return items.withColumn("margin", F.expr("revenue - cost"))


def prune_items_by_min_id(
    items: DataFrame, records: DataFrame, window: ReportWindow | None
) -> DataFrame:
    """Drop items whose `order_id` is below the window's minimum record id and so cannot match.

    This is correct for any id ordering. When ids increase over time, it avoids shuffling the lines
    of older orders and enables data skipping based on Parquet statistics.
    """
    if window is None or is_small(items):
        return items
    min_id = filter_to_window(records, window).agg(F.min("id")).scalar()
    return items.filter(F.col("order_id") >= min_id)


def join_items(records: DataFrame, items: DataFrame) -> DataFrame:
    """Join items to their order records, renaming `id` to `order_id`. Duplicate lines are kept."""
    return lookup_join(items, records.withColumnRenamed("id", "order_id"), "order_id")


def join_sellers(df: DataFrame, sellers: DataFrame) -> DataFrame:
    """Look up the `seller` name by `seller_id`, defaulting to `UNKNOWN_SELLER`."""
    seller_names = sellers.selectExpr("id AS seller_id", "name AS seller")
    joined = lookup_join(df, seller_names, "seller_id", "left")
    return joined.select(
        *df.columns, fill_null_label("seller", UNKNOWN_SELLER).alias("seller")
    )


def select_export_columns(lines: DataFrame) -> DataFrame:
    return lines.select(*EXPORT_COLUMNS)


def get_winner_lines(
    records: DataFrame, items: DataFrame, window: ReportWindow | None
) -> DataFrame:
    """Return the lines of each order's winner, with their margin and the winner's columns.

    Lines of superseded records are dropped rather than merged, so a winner without lines
    produces no rows. Cancelled orders and lines that fail a check are kept.
    """
    return line_margin(
        join_items(
            select_winners(records, window),
            prune_items_by_min_id(items, records, window),
        )
    )


def order_lines(
    records: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    window: ReportWindow | None,
) -> DataFrame:
    """Return the same lines as `get_winner_lines`, with seller names, in the export schema."""
    return build_export_lines(
        join_sellers(select_winners(records, window), sellers),
        prune_items_by_min_id(items, records, window),
    )


def build_export_lines(winners_with_sellers: DataFrame, items: DataFrame) -> DataFrame:
    """Build the `order_lines` output from records already deduplicated and joined to sellers."""
    return select_export_columns(line_margin(join_items(winners_with_sellers, items)))


def lines_for_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the lines whose `order_id` appears in `orders`."""
    return semi_join(lines, orders, "order_id")


def filter_records_with_lines(records: DataFrame, items: DataFrame) -> DataFrame:
    """Return the records that have at least one line."""
    return records.join(get_distinct_orders(items).toDF("id"), "id", "left_semi")


def select_winners_with_lines(
    records: DataFrame, items: DataFrame, window: ReportWindow | None
) -> DataFrame:
    """Return the report's order records (winners with lines). Use when amounts are not needed."""
    return filter_records_with_lines(
        select_winners(records, window), prune_items_by_min_id(items, records, window)
    )


def get_distinct_orders(lines: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Deduplicate lines to one row per `order_id`, keeping the given order-level columns."""
    return lines.select("order_id", *columns).distinct()


def sort_lines(lines: DataFrame) -> DataFrame:
    """Sort lines by order date descending, then by `external_id` and SKU."""
    return sort_rows(lines, _export_order())


def number_lines(lines: DataFrame) -> DataFrame:
    """Prepend `row_pos`, each line's position in the sorted export, for stable pagination."""
    return number_rows(lines, _export_order(), "row_pos")


def _export_order() -> SortOrder:
    # The amount columns are only tie-breakers that keep pagination deterministic across runs.
    return [F.desc("date"), "external_id", "sku", "qty", "revenue", "cost"]
