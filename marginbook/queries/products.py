"""Product margin and market basket queries."""

from pyspark.sql import DataFrame, SparkSession

from marginbook.analytics import products
from marginbook.operators.lines import order_lines, get_winner_lines
from marginbook.queries import sql_parts as sql
from marginbook.queries.defaults import WINDOW
from marginbook.sources.dataset import Dataset
from marginbook.window import ReportWindow

_BASKETS = f"{sql.LINES_CTES}, baskets AS (SELECT DISTINCT order_id, sku FROM lines)"


def top_skus_per_seller(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Return the top five SKUs by margin for each seller."""
    data = Dataset(spark, data_dir)
    return products.top_skus_per_seller(
        order_lines(data.records, data.items, data.sellers, window)
    )


TOP_SKUS_PER_SELLER_SQL = f"""
WITH {sql.LINES_WITH_SELLER_CTES}
SELECT seller, row_number() OVER (PARTITION BY seller ORDER BY margin DESC, sku)::INT AS sku_pos,
    sku, units, margin
FROM (SELECT seller, sku, sum(qty)::BIGINT AS units, sum(margin) AS margin
      FROM named_lines GROUP BY ALL)
QUALIFY sku_pos <= 5
"""


def sku_abc_classes(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Assign each SKU an ABC class based on its margin contribution."""
    data = Dataset(spark, data_dir)
    return products.sku_abc_classes(get_winner_lines(data.records, data.items, window))


SKU_ABC_CLASSES_SQL = f"""
WITH {sql.LINES_CTES},
ranked AS (
    SELECT *, row_number() OVER w AS sku_pos, sum(margin) OVER w AS so_far,
        sum(margin) FILTER (margin > 0) OVER () AS earned
    FROM (SELECT sku, sum(margin) AS margin FROM lines GROUP BY ALL)
    WINDOW w AS (ORDER BY margin DESC, sku))
SELECT sku, margin, sku_pos, CASE WHEN margin > 0 THEN so_far / earned * 100 END AS cumulative_pct,
    CASE WHEN margin <= 0 THEN 'N' WHEN so_far - margin < earned * 0.80 THEN 'A'
         WHEN so_far - margin < earned * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""


def category_margin(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Aggregate revenue and margin by channel and product category."""
    data = Dataset(spark, data_dir)
    return products.category_margin(data.records, data.items, window)


CATEGORY_MARGIN_SQL = f"""
WITH {sql.LINES_CTES}
SELECT channel,
    coalesce(nullif(translate(trim(regexp_extract(sku, '^([^-]*)-', 1), ' '),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ''), 'UNKNOWN') AS category,
    sum(revenue) AS revenue, sum(margin) AS margin, count(DISTINCT order_id) AS unique_orders,
    sum(margin) / nullif(sum(revenue), 0) * 100 AS margin_pct
FROM lines GROUP BY ALL
"""


def sku_pair_affinity(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Compute co-occurrence counts and lift for SKU pairs that are ordered together."""
    data = Dataset(spark, data_dir)
    return products.sku_pair_affinity(
        get_winner_lines(data.records, data.items, window)
    )


SKU_PAIR_AFFINITY_SQL = f"""
WITH {_BASKETS},
counted AS (SELECT *, count(*) OVER (PARTITION BY sku) AS orders FROM baskets)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS pair_orders, a.orders AS orders_a,
    b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.orders, b.orders HAVING count(*) >= 3
"""


def frequent_sku_sets(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Find frequent SKU itemsets of any size across orders."""
    data = Dataset(spark, data_dir)
    return products.frequent_sku_sets(
        get_winner_lines(data.records, data.items, window)
    )


FREQUENT_SKU_SETS_SQL = f"""
WITH RECURSIVE {_BASKETS},
threshold AS (SELECT greatest(10, ceil(count(DISTINCT order_id) / 1000)) FROM baskets),
found(order_id, skus) AS (
    SELECT order_id, [sku] FROM baskets
    QUALIFY count(*) OVER (PARTITION BY sku) >= (FROM threshold)
    UNION ALL
    SELECT order_id, list_append(skus, sku) FROM found JOIN baskets USING (order_id)
    WHERE sku > skus[-1] QUALIFY count(*) OVER (PARTITION BY skus, sku) >= (FROM threshold))
SELECT array_to_string(skus, '|') AS sku_set, len(skus)::INT AS set_size, count(*) AS order_count
FROM found GROUP BY skus
"""


def approx_frequent_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent SKUs in the raw order lines, with approximate counts."""
    return products.approx_frequent_skus(Dataset(spark, data_dir).items)
