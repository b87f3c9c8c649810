"""Product profitability and market basket analysis."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.money import total
from marginbook.functions.ratios import percent
from marginbook.functions.text import sku_category
from marginbook.operators.baskets import (
    find_frequent_pairs,
    find_frequent_itemsets,
    count_frequent_skus,
)
from marginbook.operators.dedup import get_top_n_per_group, select_winners
from marginbook.operators.lines import get_distinct_orders, prune_items_by_min_id
from marginbook.operators.ordered import (
    over_preceding,
    over_group,
    add_running_aggregates,
)
from marginbook.operators.skew import lookup_join
from marginbook.operators.summary import aggregate_item_totals, build_seller_summary
from marginbook.runtime.scratch import stage_if_large, stage
from marginbook.runtime.session import get_shuffle_partitions
from marginbook.window import ReportWindow


def top_skus_per_seller(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each seller's `top_n` SKUs by margin, which may include SKUs with negative margin."""
    sku_margins = lines.groupBy("seller", "sku").agg(
        F.expr("sum(qty) AS units"), total("margin")
    )
    top_skus = get_top_n_per_group(
        sku_margins, "seller", [F.desc("margin"), "sku"], top_n, "sku_pos"
    )
    return top_skus.select("seller", "sku_pos", "sku", "units", "margin")


def sku_abc_classes(lines: DataFrame, a_pct: int = 80, b_pct: int = 95) -> DataFrame:
    """Rank SKUs by descending margin and assign ABC classes by cumulative share of positive margin.

    A SKU is class A if higher-ranked SKUs account for less than `a_pct` percent, B if less than
    `b_pct`, and C otherwise. SKUs with zero or negative margin are class N.
    """
    margins = stage_if_large(lines.groupBy("sku").agg(total("margin")), "sku-margins")
    ranked = add_running_aggregates(
        margins,
        [],
        [F.desc("margin"), "sku"],
        better_skus=over_preceding("sum", "1"),
        earned_before=over_preceding("sum", "margin"),
        all_earned=over_group("sum", "greatest(margin, 0)"),
    ).withColumn("earned_before", F.zeroifnull("earned_before"))
    cumulative_margin = F.expr("if(margin > 0, earned_before + margin, NULL)")
    return ranked.select(
        "sku",
        "margin",
        F.expr("coalesce(better_skus, 0) + 1 AS sku_pos"),
        percent(cumulative_margin, "all_earned").alias("cumulative_pct"),
        F.expr(f"""CASE WHEN margin <= 0 THEN 'N'
                     WHEN earned_before * 100 < all_earned * {a_pct} THEN 'A'
                     WHEN earned_before * 100 < all_earned * {b_pct} THEN 'B'
                     ELSE 'C' END AS abc_class"""),
    )


def category_margin(
    records: DataFrame, items: DataFrame, window: ReportWindow
) -> DataFrame:
    """Compute revenue and margin by channel and category. An order counts once in each of its categories."""
    categorised = prune_items_by_min_id(items, records, window).withColumn(
        "category", sku_category("sku")
    )
    category_totals = aggregate_item_totals(categorised, by=["order_id", "category"])
    orders = category_totals.join(
        select_winners(records, window), F.expr("order_id = id")
    )
    summary = build_seller_summary(orders, by=["channel", "category"]).drop(
        "cost", "items_count"
    )
    return summary.withColumn("margin_pct", percent("margin", "revenue"))


def approx_frequent_skus(
    items: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find every SKU that appears on at least `min_share` of all lines, in one pass with bounded memory.

    The count error is at most `tolerance` times the total line count. SKUs with a share below
    `min_share - tolerance` are never returned.
    """
    # A frequent-items sketch with k counters has an error below 3.5/k of its row count, and may omit
    # an item with up to twice that count.
    num_counters = math.ceil(7 / (tolerance / 2))
    threshold = min_share - tolerance / 2
    # Merge the per-task sketches by bucket, then sum the counts, so no single task reads every sketch.
    bucket = F.spark_partition_id() % get_shuffle_partitions(items.sparkSession)
    return (
        items.select("sku", bucket.alias("lot"))
        .groupBy("lot")
        .agg(F.expr(f"approx_top_k(sku, {num_counters}, {num_counters}) AS heaviest"))
        .selectExpr("inline(heaviest) AS (sku, lines)")
        .groupBy("sku")
        .agg(F.expr("sum(lines) AS approx_items"))
        .withColumn("total_items", items.groupBy().count().scalar())
        .filter(f"approx_items >= {threshold} * total_items")
    )


def sku_pair_affinity(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return SKU pairs that co-occur in at least `min_orders` orders, with their `lift`."""
    baskets = _build_baskets(lines)
    sku_counts = stage(count_frequent_skus(baskets, min_orders), "sku-counts")
    pairs = stage_if_large(
        find_frequent_pairs(
            lookup_join(baskets, sku_counts, "sku", "left_semi"), min_orders
        ),
        "pairs",
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, sku_counts.toDF(f"sku_{side}", f"orders_{side}"), f"sku_{side}"
        )
    total_orders = get_distinct_orders(baskets).groupBy().count().scalar()
    lift = (
        F.expr("double(pair_orders)")
        * total_orders
        / F.expr("double(orders_a) * orders_b")
    )
    return pairs.select(
        "sku_a", "sku_b", "pair_orders", "orders_a", "orders_b", lift.alias("lift")
    )


def frequent_sku_sets(
    lines: DataFrame, min_orders: int = 10, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find bundle candidates: itemsets in at least `min_orders` orders and `min_support` of all orders.

    The minimum support bounds the number of frequent SKUs, and so the size of any collected basket.
    """
    baskets = _build_baskets(lines)
    threshold = max(
        min_orders, math.ceil(min_support * get_distinct_orders(baskets).count())
    )
    return find_frequent_itemsets(baskets, threshold).selectExpr(
        "array_join(skus, '|') AS sku_set", "size(skus) AS set_size", "order_count"
    )


def _build_baskets(lines: DataFrame) -> DataFrame:
    return stage(get_distinct_orders(lines, ["sku"]), "baskets")
