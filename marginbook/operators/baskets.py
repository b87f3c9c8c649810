"""Market basket analysis: find products that are frequently ordered together.

The input must be unique on `order_id` and `sku`. Counts are exact for baskets of any size.
Candidates are generated only from products that can still reach the minimum support.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.operators.dedup import get_top_n_per_group
from marginbook.operators.skew import lookup_join, semi_join
from marginbook.runtime.scratch import stage_if_large, stage
from marginbook.runtime.session import get_shuffle_partitions

# Maximum basket size for generating pairs within a single row. Larger baskets are tiled.
TILE_SIZE = 256

_PAIR_COLUMNS = ["sku_a", "sku_b"]


def count_frequent_skus(baskets: DataFrame, min_orders: int) -> DataFrame:
    """Return the SKUs that appear in at least `min_orders` baskets, with their `order_count`."""
    counts = baskets.groupBy("sku").agg(F.expr("count(*) AS order_count"))
    return counts.filter(f"order_count >= {min_orders}")


def find_frequent_pairs(
    baskets: DataFrame, min_orders: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return pairs `sku_a` < `sku_b` found in at least `min_orders` baskets, counted in `pair_orders`.

    Callers should first filter out SKUs below `min_orders`, which cannot be in a frequent pair.
    """
    sizes = baskets.groupBy("order_id").agg(F.expr("count(*) AS size"))
    large_sizes = stage(sizes.filter(f"size > {tile_size}"), "large-baskets")
    small_baskets = _deduplicate_baskets(
        lookup_join(baskets, large_sizes, "order_id", "left_anti")
    )
    pairs = small_baskets.selectExpr(
        "*", "posexplode(skus) AS (position, sku_a)"
    ).selectExpr(
        "sku_a",
        "explode(slice(skus, position + 2, size(skus))) AS sku_b",
        "copies AS pair_orders",
    )
    if not large_sizes.isEmpty():
        large_baskets = lookup_join(baskets, large_sizes, "order_id")
        pairs = _add_large_basket_counts(
            pairs, stage(large_baskets, "large-baskets"), min_orders, tile_size
        )
    return _sum_pair_counts(pairs).filter(f"pair_orders >= {min_orders}")


def find_frequent_itemsets(baskets: DataFrame, min_orders: int) -> DataFrame:
    """Return all itemsets found in at least `min_orders` baskets, as sorted `skus` and `order_count`.

    Itemsets grow by one SKU per level. For each frequent itemset, only the basket suffixes that
    follow it are carried to the next level, and identical suffixes are aggregated. Spark's FP-growth
    is not used because it serialises trees recursively and overflows the stack on a long basket.
    """
    frequent_skus = stage(count_frequent_skus(baskets, min_orders), "frequent-sets")
    levels = [frequent_skus.selectExpr("array(sku) AS skus", "order_count")]
    distinct_baskets = _deduplicate_baskets(semi_join(baskets, frequent_skus, "sku"))
    prefixes = _extend_itemsets(
        distinct_baskets.selectExpr(
            "CAST(array() AS array<string>) AS skus", "skus AS rest", "copies"
        )
    )
    while True:
        candidates = _extend_itemsets(stage(_project_suffixes(prefixes), "remainders"))
        counts = candidates.groupBy("skus").agg(F.expr("sum(copies) AS order_count"))
        level = stage(counts.filter(f"order_count >= {min_orders}"), "frequent-sets")
        if level.isEmpty():
            return reduce(DataFrame.union, levels)
        levels.append(level)
        prefixes = lookup_join(candidates, level, "skus", "left_semi")


def _deduplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Return distinct baskets of two or more SKUs as sorted `skus`, with their count in `copies`."""
    return (
        baskets.groupBy("order_id")
        .agg(F.expr("sort_array(collect_list(sku)) AS skus"))
        .filter("size(skus) > 1")
        .groupBy("skus")
        .agg(F.expr("count(*) AS copies"))
    )


def _extend_itemsets(suffixes: DataFrame) -> DataFrame:
    """Extend each `skus` itemset with each SKU in its suffix `rest`, recording that SKU's `position`."""
    exploded = suffixes.selectExpr("*", "posexplode(rest) AS (position, sku)")
    return exploded.selectExpr(
        "concat(skus, array(sku)) AS skus", "rest", "position", "copies"
    )


def _project_suffixes(extensions: DataFrame) -> DataFrame:
    return (
        extensions.filter("position + 1 < size(rest)")
        .groupBy("skus", F.expr("slice(rest, position + 2, size(rest)) AS rest"))
        .agg(F.expr("sum(copies) AS copies"))
    )


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.expr("sum(pair_orders) AS pair_orders"))


def _add_large_basket_counts(
    pairs: DataFrame, large_baskets: DataFrame, min_orders: int, tile_size: int
) -> DataFrame:
    """Add counts from large baskets to `pairs` without enumerating all of their pairs.

    Candidate generation excludes each SKU from its `min_orders` - 1 largest baskets. A frequent
    pair is still generated by the smallest basket containing it, and the deferred baskets are then
    probed for candidate pairs only. One or two very large baskets therefore generate no pairs.
    """
    item_keys = ["order_id", "sku"]
    largest_per_sku = get_top_n_per_group(
        large_baskets, "sku", [F.desc("size"), "order_id"], min_orders - 1, "_place"
    )
    deferred_items = stage(largest_per_sku.select(*item_keys), "held-back")
    candidates = stage_if_large(
        _sum_pair_counts(
            pairs.union(
                _generate_tiled_pairs(
                    large_baskets.join(deferred_items, item_keys, "left_anti"),
                    tile_size,
                )
            )
        ),
        "pairs",
    )
    deferred_by_sku = deferred_items.groupBy("sku").agg(F.collect_list("order_id"))
    probes = candidates
    for sku_col in _PAIR_COLUMNS:
        probes = lookup_join(
            probes, deferred_by_sku.toDF(sku_col, f"held_{sku_col}"), sku_col, "left"
        )
    deferred_orders_expr = (
        "array_union(coalesce(held_sku_a, array()), coalesce(held_sku_b, array()))"
    )
    probes = probes.selectExpr(
        *_PAIR_COLUMNS, f"explode({deferred_orders_expr}) AS order_id"
    )
    for sku_col in _PAIR_COLUMNS:
        basket_items = large_baskets.selectExpr("order_id", f"sku AS {sku_col}")
        probes = probes.join(basket_items, ["order_id", sku_col], "left_semi")
    return candidates.union(probes.selectExpr(*_PAIR_COLUMNS, "1L AS pair_orders"))


def _generate_tiled_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Generate SKU pairs, splitting each basket into tiles to distribute its work across tasks."""
    tiles = (
        basket_items.withColumn("tiles", F.expr(f"ceil(size / {tile_size})"))
        .groupBy("order_id", "tiles", F.expr("pmod(xxhash64(sku), tiles) AS tile"))
        .agg(F.expr("collect_list(sku) AS skus"))
    )
    tile_indices_expr = "explode(sequence(0L, tiles - 1))"
    left = tiles.selectExpr(
        "order_id", "tile AS row", f"{tile_indices_expr} AS col", "skus AS skus_a"
    )
    right = tiles.selectExpr(
        "order_id", f"{tile_indices_expr} AS row", "tile AS col", "skus AS skus_b"
    )
    join_keys = ["order_id", "row", "col"]
    # Set the partition count explicitly, or AQE would coalesce these few rows into one slow task.
    num_partitions = get_shuffle_partitions(basket_items.sparkSession)
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right, join_keys)
        .selectExpr("explode(skus_a) AS sku_a", "skus_b")
        .selectExpr("sku_a", "explode(skus_b) AS sku_b", "1L AS pair_orders")
        .filter("sku_a < sku_b")
    )
