"""Test basket mining and connected components against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from marginbook.analytics.dedup_audits import duplicate_order_clusters
from marginbook.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from marginbook.operators.components import connected_components
from marginbook.runtime.session import SMALL_INPUT_BYTES, configured
from marginbook.schemas import ORDER_ITEMS, ORDERS
from tests.builders import (
    make_df_from_columns,
    make_df,
    item,
    record,
    rows,
    sorted_rows,
)


def make_baskets_df(spark, baskets):
    basket_items = [
        (order_id, f"{sku:05d}")
        for order_id, basket in enumerate(baskets)
        for sku in basket
    ]
    order_ids, skus = zip(*basket_items, strict=True)
    return make_df_from_columns(spark, order_id=order_ids, sku=skus)


def brute_force_frequent_itemsets(baskets, sizes, min_orders):
    counts = Counter(
        tuple(f"{sku:05d}" for sku in skus)
        for basket in baskets
        for size in sizes
        for skus in combinations(sorted(basket), size)
    )
    return {skus: count for skus, count in counts.items() if count >= min_orders}


@pytest.mark.parametrize(
    ("min_orders", "tile_size"), [(3, 100), (3, 4), (1, 4), (5, 2)]
)
def test_frequent_pairs_are_exact_for_any_tile_size(spark, min_orders, tile_size):
    rng = random.Random(min_orders)
    baskets = [
        rng.sample(range(30), rng.choice([1, 2, 3, 4, 5, 12, 30])) for _ in range(25)
    ] + [[1, 2]] * 3
    pairs = find_frequent_pairs(make_baskets_df(spark, baskets), min_orders, tile_size)
    assert {(a, b): n for a, b, n in rows(pairs)} == brute_force_frequent_itemsets(
        baskets, [2], min_orders
    )


def test_large_baskets_are_counted_without_enumerating_all_pairs(spark):
    baskets = make_baskets_df(
        spark, [range(40_000), range(30_000), [1, 2], [3, 39_999]]
    )
    assert rows(find_frequent_pairs(baskets, min_orders=3)) == [("00001", "00002", 3)]


def test_frequent_itemsets_of_all_sizes_match_brute_force(spark):
    rng = random.Random(0)
    baskets = [rng.sample(range(9), rng.randint(1, 6)) for _ in range(40)] + [
        range(5)
    ] * 4
    itemsets = {
        tuple(skus): count
        for skus, count in rows(
            find_frequent_itemsets(make_baskets_df(spark, baskets), 5)
        )
    }
    assert itemsets == brute_force_frequent_itemsets(baskets, range(1, 7), 5)
    assert max(map(len, itemsets)) >= 4


@pytest.mark.parametrize(
    "small_bytes", [10**7, 1500, 0], ids=["broadcast", "mixed", "shuffled"]
)
def test_connected_components_of_chain_and_star_graphs(spark, small_bytes):
    nodes = random.Random(0).sample(range(10**6), 400)
    chain = nodes[:300]
    star = nodes[300:397]
    pair = nodes[397:399]
    loop_node = nodes[399]
    edges = [
        *pairwise(chain),
        *[(leaf, star[0]) for leaf in star],
        pair,
        pair[::-1],
        (loop_node, loop_node),
    ]
    a, b = zip(*edges, strict=True)
    with configured(spark, {SMALL_INPUT_BYTES: small_bytes}):
        labels = rows(
            connected_components(make_df_from_columns(spark, a=a, b=b)),
            "node",
            "component",
        )

    nodes_by_component = {}
    for node, component in labels:
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, pair])
    )
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_orders_are_clustered_by_shared_keys_and_identical_lines(spark):
    records = [
        *[record(1, "A"), record(2, "B")],
        *[record(3, "B", "2025-05-02"), record(4, "C", "2025-05-02")],
        record(5, "one copy of a line too few"),
        record(6, "other seller", seller_id=2),
        *[
            record(7, "no seller", seller_id=None),
            record(8, "no seller either", seller_id=None),
        ],
        *[record(9, "no lines"), record(10, "no lines either")],
    ]
    skus = {1: "XXY", 2: "YXX", 3: "Z", 4: "Z", 5: "XY", 6: "XXY", 7: "XXY", 8: "XXY"}
    items = [item(order_id, sku) for order_id in skus for sku in skus[order_id]]
    clusters = duplicate_order_clusters(
        make_df(spark, ORDERS, records), make_df(spark, ORDER_ITEMS, items)
    )
    assert sorted_rows(clusters) == [
        (n, key, 1, 4, 3) for n, key in enumerate("ABBC", start=1)
    ]
