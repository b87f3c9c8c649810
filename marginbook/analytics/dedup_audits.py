"""Audits of deduplication decisions, their margin impact and undetected duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.money import round_money, total
from marginbook.functions.times import start_of_day
from marginbook.operators.checks import duplicate_external_id
from marginbook.operators.combine import add_placeholder_rows
from marginbook.operators.components import connected_components
from marginbook.operators.dedup import (
    PRIORITY_EXPR,
    record_priority,
    get_top_n_per_group,
    filter_to_window,
    select_winners,
)
from marginbook.operators.lines import (
    prune_items_by_min_id,
    line_margin,
    filter_records_with_lines,
)
from marginbook.operators.skew import lookup_join
from marginbook.operators.summary import aggregate_item_totals, join_item_totals
from marginbook.runtime.scratch import stage_if_large
from marginbook.window import ReportWindow

LINE_OUTCOMES = ("reported", "superseded", "outside_window", "orphan")


def dedup_decisions(records: DataFrame, window: ReportWindow) -> DataFrame:
    """Return the winning record, deciding rule and field conflicts for each order with multiple records."""
    recent = filter_to_window(records, window)
    duplicate_groups = (
        recent.groupBy("external_id")
        .agg(
            F.expr("count(*) AS record_count"),
            F.expr("min(channel) != max(channel) AS channel_conflict"),
            # Wrap seller_id in a struct so that min and max do not skip nulls.
            F.expr(
                "min(struct(seller_id)) != max(struct(seller_id)) AS seller_conflict"
            ),
            F.expr("min(status) != max(status) AS status_conflict"),
        )
        .filter("record_count > 1")
    )
    ranked_struct = "struct(place, id, delivered_at, updated_at)"
    top_two = (
        get_top_n_per_group(recent, "external_id", record_priority(), 2, "place")
        .groupBy("external_id")
        .agg(
            F.expr(f"min({ranked_struct}) AS winner"),
            F.expr(f"max({ranked_struct}) AS runner_up"),
        )
        .filter("runner_up.place = 2")
    )
    return duplicate_groups.join(top_two, "external_id").selectExpr(
        "external_id",
        "record_count",
        "winner.id AS winner_id",
        "runner_up.id AS runner_up_id",
        """CASE WHEN winner.delivered_at != runner_up.delivered_at THEN 'later_delivery'
                WHEN NOT winner.delivered_at <=> runner_up.delivered_at THEN 'has_delivery'
                WHEN winner.updated_at != runner_up.updated_at THEN 'later_update'
                ELSE 'lower_id' END AS decided_by""",
        "channel_conflict",
        "seller_conflict",
        "status_conflict",
    )


def find_duplicate_order_lines(
    records: DataFrame, items: DataFrame, window: ReportWindow
) -> DataFrame:
    """Return the lines that the duplicate check would flag if the report skipped deduplication."""
    items = prune_items_by_min_id(items, records, window)
    records_with_lines = filter_records_with_lines(
        filter_to_window(records, window), items
    )
    orders = stage_if_large(
        records_with_lines.selectExpr("id AS order_id", "external_id"),
        "orders-with-lines",
    )
    lines = line_margin(lookup_join(items, duplicate_external_id(orders), "order_id"))
    return lines.select(
        "order_id", "external_id", "sku", "qty", "revenue", "cost", "margin"
    )


def margin_reconciliation(
    records: DataFrame, items: DataFrame, window: ReportWindow
) -> DataFrame:
    """Aggregate all raw lines by the four `LINE_OUTCOMES`, so that totals reconcile with the source."""
    known_records = records.select(
        F.expr("id AS order_id"),
        (F.col("date") >= start_of_day(window.cutoff)).alias("is_recent"),
    )
    winners = select_winners(records, window).selectExpr(
        "id AS order_id", "true AS has_won"
    )
    outcome = """CASE WHEN has_won THEN 'reported'
                      WHEN is_recent THEN 'superseded'
                      WHEN NOT is_recent THEN 'outside_window'
                      ELSE 'orphan' END"""
    orders = (
        aggregate_item_totals(items)
        .join(known_records, "order_id", "left")
        .join(winners, "order_id", "left")
        .withColumn("outcome", F.expr(outcome))
    )
    return (
        add_placeholder_rows(orders, "outcome", LINE_OUTCOMES)
        .groupBy("outcome")
        .agg(
            F.expr("coalesce(sum(items_count), 0) AS items_count"),
            F.expr("count(order_id) AS order_ids"),
            total("revenue"),
            total("cost"),
        )
        .transform(line_margin)
    )


def winners_without_lines(
    records: DataFrame, items: DataFrame, window: ReportWindow
) -> DataFrame:
    """Return orders missing from the report because their winning record has no lines.

    The fallback is the order's highest-priority record that has lines, if any.
    """
    record_struct = "struct(order_id, items_count, margin)"
    candidates = filter_to_window(records, window).withColumn(
        "priority", F.expr(PRIORITY_EXPR)
    )
    return (
        join_item_totals(
            candidates, prune_items_by_min_id(items, records, window), how="left"
        )
        .groupBy("external_id")
        .agg(
            F.expr(f"max_by({record_struct}, priority) AS winner"),
            F.expr(
                f"max_by({record_struct}, priority) FILTER (WHERE items_count > 0) AS fallback"
            ),
        )
        .filter("winner.items_count IS NULL")
        .select(
            "external_id",
            "winner.order_id",
            F.expr("fallback.order_id AS fallback_id"),
            F.expr("coalesce(fallback.items_count, 0) AS fallback_items"),
            round_money(F.zeroifnull("fallback.margin")).alias("fallback_margin"),
        )
    )


def cutoff_changed_winners(
    records: DataFrame, items: DataFrame, window: ReportWindow
) -> DataFrame:
    """Return orders reported from a lower-priority record because their top record predates the cutoff."""
    record_struct = F.struct("id", "status")
    priority = F.expr(PRIORITY_EXPR)
    recent_priority = F.when(F.col("date") >= start_of_day(window.cutoff), priority)
    changed_winners = (
        records.groupBy("external_id")
        .agg(
            F.max_by(record_struct, recent_priority).alias("in_window"),
            F.max_by(record_struct, priority).alias("overall"),
        )
        .filter("in_window.id != overall.id")
        .selectExpr("*", "in_window.id")
    )
    return join_item_totals(
        changed_winners, prune_items_by_min_id(items, records, window), how="left"
    ).select(
        "external_id",
        F.expr("in_window.id AS window_id"),
        F.expr("in_window.status AS window_status"),
        F.expr("overall.id AS overall_id"),
        F.expr("overall.status AS overall_status"),
        round_money(F.zeroifnull("margin")).alias("window_margin"),
    )


def compute_line_fingerprints(items: DataFrame) -> DataFrame:
    """Compute a `fingerprint` of the lines of each `order_id`, independent of row order.

    The fingerprint is the line count and two sums of independent 64-bit line hashes. Sums support
    partial aggregation across partitions, so an order's lines never need to be collected.
    """
    hash_sums = [
        f"sum(CAST(xxhash64({seed}, sku, qty, revenue, cost) AS decimal(20,0))) AS hashes_{seed}"
        for seed in (1, 2)
    ]
    fingerprint = f"struct(count(*) AS lines, {', '.join(hash_sums)}) AS fingerprint"
    return items.groupBy("order_id").agg(F.expr(fingerprint))


def duplicate_order_clusters(records: DataFrame, items: DataFrame) -> DataFrame:
    """Cluster records of orders re-entered under another `external_id`, including transitive matches.

    Records are duplicates if they have the same date, non-null seller and lines. Clusters are the
    connected components of a graph of external ids. Each duplicate group links its ids to the
    lowest one rather than generating all pairwise edges.
    """
    match_keys = ["date", "seller_id", "fingerprint"]
    fingerprinted = stage_if_large(
        records.filter("seller_id IS NOT NULL")
        .join(compute_line_fingerprints(items), F.expr("id = order_id"))
        .select(*match_keys, "external_id"),
        "order-contents",
    )
    duplicate_groups = (
        fingerprinted.groupBy(*match_keys)
        .agg(
            F.expr("min(external_id) AS first_key"),
            F.expr("max(external_id) AS last_key"),
        )
        .filter("first_key != last_key")
    )
    edges = lookup_join(
        fingerprinted, stage_if_large(duplicate_groups, "copied-contents"), match_keys
    )
    components = connected_components(edges.select("external_id", "first_key")).toDF(
        "external_id", "component"
    )
    members = lookup_join(
        records.select("id", "external_id"), components, "external_id"
    )
    members = stage_if_large(members, "cluster-members")
    clusters = members.groupBy("component").agg(
        F.expr("min(id) AS cluster_id"),
        F.expr("count(*) AS cluster_records"),
        F.expr("count(DISTINCT external_id) AS cluster_keys"),
    )
    return lookup_join(members, clusters, "component").select(
        "id", "external_id", "cluster_id", "cluster_records", "cluster_keys"
    )
