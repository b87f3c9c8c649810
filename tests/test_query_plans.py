"""Check physical plans for performance problems that would not show up on small datasets."""

import pytest

from marginbook.queries import deduplication, margins, products, report, steps

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(query):
        query(spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_deduplication_pushes_down_filter_and_group_limit_before_single_shuffle(
    plan_of,
):
    plan = plan_of(deduplication.best_order_records)
    assert "GreaterThanOrEqual(date,2025-04-01T00:00)" in plan
    assert "row_number(), 1, Partial" in plan
    assert plan.count(") Exchange") == 1


def test_order_items_scan_prunes_unused_columns(plan_of):
    assert "struct<order_id:bigint>" in plan_of(report.status_funnel)
    pruned_schema = "struct<order_id:bigint,revenue:decimal(18,2),cost:decimal(18,2)>"
    assert pruned_schema in plan_of(report.seller_summary)


def test_export_filter_is_pushed_down_to_order_items_scan(plan_of):
    assert "LessThanOrEqual(qty,0)" in plan_of(steps.non_positive_qty)


def test_min_recent_order_id_is_pushed_down_to_order_items_scan(plan_of):
    assert "GreaterThanOrEqual(order_id," in plan_of(report.channel_margin)


def test_multi_window_summary_scans_each_table_once(plan_of):
    main_plan, min_id_plan = plan_of(margins.multi_window_summary).split(
        "= Subqueries ="
    )
    assert main_plan.count(") Scan parquet") == 3
    assert min_id_plan.count(") Scan parquet") == 1
    assert "struct<id:bigint,date:timestamp_ntz>" in min_id_plan


@pytest.mark.parametrize(
    "query", [report.seller_summary, report.check_summary, steps.unknown_seller]
)
def test_large_input_plan_has_no_broadcast_cartesian_or_python_operators(
    plan_of, query
):
    plan = plan_of(query)
    assert [
        operator
        for operator in ("Broadcast", "Cartesian", "Python")
        if operator in plan
    ] == []


def test_sql_export_scans_order_items_once_and_samples_one_column(
    spark, awkward_dir, capsys
):
    export_df = report.sql_script_export(spark, awkward_dir)
    export_df.collect()
    export_df.explain()
    executed_plan = capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]
    assert executed_plan.count("ReadSchema: struct<order_id:bigint,") == 1
    assert executed_plan.count("ReadSchema: struct<order_id:bigint>") == 1


def test_frequent_sku_sketch_uses_single_parallel_scan(plan_of):
    plan = plan_of(products.approx_frequent_skus)
    assert plan.count("struct<sku:string>") == 1 and "Coalesce" not in plan
