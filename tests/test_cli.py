"""End-to-end tests for the CLI."""

import pytest

from marginbook.cli import main
from marginbook.sources.store import TableStore
from tests.builders import rows
from tests.worked_example import FILES, write_files


def test_load_then_run_sql_script_and_report(spark, example_dir, tmp_path):
    tables_dir = str(tmp_path / "tables")
    results_dir = str(tmp_path / "results")
    script = tmp_path / "late.sql"
    script.write_text("SELECT id FROM orders WHERE date >= date_sub(:as_of, :days);")
    assert main(["load", "--input", example_dir, "--output", tables_dir]) == 0
    window_args = ["--as-of", "2025-04-01", "--days", "7"]
    assert (
        main(
            [
                "sql",
                str(script),
                "--input",
                tables_dir,
                "--output",
                results_dir,
                *window_args,
            ]
        )
        == 0
    )
    assert rows(TableStore(spark, results_dir).read("late")) == [(13,)]
    assert (
        main(
            [
                "report",
                "--loaded",
                "--input",
                tables_dir,
                "--output",
                results_dir,
                "--format=csv",
                *window_args,
            ]
        )
        == 0
    )
    assert rows(TableStore(spark, results_dir).read("order_lines"), "sku") == [
        ("BED-2",)
    ]


def test_strict_report_exits_with_1_on_invalid_input(store, tmp_path):
    input_dir = write_files(tmp_path / "in", {**FILES, "sellers.csv": "id,nickname\n"})
    assert (
        main(["report", "--input", input_dir, "--output", store.root, "--strict"]) == 1
    )


def test_query_result_is_published_under_query_name(store, empty_dir):
    assert (
        main(["query", "status_funnel", "--input", empty_dir, "--output", store.root])
        == 0
    )
    assert store.read("status_funnel").count() == 5


def test_negative_days_are_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--input", "in", "--output", "out", "--days=-1"])
    assert "must not be negative" in capsys.readouterr().err
