"""Test CSV reading, validation and writing. The malformed input is synthetic test data."""

import csv
import gzip
import io
import random
from decimal import Decimal
from pathlib import Path

import pytest

from marginbook.plans.exports import export_orders_csv, read_exported_csv_records
from marginbook.runtime.session import configured
from marginbook.schemas import CSV_RECORDS, ORDER_ITEMS, ORDERS, SELLERS
from marginbook.sources import csv_files
from marginbook.sources.csv_files import from_record_table, read_csv_files
from marginbook.sources.csv_tables import scan_csv, cast_to_schema
from marginbook.sources.delivery import Delivery
from tests.awkward_data import LONG_MULTILINE_KEY, KEYS
from tests.builders import make_csv_records, make_df, record, rows, sorted_rows
from tests.worked_example import write_files


def make_csv_delivery(spark, folder, table):
    return Delivery(spark, lambda _: read_csv_files(spark, str(folder)), [table])


def load_typed_csv(spark, table, lines):
    files = from_record_table(
        make_df(
            spark, CSV_RECORDS, make_csv_records("f", [",".join(table.columns), *lines])
        )
    )
    return cast_to_schema(scan_csv(files, table), table)


@pytest.mark.usefixtures("as_if_large")
def test_file_split_across_partitions_matches_python_csv_module(spark, tmp_path):
    rng = random.Random(1)
    fragments = ["a", "дуб", ",", '"', "\n", "\n", "\r\n", "\\", " "]
    sellers = [
        (str(n), "".join(rng.choices(fragments, k=rng.randint(1, 9))))
        for n in range(300)
    ]
    sellers.append(("300", "long\n" * 400))
    buffer = io.StringIO()
    csv.writer(buffer).writerows([SELLERS.columns, *sellers])
    folder = write_files(tmp_path, {"sellers.csv": buffer.getvalue()})

    with configured(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        assert csv_files.read_text_lines(spark.read, folder).rdd.getNumPartitions() > 10
        scanned = scan_csv(read_csv_files(spark, folder), SELLERS)
    assert sorted_rows(scanned, "id", "name") == sorted(sellers)


def test_validation_errors_are_reported_with_line_numbers(spark, tmp_path):
    files = {
        "a.csv": 'name,id\r\n"two\nlines",1\r\nshort\r\n\r\n,2\r\nx,n/a\r\n,n/a\r\ntwin,007\r\n',
        "b +%/c.csv": "id,name\n7,twin\n1,x,extra",
        "unknown.csv": "id,name,remark\n8,x,y\n",
        "header_only.csv": "id\n",
    }
    delivery = make_csv_delivery(spark, write_files(tmp_path, files), SELLERS)

    assert rows(delivery.sound_rows(SELLERS)) == [(1, "two\nlines")]
    assert sorted_rows(delivery.quarantine().drop("source_name")) == [
        ("a.csv", 4, "wrong_width", "short"),
        ("a.csv", 5, "wrong_width", ""),
        ("a.csv", 6, "missing_value", ",2"),
        ("a.csv", 7, "bad_value", "x,n/a"),
        ("a.csv", 8, "missing_value", ",n/a"),
        ("a.csv", 9, "duplicate_id", "twin,007"),
        ("b +%/c.csv", 2, "duplicate_id", "7,twin"),
        ("b +%/c.csv", 3, "wrong_width", "1,x,extra"),
        ("unknown.csv", 2, "bad_header", "8,x,y"),
    ]
    assert sorted_rows(delivery.file_verdicts().drop("source_name")) == [
        ("a.csv", True, 7, 6, "wrong_width", False),
        ("b +%/c.csv", True, 2, 2, "duplicate_id", False),
        ("header_only.csv", False, 0, 0, None, False),
        ("unknown.csv", False, 1, 1, "bad_header", False),
    ]


def test_malformed_quotes_do_not_drop_valid_records(spark, tmp_path):
    text = 'id,name\n1,72" wide\n2,"a\nb"\n"3,open\n4,x\n5,y\n6,30" deep\n"7,never closed\n8,z\n'
    delivery = make_csv_delivery(spark, write_files(tmp_path, {"s.csv": text}), SELLERS)
    valid_rows = [
        (1, '72" wide'),
        (2, "a\nb"),
        (4, "x"),
        (5, "y"),
        (6, '30" deep'),
        (8, "z"),
    ]
    assert sorted_rows(delivery.sound_rows(SELLERS)) == valid_rows
    assert sorted_rows(delivery.quarantine(), "record_no") == [(5,), (9,)]


def test_long_multiline_field_is_parsed_as_one_record(spark, store):
    records = make_df(spark, ORDERS, [record(1, LONG_MULTILINE_KEY), record(2, "B")])
    folder = export_orders_csv(store, records)
    assert sorted_rows(read_exported_csv_records(store.snapshot()), "id") == [
        (1,),
        (2,),
    ]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        scanned = scan_csv(read_csv_files(spark, folder), ORDERS)
    assert sorted_rows(scanned, "id", "external_id") == [
        ("1", LONG_MULTILINE_KEY),
        ("2", "B"),
    ]
    assert sorted_rows(
        make_csv_delivery(spark, folder, ORDERS).sound_rows(ORDERS)
    ) == sorted_rows(records)


def test_byte_order_mark_is_ignored_in_record_tables(spark):
    files = from_record_table(
        make_df(spark, CSV_RECORDS, make_csv_records("f", ['\ufeff"id",name', "1,Elm"]))
    )
    assert rows(Delivery(spark, lambda _: files, [SELLERS]).sound_rows(SELLERS)) == [
        (1, "Elm")
    ]


def test_unclosed_quote_does_not_match_quote_in_later_record(spark, tmp_path):
    text = 'id,name\n"1,open\n2,x\n3,"a\nb"\n4,",\n"\n'
    delivery = make_csv_delivery(spark, write_files(tmp_path, {"s.csv": text}), SELLERS)
    assert sorted_rows(delivery.sound_rows(SELLERS)) == [
        (2, "x"),
        (3, "a\nb"),
        (4, ",\n"),
    ]
    assert rows(delivery.quarantine(), "record_text") == [('"1,open',)]


def test_delivery_raises_if_source_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="sellers"):
        Delivery.from_folder(spark, str(tmp_path))


def test_byte_order_mark_compression_and_wrong_encoding(spark, tmp_path):
    (tmp_path / "marked.csv").write_bytes("id,name\n1,Дуб\n".encode("utf-8-sig"))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"name,id\nElm,2\n"))
    (tmp_path / "legacy.csv").write_bytes("id,name\n3,Дуб\n".encode("cp1251"))
    delivery = make_csv_delivery(spark, tmp_path, SELLERS)
    assert sorted_rows(delivery.sound_rows(SELLERS)) == [(1, "Дуб"), (2, "Elm")]
    assert rows(delivery.quarantine(), "file_name", "reason") == [
        ("legacy.csv", "bad_value")
    ]


def test_numbers_must_use_plain_notation_and_be_in_range(spark):
    lines = [
        "007,NULL,-0,0.005,-1.994",
        '"-9223372036854775808"," ",1,9999999999999999.994,0',
        '9223372036854775808,"",2.0,9999999999999999.995,1e3',
        ' 1,a,+1,.5,"12,50"',
    ]
    assert rows(load_typed_csv(spark, ORDER_ITEMS, lines).drop("file_name")) == [
        (7, "NULL", 0, Decimal("0.01"), Decimal("-1.99"), False, ""),
        (-(2**63), " ", 1, Decimal("9999999999999999.99"), 0, False, ""),
        (None, None, None, None, None, True, "order_id,sku,qty,revenue,cost"),
        (None, "a", None, None, None, True, "order_id,qty,revenue,cost"),
    ]


def test_nullable_timestamps_may_be_empty_but_not_invalid(spark):
    valid = ["", "2024-02-29T23:59:59"]
    invalid = [
        "2025-02-29T00:00:00",
        "2025-01-01",
        "2025-01-01T00:00:00+03:00",
        "2025-01-01T00:00:60",
    ]
    lines = [
        f"1,A,2025-01-01T00:00:00,web,,paid,2025-01-01T00:00:00,{timestamp}"
        for timestamp in valid + invalid
    ]
    assert (
        rows(load_typed_csv(spark, ORDERS, lines), "bad_columns")
        == [("",)] * 2 + [("delivered_at",)] * 4
    )


def test_exported_orders_round_trip(spark, store):
    originals = [
        record(n, key, "2025-03-09T02:30", seller_id=None)
        for n, key in enumerate(KEYS)
        if key
    ]
    records = make_df(spark, ORDERS, originals)
    export_orders_csv(store, make_df(spark, ORDERS, [record(99, "replaced")]))
    folder = export_orders_csv(store, records.repartition(3))

    file_contents = [
        path.read_text(encoding="utf-8") for path in Path(folder).glob("*.csv")
    ]
    assert [text.partition("\n")[0] for text in file_contents] == [
        ",".join(ORDERS.columns)
    ] * 3
    assert sorted_rows(
        make_csv_delivery(spark, folder, ORDERS).sound_rows(ORDERS)
    ) == sorted_rows(records)
    assert sorted_rows(store.read("orders")) == sorted_rows(records)
