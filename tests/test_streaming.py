"""Tests for streaming jobs, restarting from the checkpoint after each new input file."""

import os
import shutil
from itertools import count
from pathlib import Path

import pytest

from marginbook.queries.defaults import WINDOW
from marginbook.schemas import ORDER_CHANGES, ORDER_ITEMS, ORDERS, SELLERS
from marginbook.sources.store import TableStore
from marginbook.streaming import changes, ingest, orders
from marginbook.streaming.runner import (
    CheckpointMismatchError,
    StreamOptions,
    start_foreach_batch_query,
    read_table_stream,
)
from tests.awkward_data import LONG_MULTILINE_KEY
from tests.builders import (
    to_datetime,
    make_df,
    item,
    record,
    rows,
    sorted_rows,
    spoil_other_buckets,
    make_multi_bucket_records,
    write_parquet,
    count_written_rows,
)
from tests.worked_example import write_files


class LandingZone:
    """A landing directory for one table's input files."""

    def __init__(self, root, table):
        self.table = table
        self.folder = str(root / table.name)
        self._numbers = count()
        Path(self.folder).mkdir()

    def land(self, *new_rows):
        write_parquet(
            Path(self.folder, f"{next(self._numbers)}.parquet"), self.table, new_rows
        )


@pytest.fixture
def records(tmp_path):
    return LandingZone(tmp_path, ORDERS)


@pytest.fixture
def items(tmp_path):
    return LandingZone(tmp_path, ORDER_ITEMS)


@pytest.fixture
def feed(tmp_path):
    return LandingZone(tmp_path, ORDER_CHANGES)


def remove_last_checkpoint_commit(store):
    """Delete the last checkpoint commit to simulate a crash just after the batch was written."""
    commits_dir = Path(store.root, "_checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


def make_change_record(
    change_id, record_id, updated_at, status="paid", key="A", **columns
):
    return record(
        record_id,
        key,
        change_id=change_id,
        updated_at=updated_at,
        status=status,
        **columns,
    )


def test_tables_are_readable_before_first_input_file(store, records):
    orders.track_best_orders(store, records.folder, WINDOW).awaitTermination()
    assert rows(store.read(orders.BEST_ORDERS_TABLE), "id", "records_seen") == []


def test_csv_files_are_ingested_exactly_once_regardless_of_age(store, tmp_path):
    folder = write_files(
        tmp_path / "in",
        {"1.csv": 'id,name\n1,"a\nb"\nx,y\n', "2.csv": "name,id\nc,1\n"},
    )
    ingest.ingest_csv(
        store, folder, SELLERS, StreamOptions(files_per_batch=1)
    ).awaitTermination()
    remove_last_checkpoint_commit(store)
    write_files(tmp_path / "in", {"3.csv": "id\n3\n"})
    os.utime(tmp_path / "in" / "3.csv", (10**9, 10**9))
    ingest.ingest_csv(store, folder, SELLERS).awaitTermination()

    assert sorted_rows(store.read("sellers")) == [
        ("1.csv", 1, "a\nb"),
        ("2.csv", 1, "c"),
    ]
    quarantined_rows = sorted_rows(store.read("quarantine"))
    assert quarantined_rows == [
        ("1.csv", 4, "x,y", "bad_value"),
        ("3.csv", 2, "3", "bad_header"),
    ]


def test_alerts_repeat_for_duplicate_lines_but_not_for_replayed_batches(
    store, items, example
):
    for batch in ([item(1), item(9), item(77, qty=0)], [item(1, revenue=1)] * 2):
        items.land(*batch)
        ingest.stream_line_alerts(
            store, items.folder, example.records, example.sellers
        ).awaitTermination()
        remove_last_checkpoint_commit(store)
    assert sorted_rows(store.read(ingest.ALERTS_TABLE), "check_name", "order_id") == [
        *[("negative_margin", 1)] * 2,
        ("non_positive_qty", 77),
        ("unknown_order", 77),
        ("unknown_seller", 9),
    ]


def test_only_higher_ranked_record_replaces_winner(store, records):
    steps = [
        (
            [record(5, "A"), record(6, "A", "2025-01-01", delivered_at="2025-07-01")],
            (5, 1),
        ),
        ([record(7, "A", delivered_at="2025-05-03")], (7, 2)),
        ([record(1, "A", updated_at="2025-06-01")], (7, 3)),
    ]
    for batch, expected in steps:
        records.land(*batch)
        orders.track_best_orders(store, records.folder, WINDOW).awaitTermination()
        assert rows(store.read(orders.BEST_ORDERS_TABLE), "id", "records_seen") == [
            expected
        ]
        remove_last_checkpoint_commit(store)


def test_summary_includes_lines_arriving_before_or_after_their_record(
    store, records, items, example
):
    steps = [
        ([record(1, "A")], [item(1), item(2, revenue=20)], ("web", 10, 1, 1)),
        (
            [record(2, "A", channel="shop", delivered_at="2025-05-09")],
            [item(1)],
            ("shop", 20, 1, 1),
        ),
        ([], [item(2, revenue=20)], ("shop", 40, 2, 1)),
    ]
    for new_records, new_items, expected in steps:
        records.land(*new_records)
        items.land(*new_items)
        query = orders.track_seller_summary(
            store, records.folder, items.folder, example.sellers, WINDOW
        )
        query.awaitTermination()
        summary_df = store.read(orders.SUMMARY_TABLE)
        assert rows(
            summary_df, "channel", "revenue", "items_count", "unique_orders"
        ) == [expected]


def test_summary_batch_does_not_rewrite_unchanged_winners(
    store, records, items, example
):
    def run_summary_stream():
        orders.track_seller_summary(
            store, records.folder, items.folder, example.sellers, WINDOW
        ).awaitTermination()
        return sorted_rows(
            store.read(orders.SUMMARY_TABLE),
            "channel",
            "revenue",
            "items_count",
            "unique_orders",
        )

    records.land(*[record(n, f"k{n}") for n in range(500)])
    items.land(*[item(n) for n in range(501)])
    run_summary_stream()
    initial_row_count = count_written_rows(store)
    records.land(record(500, "k0", channel="shop", delivered_at="2025-05-09"))
    items.land(item(1))
    assert run_summary_stream() == [("shop", 10, 1, 1), ("web", 5000, 500, 499)]
    assert count_written_rows(store) - initial_row_count == 4

    records.land(record(501, "k0", updated_at="2025-06-01"))
    items.land(item(0), item(500), item(501))
    assert run_summary_stream() == [("shop", 20, 2, 1), ("web", 5000, 500, 499)]


def test_batch_shuffle_partitions_are_independent_of_state_partitions(
    spark, store, records
):
    def capture_shuffle_partitions(update, batch_df):
        update.notes["partitions"] = batch_df.sparkSession.conf.get(
            "spark.sql.shuffle.partitions"
        )

    records.land(record(1, "A"))
    options = StreamOptions(state_partitions=1)
    stream_df = read_table_stream(spark, records.folder, ORDERS, options)
    start_foreach_batch_query(
        store, [], stream_df, capture_shuffle_partitions, options
    ).awaitTermination()
    assert store.snapshot().notes["partitions"] == spark.conf.get(
        "spark.sql.shuffle.partitions"
    )


def test_late_record_merges_two_bursts(store, records):
    def ingest_and_get_bursts(*times):
        records.land(
            *[record(0, "A", updated_at=f"2025-05-01T{time}") for time in times]
        )
        orders.track_resend_bursts(store, records.folder).awaitTermination()
        bursts = sorted_rows(
            store.read(orders.BURSTS_TABLE), "burst_start", "burst_end", "record_count"
        )
        return [
            (f"{start:%H:%M}", f"{end:%H:%M}", record_count)
            for start, end, record_count in bursts
        ]

    initial_bursts = ingest_and_get_bursts(
        "10:00", "10:00", "11:00", "11:20", "11:50:01"
    )
    assert initial_bursts == [("10:00", "10:00", 2), ("11:00", "11:20", 2)]
    assert ingest_and_get_bursts("10:30") == [("10:00", "11:20", 5)]


def test_hourly_counts_deduplicate_redeliveries_and_include_late_changes(store, feed):
    first_change = make_change_record(1, 1, "2025-03-09T02:59")
    for batch in (
        [first_change, make_change_record(2, 1, "2025-07-01T10:00")],
        [first_change, make_change_record(3, 1, "2025-03-09T02:59")],
    ):
        feed.land(*batch)
        changes.count_hourly_changes(store, feed.folder).awaitTermination()
        remove_last_checkpoint_commit(store)
    counts = sorted_rows(
        store.read(changes.HOURLY_CHANGES_TABLE), "hour_start", "changes"
    )
    assert counts == [
        (to_datetime("2025-03-09T02:00"), 2),
        (to_datetime("2025-07-01T10:00"), 1),
    ]


def test_funnel_counts_update_when_winner_changes(spark, store, feed):
    initial_df = make_df(
        spark,
        ORDERS,
        [record(1, "A", channel="shop"), record(2, "A", status="created")],
    )
    key_change = make_change_record(7, 1, "2025-07-01", "shipped", key="B")
    for batch in (
        [key_change],
        [key_change, make_change_record(8, 1, "2025-02-01", "cancelled")],
    ):
        feed.land(*batch)
        changes.track_status_counts(
            store, feed.folder, initial_df, WINDOW
        ).awaitTermination()
        funnels = sorted_rows(
            changes.read_channel_funnels(store.snapshot()).drop("status")
        )
        assert funnels == [
            ("web", 1, 1),
            ("web", 2, 0),
            ("web", 3, 0),
            ("web", 4, 1),
            ("web", 5, 0),
        ]


def test_funnel_batch_does_not_rewrite_unchanged_records(spark, store, feed):
    initial_df = make_df(spark, ORDERS, [record(n, f"k{n}") for n in range(500)])
    changes.track_status_counts(
        store, feed.folder, initial_df, WINDOW
    ).awaitTermination()
    initial_row_count = count_written_rows(store)
    feed.land(
        *[
            make_change_record(n, n, "2025-07-01", "shipped", key=f"k{n}")
            for n in range(20)
        ]
    )
    changes.track_status_counts(
        store, feed.folder, initial_df, WINDOW
    ).awaitTermination()
    assert count_written_rows(store) - initial_row_count == 2 * 20
    assert sorted_rows(store.read(changes.STATUS_COUNTS_TABLE)) == [
        ("web", "paid", 480),
        ("web", "shipped", 20),
    ]


def test_rekeyed_or_out_of_window_record_is_excluded_from_previous_order_ranking(
    spark, store, feed
):
    initial_df = make_df(
        spark,
        ORDERS,
        [record(1, "A", status="delivered", delivered_at="2025-05-09"), record(2, "A")],
    )
    steps = [
        (
            [make_change_record(1, 1, "2025-07-01", "shipped", key="B")],
            ["paid", "shipped"],
        ),
        (
            [
                make_change_record(2, 2, "2025-07-02", "created"),
                make_change_record(3, 1, "2025-07-02", key="B", date="2025-01-01"),
            ],
            ["created"],
        ),
        (
            [
                make_change_record(4, 1, "2025-07-03", "cancelled"),
                make_change_record(5, 3, "2025-05-01", key="B"),
            ],
            ["cancelled", "paid"],
        ),
    ]
    for batch, expected in steps:
        feed.land(*batch)
        changes.track_status_counts(
            store, feed.folder, initial_df, WINDOW
        ).awaitTermination()
        assert sorted_rows(store.read(changes.STATUS_COUNTS_TABLE)) == [
            ("web", status, 1) for status in expected
        ]


def test_stalled_orders_are_added_and_removed(store, feed):
    steps = [
        (
            [
                make_change_record(1, 1, "2025-07-01"),
                make_change_record(2, 2, "2025-07-04"),
                make_change_record(3, 3, "2025-06-01"),
            ],
            [3],
        ),
        (
            [
                make_change_record(4, 4, "2025-07-04T00:00:01"),
                make_change_record(5, 5, "2025-05-01"),
            ],
            [1, 3, 5],
        ),
        (
            [
                make_change_record(6, 1, "2025-07-03"),
                make_change_record(7, 3, "2025-06-02", "cancelled"),
            ],
            [5],
        ),
    ]
    for batch, expected in steps:
        feed.land(*batch)
        changes.track_stalled_orders(store, feed.folder).awaitTermination()
        assert sorted_rows(store.read(changes.STALLED_ORDERS_TABLE), "id") == [
            (n,) for n in expected
        ]


def test_store_with_missing_checkpoint_is_rejected(spark, store, records, tmp_path):
    records.land(record(1, "A"))
    orders.track_best_orders(store, records.folder, WINDOW).awaitTermination()
    copied_root = shutil.copytree(
        store.root, tmp_path / "copy", ignore=shutil.ignore_patterns("_checkpoint")
    )
    with pytest.raises(CheckpointMismatchError):
        orders.track_best_orders(
            TableStore(spark, str(copied_root)), records.folder, WINDOW
        )


def test_long_multiline_record_is_ingested_as_single_row(store, tmp_path):
    folder = write_files(
        tmp_path / "in[1]", {"1.csv": f'id,name\n1,"{LONG_MULTILINE_KEY}"\n'}
    )
    ingest.ingest_csv(store, folder, SELLERS).awaitTermination()
    assert rows(store.read("sellers")) == [("1.csv", 1, LONG_MULTILINE_KEY)]


@pytest.mark.parametrize(
    "job", ["best", "summary", "bursts", "hourly", "funnel", "stalled"]
)
def test_single_row_batch_reads_only_affected_buckets(
    spark, store, records, items, feed, example, job
):
    start_query = {
        "best": lambda: orders.track_best_orders(store, records.folder, WINDOW),
        "summary": lambda: orders.track_seller_summary(
            store, records.folder, items.folder, example.sellers, WINDOW
        ),
        "bursts": lambda: orders.track_resend_bursts(store, records.folder),
        "hourly": lambda: changes.count_hourly_changes(store, feed.folder),
        "funnel": lambda: changes.track_status_counts(
            store, feed.folder, make_df(spark, ORDERS, []), WINDOW
        ),
        "stalled": lambda: changes.track_stalled_orders(store, feed.folder),
    }[job]
    for landing_zone in (records, feed):
        landing_zone.land(
            *make_multi_bucket_records(),
            make_change_record(3, 1, "2025-05-01"),
            make_change_record(1, 0, "2025-06-01", key="k0"),
        )
    start_query().awaitTermination()
    for landing_zone in (records, feed):
        landing_zone.land(make_change_record(2, 0, "2025-06-01T00:10", key="k0"))
    with spoil_other_buckets(
        store,
        id={0, 1},
        external_id={"k0"},
        change_id={0},
        hour_start={to_datetime("2025-06-01")},
    ):
        start_query().awaitTermination()
    assert store.snapshot().notes["batch_id"] == 1


def test_alert_filter_matches_only_order_id_ranges_in_batch(spark):
    range_filter = ingest.build_order_id_range_filter(
        make_df(spark, ORDER_ITEMS, [item(5), item(99_990), item(99_992)])
    )
    assert rows(spark.range(100_000).filter(range_filter)) == [
        (5,),
        (99_990,),
        (99_991,),
        (99_992,),
    ]
