"""Tests for the table store and scratch tables."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from marginbook.runtime.filesystem import FileSystem
from marginbook.runtime.scratch import is_small, scratch_scope, stage, stage_result
from marginbook.runtime.session import STATE_BUCKETS, configured
from marginbook.sources.store import TableStore
from tests.builders import make_df_from_columns, rows, sorted_rows


def test_update_is_visible_only_after_commit(spark, store):
    store.publish("a", make_df_from_columns(spark, n=[1]))
    old_snapshot = store.snapshot()
    with store.update() as update:
        update.export("a", make_df_from_columns(spark, n=[2]))
        update.replace("b", make_df_from_columns(spark, n=[3]))
        assert rows(update.read("a")) == [(2,)]
        assert rows(store.read("a")) == [(1,)]
        assert "b" not in store.snapshot()
    assert rows(store.read("a")) + rows(store.read("b")) == [(2,), (3,)]
    assert rows(old_snapshot.read("a")) == [(1,)]


def test_concurrent_writer_that_commits_second_is_rejected(spark, store):
    with pytest.raises(FileExistsError), store.update() as stale_update:
        stale_update.replace("a", make_df_from_columns(spark, n=[1]))
        store.publish("a", make_df_from_columns(spark, n=[2]))
    assert rows(store.read("a")) == [(2,)]


def test_reading_unpublished_table_raises_lookup_error(store):
    with pytest.raises(LookupError, match="no table 'a'"):
        store.read("a")


def test_upsert_replaces_all_rows_per_key_and_rewrites_only_affected_buckets(
    spark, store
):
    filler_df = spark.range(1, 2001).selectExpr(
        "-1000 * id AS key", "string(id) AS value"
    )
    with store.update() as update:
        update.replace(
            "t",
            make_df_from_columns(spark, key=[1, 1, 2, 3], value=list("abcd")).union(
                filler_df
            ),
            bucket_by="key",
        )
    initial_folders = set(update.folders("t"))
    steps = [
        ({"key": [1, 4], "value": ["e", "f"]}, [3, 4], [(1, "e"), (2, "c"), (4, "f")]),
        ({"key": [2, 2], "value": ["g", "h"]}, [4], [(1, "e"), (2, "g"), (2, "h")]),
        ({"key": [2], "value": ["i"]}, [5], [(1, "e"), (2, "i")]),
    ]
    for upserts, deleted_keys, expected in steps:
        with store.update() as update:
            update.upsert(
                "t",
                make_df_from_columns(spark, **upserts),
                ["key"],
                make_df_from_columns(spark, key=deleted_keys),
            )
        assert sorted_rows(store.read("t").filter("key > 0")) == expected

    assert store.read("t").count() == 2002
    assert (
        len(initial_folders),
        len(initial_folders - set(store.snapshot().folders("t"))),
    ) == (16, 1)

    with configured(spark, {STATE_BUCKETS: 3}), store.update() as update:
        update.compact("t")
    assert (len(update.folders("t")), store.read("t").count()) == (3, 2002)


@pytest.mark.parametrize("bucket_by", [None, "n"])
def test_append_preserves_all_rows(spark, store, bucket_by):
    for n in [1, 1, 2]:
        with store.update() as update:
            update.create("t", make_df_from_columns(spark, n=[n]).schema, bucket_by)
            update.append("t", make_df_from_columns(spark, n=[n]))
    assert sorted_rows(store.read("t")) == [(1,), (1,), (2,)]


def test_append_compacts_bucket_only_at_folder_limit(spark, store):
    folder_counts = []
    with store.update() as update:
        update.create("t", make_df_from_columns(spark, n=[0]).schema, "n")
        for n in range(18):
            assert rows(update.append("t", make_df_from_columns(spark, n=[n]))) == [
                (n,)
            ]
            folder_counts.append(len(update.folders("t")))
    assert folder_counts == [*range(1, 17), 2, 3]
    assert sorted_rows(store.read("t")) == [(n,) for n in range(18)]


def test_publish_keeps_only_current_version_at_fixed_path_without_deleting_files(
    spark, store
):
    Path(store.root).mkdir()
    Path(store.root, "notes.txt").write_text("not ours")
    store.publish("a", make_df_from_columns(spark, n=[1]))
    old_snapshot = store.snapshot()
    store.publish("a", make_df_from_columns(spark, n=[2]))
    assert pq.read_table(f"{store.root}/a").to_pydict() == {"n": [2]}
    assert store.obsolete_folders() == old_snapshot.folders("a")
    assert (
        rows(old_snapshot.read("a")) == [(1,)]
        and Path(store.root, "notes.txt").exists()
    )


def test_publish_does_not_overwrite_unmanaged_folder_at_fixed_path(spark, store):
    Path(store.root, "a").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="in the way"):
        store.publish("a", make_df_from_columns(spark, n=[1]))


def test_next_commit_recovers_from_interrupted_folder_move(spark, store, monkeypatch):
    def fail_rename_to_fixed_path(fs, source, target, rename=FileSystem.rename):
        if target == store.fixed_path("a"):
            raise TimeoutError
        rename(fs, source, target)

    store.publish("a", make_df_from_columns(spark, n=[1]))
    with monkeypatch.context() as patch, pytest.raises(TimeoutError):
        patch.setattr(FileSystem, "rename", fail_rename_to_fixed_path)
        store.publish("a", make_df_from_columns(spark, n=[2]))
    assert rows(store.read("a")) == [(2,)]
    store.publish("b", make_df_from_columns(spark, n=[3]))
    assert pq.read_table(store.fixed_path("a")).to_pydict() == {"n": [2]}


def test_glob_characters_in_path_are_treated_as_literals(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "rep[1]{a,b}*"))
    with store.update() as update:
        update.replace(
            "t", make_df_from_columns(spark, day=[1], n=[3]), partition_by="day"
        )
        update.export("a", make_df_from_columns(spark, n=[1]))
    assert rows(store.read("t")) + rows(store.read("a")) == [(1, 3), (1,)]


def test_dropped_partition_is_hidden_and_listed_as_obsolete(spark, store):
    with store.update() as update:
        update.replace(
            "t", make_df_from_columns(spark, day=[1, 2], n=[3, 4]), partition_by="day"
        )
        first_day_folder, _ = update.folders("t")
        update.drop_partitions("t", lambda day: day == "1")
    assert rows(store.read("t")) == [(2, 4)]
    assert store.obsolete_folders() == [first_day_folder]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def exists(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    outer_df = stage(make_df_from_columns(spark, n=[1]), "outer")
    with scratch_scope():
        inner_df = stage(outer_df, "inner")
        assert exists(inner_df)
    assert exists(outer_df) and not exists(inner_df)


def test_input_of_unknown_size_is_not_small(spark):
    assert is_small(make_df_from_columns(spark, n=[1]))
    assert not is_small(spark.range(10**9))
    assert not is_small(spark.createDataFrame(spark.sparkContext.emptyRDD(), "n long"))


def test_staged_result_survives_cleanup_of_intermediate_tables(spark):
    scratch_files = []

    def compute_doubled():
        numbers_df = stage(spark.range(3), "numbers")
        scratch_files.extend(
            Path(urlparse(uri).path) for uri in numbers_df.inputFiles()
        )
        assert scratch_files and all(file.exists() for file in scratch_files)
        return numbers_df.selectExpr("2 * id AS doubled")

    result_df = stage_result(spark, compute_doubled, "doubled")
    assert not any(file.exists() for file in scratch_files)
    assert sorted(row.doubled for row in result_df.collect()) == [0, 2, 4]
