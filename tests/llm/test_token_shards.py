"""Test that documents round-trip losslessly through token shards."""

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marginbook.llm.feistel import permute
from marginbook.llm.token_shards import (
    describe_shards,
    iterate_sequences,
    read_layout,
    write_token_shards,
)
from marginbook.llm.tokenizer import Vocabulary, encode
from tests.builders import sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text

CORPUS = [
    *[(n, generate_text(random.Random(n), 3 * n, "east")) for n in range(30)],
    (30, generate_text(random.Random(0), 20_000)),
    (31, "spelled-out <|endoftext|> is text\r\n\x00🙂"),
    *[(32, "a row that is repeated")] * 50,
    *EDGE_CASE_ROWS,
]
SHARD_OPTIONS = {"sequence_length": 64, "shard_sequences": 200}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "run[1]")
    write_token_shards(documents(spark, CORPUS), path, **SHARD_OPTIONS)
    return path


def read_shard_bytes(folder):
    return {
        file.parent.name: file.read_bytes()
        for file in Path(folder).glob("shards/*/part-*")
    }


@settings(deadline=None)
@given(st.integers(1, 3000), st.text(max_size=5))
def test_permutation_is_bijective(size, key):
    assert sorted(permute(np.arange(size), size, key)) == list(range(size))


def test_permutation_depends_on_key_and_decorrelates_adjacent_indices():
    perm_a, perm_b = (permute(np.arange(10_000), 10_000, key) for key in "ab")
    assert (perm_a == perm_b).mean() < 0.01
    assert abs(np.corrcoef(perm_a[:-1], perm_a[1:])[0, 1]) < 0.05


def test_long_whitespace_run_is_encoded_losslessly():
    encoding = Vocabulary.load().encoding()
    text = "a" + " " * 1_100_000 + "b"
    assert encoding.decode(encode(encoding, text).tolist()) == text


def test_inverting_permutation_recovers_all_documents(spark, folder):
    layout = read_layout(spark, folder)
    decode = Vocabulary.load().encoding().decode
    sequences = np.stack(list(iterate_sequences(folder)))
    stream = sequences[
        permute(np.arange(layout.n_sequences), layout.n_sequences, layout.key)
    ].ravel()
    index = sorted_rows(
        spark.read.parquet(folder.replace("[1]", "?1?") + "/documents"),
        "start",
        "n_tokens",
        "doc_id",
    )
    decoded = [
        (doc_id, decode(stream[start : start + size - 1].tolist()))
        for start, size, doc_id in index
    ]
    assert Counter(decoded) == Counter((doc_id, text or "") for doc_id, text in CORPUS)
    end_offsets = [start + size - 1 for start, size, _ in index]
    assert np.flatnonzero(stream == layout.end_of_text).tolist() == [
        *end_offsets,
        *range(layout.n_tokens, len(stream)),
    ]


def test_sequence_metadata_matches_shard_files(spark, folder):
    layout = read_layout(spark, folder)
    shard_bytes = read_shard_bytes(folder)
    metadata = describe_shards(spark, folder).orderBy("slot").collect()
    assert [row.slot for row in metadata] == list(range(layout.n_sequences))
    assert len(shard_bytes) == layout.n_shards > 2
    assert sum(map(len, shard_bytes.values())) == layout.n_sequences * layout.stride
    assert sum(row.n_tokens for row in metadata) == layout.n_tokens
    assert {doc_id for row in metadata for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in CORPUS
    }
    for row in metadata:
        assert (
            zlib.crc32(
                shard_bytes[f"shard={row.shard}"][
                    row.byte_offset : row.byte_offset + 128
                ]
            )
            == row.crc32
        )


@pytest.mark.parametrize("first_slot", [1, 200, 399, 10**6])
def test_reading_resumes_at_any_slot(folder, first_slot):
    all_sequences = [sequence.tolist() for sequence in iterate_sequences(folder)]
    assert [
        sequence.tolist() for sequence in iterate_sequences(folder, first_slot)
    ] == all_sequences[first_slot:]


@pytest.mark.usefixtures("as_if_large")
def test_shard_bytes_are_independent_of_partitioning_and_waves(spark, folder, tmp_path):
    write_token_shards(
        documents(spark, CORPUS[::-1]).repartition(3),
        f"{tmp_path}/again",
        waves=1,
        **SHARD_OPTIONS,
    )
    assert read_shard_bytes(tmp_path / "again") == read_shard_bytes(folder)


def test_shard_bytes_are_unchanged_with_multiple_shards_per_task(
    spark, folder, tmp_path
):
    write_token_shards(
        documents(spark, CORPUS),
        f"{tmp_path}/again",
        waves=1,
        max_tasks=2,
        **SHARD_OPTIONS,
    )
    assert read_shard_bytes(tmp_path / "again") == read_shard_bytes(folder)
    assert len({file.name for file in tmp_path.glob("again/shards/*/part-*")}) == 2


def test_write_raises_if_output_folder_exists(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, []), folder)
