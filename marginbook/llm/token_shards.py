"""Write a corpus as binary shards of token ids, pre-shuffled into training order.

Documents are shuffled by a keyed hash, terminated with the end-of-text id, concatenated and packed into
fixed-length sequences. A keyed Feistel permutation assigns each sequence a slot (its position in training
order), and each contiguous range of slots forms a shard. A trainer reads the shards sequentially and can
resume from any slot with a single seek. The output depends on the documents and the key, not on the
input partitioning.

    <folder>/shards/shard=<n>/part-*   records of little-endian ids, each terminated by `token_bytes` line feeds
    <folder>/documents/                Parquet index of each document's position in the token stream
    <folder>/layout.json               written last; without it the folder is incomplete

Null or empty text produces only the end-of-text id. Long documents span multiple sequences. Duplicate
rows are kept and shuffled independently, and null ids stay null in the index. The last sequence is
padded with end-of-text ids. Empty input produces a layout with no shards.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.llm.batches import CHUNK_BYTES, iter_chunks, to_list_array
from marginbook.llm.corpus import doc_key
from marginbook.llm.feistel import permute
from marginbook.llm.ragged import positions
from marginbook.llm.staging import low_disk_writes, materialise
from marginbook.llm.tokenizer import Vocabulary, encode
from marginbook.llm.words import decode_texts
from marginbook.operators.ordered import (
    over_preceding,
    add_running_aggregates,
    add_running_aggregates_by_range,
)
from marginbook.runtime.filesystem import FileSystem, literal
from marginbook.runtime.scratch import create_scratch_folder, scratch_scope


@dataclass(frozen=True)
class ShardLayout:
    """Metadata required to read a folder of shards."""

    vocabulary: str
    end_of_text: int
    key: str
    n_tokens: int
    sequence_length: int
    shard_sequences: int

    @property
    def token_bytes(self) -> int:
        return _bytes_per_token(self.end_of_text)

    @property
    def stride(self) -> int:
        """Record size in bytes, including the separator."""
        return (self.sequence_length + 1) * self.token_bytes

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    vocabulary_path: str | None = None,
    key: str = "0",
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    waves: int = 2,
    max_tasks: int = 20_000,
) -> ShardLayout:
    """Tokenise `docs` and write the shards to `folder`, which must not already exist.

    The shards are written in `waves` sequential jobs. More waves use less shuffle space but scan the
    tokens more often. Each wave runs one task per shard. Above `max_tasks` shards, each task writes a
    contiguous range of them, because a shuffle cannot scale to the millions of shards in a large corpus.
    """
    spark = docs.sparkSession
    fs = FileSystem(spark, folder)
    if fs.exists(folder):
        raise FileExistsError(folder)
    vocabulary = Vocabulary.load(vocabulary_path)
    with scratch_scope(), low_disk_writes(spark):
        token_stream = _build_token_stream(docs, vocabulary, key)
        n_tokens = token_stream.agg(F.sum("n_tokens")).first()[0] or 0
        layout = ShardLayout(
            vocabulary.name,
            vocabulary.end_of_text,
            key,
            n_tokens,
            sequence_length,
            shard_sequences,
        )
        shards_per_wave = max(1, math.ceil(layout.n_shards / waves))
        for first_shard in range(0, layout.n_shards, shards_per_wave):
            records = _build_shard_records(
                token_stream,
                layout,
                range(first_shard, min(first_shard + shards_per_wave, layout.n_shards)),
                max_tasks,
            )
            # The text writer preserves raw bytes and commits them safely on any file system.
            writer = (
                records.write.mode("append")
                .partitionBy("shard")
                .option("maxRecordsPerFile", 0)
            )
            writer.text(
                f"{folder}/shards",
                compression="none",
                lineSep="\n" * layout.token_bytes,
            )
        token_stream.drop("tokens").write.parquet(f"{folder}/documents")
    fs.write_text(f"{folder}/layout.json", json.dumps(asdict(layout), indent=2))
    return layout


def read_layout(spark: SparkSession, folder: str) -> ShardLayout:
    return ShardLayout(
        **json.loads(FileSystem(spark, folder).read_text(f"{folder}/layout.json"))
    )


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards into one row per sequence, with `slot`, `shard`, `byte_offset` and binary `tokens`."""
    layout = read_layout(spark, folder)
    if layout.n_shards == 0:
        return spark.createDataFrame(
            [], "slot long, shard int, byte_offset long, tokens binary"
        )
    shards = spark.read.format("binaryFile").load(literal(f"{folder}/shards"))
    records = shards.selectExpr(
        "*", f"explode(sequence(0L, length DIV {layout.stride} - 1)) AS record"
    )
    return records.selectExpr(
        f"shard * {layout.shard_sequences}L + record AS slot",
        "shard",
        f"record * {layout.stride} AS byte_offset",
        f"substring(content, record * {layout.stride} + 1, {layout.stride - layout.token_bytes}) AS tokens",
    )


def describe_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per sequence, with `slot`, `shard`, `byte_offset` and the `crc32` of its stored bytes.

    `sequence` is its index in the token stream, `n_tokens` excludes padding, and `doc_ids` are in stream order.
    """
    segments = _split_at_sequence_boundaries(
        spark.read.parquet(literal(f"{folder}/documents")), read_layout(spark, folder)
    )
    lineage = segments.groupBy("slot", "sequence").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("sort_array(collect_list(struct(start, doc_id))).doc_id AS doc_ids"),
    )
    return (
        read_sequences(spark, folder)
        .withColumn("crc32", F.crc32("tokens"))
        .drop("tokens")
        .join(lineage, "slot")
    )


def iterate_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order starting at `first_slot`, without using Spark."""
    fs, root = pyarrow.fs.FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{root}/layout.json") as stream:
        layout = ShardLayout(**json.loads(stream.read()))
    for shard in range(first_slot // layout.shard_sequences, layout.n_shards):
        file_infos = fs.get_file_info(
            pyarrow.fs.FileSelector(f"{root}/shards/shard={shard}")
        )
        (part_file,) = [
            file for file in file_infos if file.base_name.startswith("part-")
        ]
        with fs.open_input_file(part_file.path) as stream:
            stream.seek(
                min(
                    max(first_slot - shard * layout.shard_sequences, 0) * layout.stride,
                    part_file.size,
                )
            )
            while record := stream.read(layout.stride):
                yield np.frombuffer(
                    record, f"<u{layout.token_bytes}", layout.sequence_length
                )


def _bytes_per_token(max_token_id: int) -> int:
    return 2 if max_token_id < 1 << 16 else 4


def _build_token_stream(docs: DataFrame, vocabulary: Vocabulary, key: str) -> DataFrame:
    """Materialise each document's `tokens` with its `start` offset in the shuffled token stream."""
    path = f"{create_scratch_folder(docs.sparkSession, 'token-stream')}/rows"
    with scratch_scope():
        tokenised = materialise(_tokenise_documents(docs, vocabulary), "tokens")
        token_counts = tokenised.select("row_id", "doc_key", "n_tokens")
        with_copy_index = add_running_aggregates(
            token_counts, "doc_key", ["row_id"], copy=over_preceding("sum", "1")
        )
        ranked = materialise(
            with_copy_index.withColumn(
                "rank", F.xxhash64(F.lit(key), "doc_key", "copy")
            ),
            "stream-order",
        )
        with_offsets = add_running_aggregates_by_range(
            ranked, ["rank", "doc_key", "copy"], start=over_preceding("sum", "n_tokens")
        )
        offsets = with_offsets.selectExpr("row_id", "coalesce(start, 0) AS start").hint(
            "shuffle_hash"
        )
        token_stream = tokenised.join(offsets, "row_id").select(
            "doc_key.doc_id", "start", "n_tokens", "tokens"
        )
        token_stream.write.parquet(path)
    return docs.sparkSession.read.schema(token_stream.schema).parquet(literal(path))


def _tokenise_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    end_of_text = vocabulary.end_of_text
    token_dtype = f"<u{_bytes_per_token(end_of_text)}"

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary.encoding()
        eot_bytes = np.array(end_of_text, token_dtype).tobytes()
        for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
            encoded_texts = [
                encode(encoding, text) for text in decode_texts(chunk["text"])
            ]
            tokens = pa.array(
                [
                    token_ids.astype(token_dtype).tobytes() + eot_bytes
                    for token_ids in encoded_texts
                ]
            )
            n_tokens = pa.array([len(token_ids) + 1 for token_ids in encoded_texts])
            yield pa.record_batch(
                [chunk["doc_key"], n_tokens, tokens],
                names=["doc_key", "n_tokens", "tokens"],
            )

    texts = docs.select(doc_key(), "text")
    schema = (
        texts.select("doc_key").schema.add("n_tokens", "long").add("tokens", "binary")
    )
    return texts.mapInArrow(tokenise, schema).withColumn(
        "row_id", F.monotonically_increasing_id()
    )


def _sequence_slots(first: Column, last: Column, layout: ShardLayout) -> Column:
    """Return an array column with the slots of sequences `first` to `last`, inclusive."""
    n_sequences, key = layout.n_sequences, layout.key

    @F.arrow_udf("array<long>")
    def compute_slots(first: pa.Array, last: pa.Array) -> pa.Array:
        counts = last.to_numpy() - first.to_numpy() + 1
        sequence_indices = np.repeat(first.to_numpy(), counts) + positions(counts)
        return to_list_array(permute(sequence_indices, n_sequences, key), counts)

    return compute_slots(first, last)


def _split_at_sequence_boundaries(
    token_stream: DataFrame, layout: ShardLayout
) -> DataFrame:
    """Explode each document into one row per sequence it spans, covering `length` tokens from offset `skipped`."""
    seq_len = layout.sequence_length
    first = F.expr(f"start DIV {seq_len}")
    last = F.expr(f"(start + n_tokens - 1) DIV {seq_len}")
    return (
        token_stream.select(
            "*",
            F.posexplode_outer(_sequence_slots(first, last, layout)).alias(
                "step", "slot"
            ),
        )
        .withColumn("sequence", first + F.col("step"))
        .withColumn("skipped", F.expr(f"greatest(sequence * {seq_len} - start, 0)"))
        .withColumn(
            "length",
            F.expr(f"least((sequence + 1) * {seq_len} - start, n_tokens) - skipped"),
        )
    )


def _build_shard_records(
    token_stream: DataFrame, layout: ShardLayout, shards: range, max_tasks: int
) -> DataFrame:
    """Build the records for `shards`, sorted by slot, with each shard in a single partition."""
    token_bytes = layout.token_bytes
    shards_per_task = math.ceil(len(shards) / max_tasks)
    partition_id = F.expr(f"CAST((shard - {shards[0]}) DIV {shards_per_task} AS INT)")
    segments = _split_at_sequence_boundaries(token_stream, layout).selectExpr(
        f"CAST(slot DIV {layout.shard_sequences} AS INT) AS shard",
        "slot",
        "start",
        f"substring(tokens, skipped * {token_bytes} + 1, length * {token_bytes}) AS piece",
    )
    padding = F.lit(layout.end_of_text.to_bytes(token_bytes, "little"))
    return (
        segments.filter(F.col("shard").between(shards[0], shards[-1]))
        # Slots are contiguous, so the partition boundaries are known without sampling.
        .withColumn("task", partition_id)
        .repartitionById(math.ceil(len(shards) / shards_per_task), "task")
        .groupBy("shard", "slot", "task")
        .agg(F.expr("listagg(piece) WITHIN GROUP (ORDER BY start) AS tokens"))
        .sortWithinPartitions("shard", "slot")
        .select(
            "shard",
            F.rpad("tokens", layout.sequence_length * token_bytes, padding)
            .cast("string")
            .alias("record"),
        )
    )
