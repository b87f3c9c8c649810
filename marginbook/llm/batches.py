"""Helpers for running vectorised Python over a DataFrame in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
# Each row counts as at least this many bytes, which caps a chunk's row count as well as its size.
_MIN_ROW_BYTES = 256

Columns = Mapping[str, object]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], payload: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `size` bytes in the `payload` column. Larger values are never split."""
    for batch in batches:
        row_bytes = np.maximum(
            pc.binary_length(batch[payload]).fill_null(0).to_numpy(), _MIN_ROW_BYTES
        )
        chunk_ids = (np.cumsum(row_bytes, dtype=np.int64) - row_bytes) // size
        _, offsets, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
        yield from (
            batch.slice(offset, count)
            for offset, count in zip(offsets, counts, strict=True)
        )


def map_chunks(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *,
    carry: Iterable[str] = (),
    payload: str = "text",
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `map_fn` to each chunk, returning the `carry` columns followed by the computed `schema` columns.

    The `carry` columns are passed through from `df`, which requires `map_fn` to return one value per row.
    """
    carry = list(carry)
    computed_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(computed_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, payload, size):
            columns = map_fn(chunk)
            arrays = [chunk[name] for name in carry] + [
                pa.array(columns[f.name], f.type) for f in arrow_schema
            ]
            yield pa.record_batch(arrays, names=carry + arrow_schema.names)

    return df.mapInArrow(
        map_partition,
        StructType([df.schema[name] for name in carry] + computed_schema.fields),
    )


def sum_over_chunks(
    df: DataFrame,
    accumulate_fn: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, int],
    *,
    payload: str = "text",
    size: int = CHUNK_BYTES,
) -> np.ndarray:
    """Aggregate `df` into a count matrix with a few rows and a fixed number of columns.

    `accumulate_fn` adds a chunk's counts to its partition's matrix in place. The partial results are
    summed in a shuffle, so only the total is collected to the driver, regardless of the partition count.
    """
    count_cols = [f"count_{row}" for row in range(shape[0])]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for chunk in iter_chunks(batches, payload, size):
            accumulate_fn(chunk, counts)
        nonzero_indices = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [nonzero_indices, *counts[:, nonzero_indices]], names=["cell", *count_cols]
        )

    partial_df = df.mapInArrow(
        aggregate_partition,
        ", ".join(["cell long", *[f"{name} double" for name in count_cols]]),
    )
    summed = (
        partial_df.groupBy("cell")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .toArrow()
    )
    total = np.zeros(shape)
    total[:, summed["cell"].to_numpy()] = [
        summed[name].to_numpy() for name in count_cols
    ]
    return total


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat `values` and per-row `lengths`."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def split_list_array(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert an Arrow list column to one NumPy array per row."""
    return [entry.values.to_numpy() for entry in column]
