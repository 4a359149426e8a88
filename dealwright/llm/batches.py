"""Helpers for running NumPy code on batches of text and for working with ragged arrays.

A ragged array is a flat array of values with ``offsets``: row i is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 2**20

# Both the JVM and Python hold each batch and its results off-heap. Spark's default of 64 MB uses
# several hundred megabytes of executor memory per task.
ARROW_BATCH_LIMIT = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def make_batch_udf(
    func: Callable[..., Sequence], schema_ddl: str, chunk_size: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that returns a struct with the fields in ``schema_ddl``.

    ``func`` takes Arrow arrays and returns one sequence per field. It receives whole rows, chunked
    by the size of its first argument (see `iter_chunk_slices`), so its memory usage depends on the
    longest row but not on Spark's batch size.
    """
    spark, (config_key, default_limit) = SparkSession.active(), ARROW_BATCH_LIMIT
    spark.conf.set(config_key, spark.conf.get(config_key, default_limit))
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in iter_chunk_slices(columns[0], chunk_size):
            results = func(*(column[row_slice] for column in columns))
            arrays = [
                pa.array(r, f.type) for r, f in zip(results, arrow_fields, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.chunked_array(chunks, pa.struct(arrow_fields)).combine_chunks()

    return arrow_udf(process_batch, schema)


def iter_chunk_slices(
    column: pa.Array, chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of about ``chunk_size`` text bytes or list elements each."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    chunk_ids = np.cumsum(length_func(column).fill_null(0).to_numpy() + 1) // chunk_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(column)]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged integer array. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def positions_in_rows(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its row."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert non-null strings to a ragged array of UTF-8 bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert non-null strings to a ragged array of code points."""
    data, _ = utf8_bytes(texts)
    points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy view of a ragged array's rows as an Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
