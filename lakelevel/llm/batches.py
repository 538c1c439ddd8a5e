"""Helpers for running NumPy and Arrow code on a text column in chunks of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat,
    inline,
    lit,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lakelevel.functions.names import column, resolve_column_name
from lakelevel.scratch import unique_name
from lakelevel.workers import ship_library

# Intermediate arrays use tens of bytes per byte of text, so this limit bounds worker memory. A
# text that exceeds it gets its own chunk.
PIECE_BYTES = 2_000_000

Columns = Mapping[str, object]


def get_column(df: DataFrame, name: str) -> Column:
    """Return the column ``name`` of ``df``, resolved case-insensitively."""
    return column(resolve_column_name(df, name))


def text_or_empty(df: DataFrame, name: str) -> Column:
    """Return the column ``name`` as a string, replacing nulls with the empty string."""
    return coalesce(get_column(df, name).cast("string"), lit(""))


def text_as_utf8(df: DataFrame, name: str) -> Column:
    """Return :func:`text_or_empty` cast to binary, so that even malformed UTF-8 can be passed to Python."""
    return text_or_empty(df, name).cast("binary")


def row_key(df: DataFrame, id_column: str, text_column: str) -> Column:
    """Build a non-null hash key that is equal only for rows with the same id and text."""
    doc_id = coalesce(get_column(df, id_column).cast("string"), lit(""))
    return unhex(sha2(concat(sha2(doc_id, 256), text_or_empty(df, text_column)), 256))


def with_batch_columns(
    df: DataFrame,
    input_column: Column,
    batch_fn: Callable[[pa.Array], Columns],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to chunks of the binary ``input_column``.

    Only ``input_column`` is serialized to Python. Existing columns with the same names are replaced.
    """
    ship_library(df.sparkSession)
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    @arrow_udf(struct_type)
    def batch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in pieces(batch):
                result = batch_fn(batch[chunk])
                arrays = [pa.array(result[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # The generator blocks predicate pushdown, so a downstream filter cannot make Spark evaluate the UDF twice.
    rename_map = {unique_name(name): name for name in struct_type.names}
    result_df = df.select(
        "*", inline(array(batch_udf(input_column))).alias(*rename_map)
    )
    return result_df.drop(*struct_type.names).withColumnsRenamed(rename_map)


def map_batches(
    df: DataFrame,
    batch_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to array-like values."""
    ship_library(df.sparkSession)
    arrow_schema = pa.schema(list(to_arrow_type(StructType.fromDDL(schema))))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in batch_fn(batches):
            yield pa.RecordBatch.from_pydict(dict(result), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``PIECE_BYTES`` in its binary ``text`` column."""
    for batch in batches:
        for chunk in pieces(batch["text"]):
            yield batch[chunk]


def pieces(values: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of a binary array, each covering at most ``PIECE_BYTES`` or a single row."""
    offsets, start = byte_offsets(values), 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + PIECE_BYTES, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def byte_offsets(values: pa.Array) -> np.ndarray:
    """Return each value's start offset in a binary array's data buffer, followed by the final end offset."""
    if len(values) == 0:
        return np.zeros(1, np.int64)
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(
        values.buffers()[1], offset_dtype, values.offset + len(values) + 1
    )
    return offsets[values.offset :].astype(np.int64)


def unpack_binary(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets of its values within them."""
    offsets = byte_offsets(values)
    data = values.buffers()[2]
    content = b"" if data is None else data[offsets[0] : offsets[-1]].to_pybytes()
    return content, offsets - offsets[0]


def pack_binary(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`unpack_binary`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_bytes(values: pa.Array) -> list[bytes]:
    """Convert a binary array to a list of bytes; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def structs_by_row(row_no: np.ndarray, n_rows: int, fields: Columns) -> pa.Array:
    """Group ``fields`` into one list of structs per row. Entries must be sorted by ``row_no``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(row_no, np.arange(n_rows + 1)), structs
    )
