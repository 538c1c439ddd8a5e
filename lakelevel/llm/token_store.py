"""Store a corpus as a single stream of token ids, in binary shards that support random access.

A store is a folder with ``shards/*.dac`` and a Parquet table ``index`` that lists them in order.
Each task attempt writes uniquely named files, and Spark commits the index last, so orphaned files
from a lost executor are never read. Shards are opened through ``pyarrow.fs``.

Shard layout, in little-endian 64-bit words: the magic bytes ``LLDAC001``; the document count; the
document ids; a null flag per id (1 if null); each document's end offset, in tokens; and the token
ids, as encoded by :mod:`lakelevel.llm.addressable_codes`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, xxhash64

from lakelevel.functions.numbers import floor_div
from lakelevel.llm import addressable_codes
from lakelevel.llm.addressable_codes import WORD, CodeReader
from lakelevel.llm.batches import (
    split_batches,
    map_batches,
    get_column,
    pack_binary,
    text_as_utf8,
)
from lakelevel.llm.bpe import ID_TYPE
from lakelevel.llm.text_encoders import TextEncoder
from lakelevel.operators.ordering import RunningTotal
from lakelevel.operators.skew import get_shuffle_partitions
from lakelevel.scratch import materialize, scratch_scope, unique_name

SHARD_TOKENS = 4_000_000

_MAGIC = np.frombuffer(b"LLDAC001", WORD)
_SHARD_SCHEMA = "part int, shard_no int, file string, n_docs long, n_tokens long, first_id long, last_id long"
_POSITIONS_PER_PAGE = 1 << 20


class Shard:
    """Reader for an open shard file. ``tokens[i]`` reads one token id; ``tokens.all()`` reads all of them."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        magic, self._n_docs = self._read(0, 2).tolist()
        if magic != _MAGIC[0]:
            raise ValueError("not a token shard")
        self.tokens = CodeReader(
            lambda offset, count: self._read(2 + 3 * self._n_docs + offset, count)
        )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets."""
        doc_ids, is_null, end_offsets = (
            self._read(2, 3 * self._n_docs).view("<i8").reshape(3, -1)
        )
        return pa.array(doc_ids, mask=is_null == 1), np.append(0, end_offsets)

    def _read(self, word_offset: int, n_words: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(n_words * WORD.itemsize, word_offset * WORD.itemsize),
            WORD,
        )


@scratch_scope()
def write_token_store(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize all documents and write them to a new store in ``folder``, sorted by ascending integer id.

    Null ids sort first, and ties are broken by a hash of the text. Null or empty text is encoded as
    just the end token. A shard is flushed once it reaches ``shard_tokens``; documents never span
    shards. The write fails if ``folder`` already contains a store, leaving that store readable.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        partition_id = TaskContext.get().partitionId()
        encoded = (
            (batch["doc_id"], *broadcast_encoder.value.encode(batch["text"]))
            for batch in split_batches(batches)
        )
        for shard_no, (doc_ids, token_ids, token_counts) in enumerate(
            _group_into_shards(encoded, shard_tokens)
        ):
            file = f"shards/{unique_name(f'{partition_id:06}_{shard_no:04}')}.dac"
            _write_shard(f"{folder}/{file}", doc_ids, token_ids, token_counts)
            shard_stats = {
                "n_docs": [len(token_counts)],
                "n_tokens": [len(token_ids)],
                "first_id": doc_ids[:1],
                "last_id": doc_ids[-1:],
            }
            yield {
                "part": [partition_id],
                "shard_no": [shard_no],
                "file": [file],
                **shard_stats,
            }

    texts_df = docs.select(
        get_column(docs, id_column).cast("long").alias("doc_id"),
        text_as_utf8(docs, text_column).alias("text"),
    )
    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = materialize(map_batches(sorted_df, write_shards, _SHARD_SCHEMA))
    index = RunningTotal.of(shards, ["part", "shard_no"], "n_tokens").rows("start")
    index.drop("part", "shard_no").write.mode("errorifexists").parquet(
        f"{folder}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard: ``file``, ``start``, ``n_tokens``, ``n_docs``, ``first_id`` and ``last_id``."""
    return spark.read.parquet(f"{folder}/index")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and packed ``token_ids``."""

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with _open_input_file(f"{folder}/{entry['file']}") as file:
                shard = Shard(file)
                (doc_ids, offsets), token_ids = shard.documents(), shard.tokens.all()
            yield {
                "doc_id": doc_ids,
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": pack_binary(token_ids, offsets * ID_TYPE.itemsize),
            }

    shards = (
        read_index(spark, folder)
        .select("file", "start")
        .repartition(get_shuffle_partitions(spark), "file")
    )
    return map_batches(
        shards, read_shards, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def read_tokens_at(
    positions: DataFrame, folder: str, position_column: str = "position"
) -> DataFrame:
    """Look up the ``token_id`` at each ``position`` in the stream without decoding adjacent tokens.

    Positions are deduplicated, and null or out-of-range positions are dropped.
    """

    def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            token_ids = []
            for shard_path, rows in groupby(
                batch.to_pylist(), key=lambda row: row["file"]
            ):
                with _open_input_file(f"{folder}/{shard_path}") as file:
                    tokens = Shard(file).tokens
                    token_ids += [
                        tokens[row["position"] - row["start"]] for row in rows
                    ]
            yield {"position": batch["position"], "token_id": token_ids}

    position = col("position")
    start = col("start")
    end = col("start") + col("n_tokens")
    pages = sequence(
        floor_div(start, _POSITIONS_PER_PAGE), floor_div(end - 1, _POSITIONS_PER_PAGE)
    )
    shards = read_index(positions.sparkSession, folder).withColumn(
        "page", explode(pages)
    )
    requested = positions.select(
        get_column(positions, position_column).cast("long").alias("position")
    ).distinct()
    joined = requested.withColumn(
        "page", floor_div(position, _POSITIONS_PER_PAGE)
    ).join(shards, "page")
    joined = joined.where((position >= start) & (position < end)).select(
        "position", "file", "start"
    )
    return map_batches(
        joined.sortWithinPartitions("position"),
        read_tokens,
        "position long, token_id long",
    )


def _group_into_shards(
    encoded_batches: Iterator[tuple], shard_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Buffer (document ids, token ids, token counts) batches into shards, flushing at ``shard_tokens``."""

    def concat_batches(batches: list[tuple]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, token_ids, token_counts = zip(*batches)
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(token_ids),
            np.concatenate(token_counts),
        )

    buffer = []
    for doc_ids, token_ids, token_counts in encoded_batches:
        # Copy the document ids so the input batch, including its texts, can be freed.
        buffer.append((pa.concat_arrays([doc_ids]), token_ids, token_counts))
        if sum(len(batch[1]) for batch in buffer) >= shard_tokens:
            yield concat_batches(buffer)
            buffer = []
    if buffer:
        yield concat_batches(buffer)


def _write_shard(
    path: str, doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray
) -> None:
    is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
    header = np.concatenate(
        [
            [len(token_counts)],
            doc_ids.fill_null(0).to_numpy(),
            is_null,
            np.cumsum(token_counts),
        ]
    )
    file_system, location = _resolve_path(path)
    file_system.create_dir(location.rpartition("/")[0])
    with file_system.open_output_stream(location) as file:
        for section in (
            _MAGIC,
            header.astype("<i8"),
            addressable_codes.encode(token_ids),
        ):
            file.write(pa.py_buffer(section))


def _open_input_file(path: str) -> pa.NativeFile:
    file_system, location = _resolve_path(path)
    return file_system.open_input_file(location)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and a path within it."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
