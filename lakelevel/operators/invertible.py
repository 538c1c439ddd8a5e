"""Invertible Bloom lookup tables (IBLTs) for finding the rows that differ between two tables.

Each row has two independent 64-bit hashes: one assigns it to a part (a hash bucket), and the other is its
id within that part. Each part is summarized by an IBLT, in which every row is added to four cells.
Subtracting two IBLTs cancels the rows that the tables share. A pure cell, which holds copies of only one
row, yields that row's id. Peeling the id from its cells exposes more pure cells, until none remain.

The number of parts is estimated first, using a much smaller strata estimator. See Eppstein, Goodrich,
Uyeda and Varghese, "What's the difference?" (2011).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, lit, pmod, shiftrightunsigned

from lakelevel.functions.equality import any_of, digest
from lakelevel.workers import ship_library

PART, ID = "__part", "__id"

# Each part has four subtables of 512 cells and can decode up to about 1,550 differences.
DIFFERENCES_PER_PART = 1_000
_WIDTH = 512

# Hashes are summed in 16-bit chunks, so a sum overflows only beyond 10^14 rows per cell.
_ID_PIECES, _CHECK_PIECES = 4, 2
_SUMS = [f"sum{i}" for i in range(1 + _ID_PIECES + _CHECK_PIECES)]

# A summary has one row per part, with all its cell sums packed as 64-bit integers.
_SHAPE = _ID_PIECES * _WIDTH, len(_SUMS)
_SUMMARY = f"{PART} long, cells binary"
PART_BYTES = 8 * (1 + math.prod(_SHAPE))

# A task can aggregate this many parts in memory. With more parts, ids are first shuffled by part.
_PARTS_PER_TASK = 256
_IDS_AT_ONCE = 500_000

_MAX_FILL = 0.8


def row_id_columns(rows: DataFrame, n_parts: int) -> dict[str, Column]:
    """Return the ``PART`` and ``ID`` expressions. They match across tables only if the column types do."""
    return {PART: pmod(digest(rows, seed=2), lit(n_parts)), ID: digest(rows, seed=1)}


def build_strata_estimator(rows: DataFrame) -> DataFrame:
    """Build the input to :func:`estimate_differences`: 512-cell strata, each with half the rows of the last."""
    low_bits = shiftrightunsigned(digest(rows, seed=3), 2) + (1 << 62)
    hashed = rows.select(low_bits.alias("bits"), digest(rows, seed=1).alias(ID))
    level = bit_count(col("bits").bitwiseXOR(col("bits") - 1)) - 1
    cell, *terms = _split_into_uint16(col(ID), _ID_PIECES)
    sums = [F.sum(term).alias(name) for name, term in zip(_SUMS, terms)]
    return hashed.groupBy(level.alias("level"), (cell % _WIDTH).alias("cell")).agg(
        *sums
    )


def estimate_differences(first: DataFrame, second: DataFrame) -> int:
    """Estimate the number of distinct rows whose counts differ between two tables.

    Both inputs come from :func:`build_strata_estimator`. Sparse strata are estimated from their differing
    cells, and the result is scaled up to cover the saturated strata. The error is about 4%.
    """
    filled_cells = dict(
        _subtract_summaries(first, second, ["level", "cell"])
        .groupBy("level")
        .count()
        .collect()
    )
    estimate = 0.0
    for level in sorted(filled_cells, reverse=True):
        if filled_cells[level] > _MAX_FILL * _WIDTH:
            return math.ceil(estimate * 2 ** (level + 1))
        estimate -= _WIDTH * math.log1p(-filled_cells[level] / _WIDTH)
    return round(estimate)


def build_iblt(rows: DataFrame, n_parts: int) -> DataFrame:
    """Build the IBLT ``cells`` of each non-empty part. IBLTs of separate tables sum to that of their union."""
    ship_library(rows.sparkSession)
    ids = rows.select(
        *[expr.alias(name) for name, expr in row_id_columns(rows, n_parts).items()]
    )
    if n_parts > _PARTS_PER_TASK:
        # AQE can safely split a part that is skewed by duplicates, because partial sums are additive.
        ids = ids.hint("rebalance", PART).sortWithinPartitions(PART)
    return (
        ids.mapInArrow(_summarize_ids, _SUMMARY)
        .groupBy(PART)
        .applyInArrow(_merge_part_summaries, _SUMMARY)
    )


def decode_iblt_difference(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return the ``PART`` and ``ID`` of each row that differs between two tables, given their IBLTs.

    A part with too many differences to decode yields a single row with a null id instead.
    """
    ship_library(first.sparkSession)
    signed = first.withColumn("sign", lit(1)).unionByName(
        second.withColumn("sign", lit(-1))
    )
    return signed.groupBy(PART).applyInArrow(_decode_part, f"{PART} long, {ID} long")


def _split_into_uint16(value: Column, count: int) -> list[Column]:
    return [shiftrightunsigned(value, 16 * i).bitwiseAND(0xFFFF) for i in range(count)]


def _subtract_summaries(
    first: DataFrame, second: DataFrame, group_cols: list[str]
) -> DataFrame:
    sum_cols = [name for name in _SUMS if name in first.columns]
    signed = first.unionByName(
        second.withColumns({name: -col(name) for name in sum_cols})
    )
    summed = signed.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    return summed.where(any_of(col(name) != 0 for name in sum_cols))


def _summarize_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cells_by_part = defaultdict(lambda: np.zeros(_SHAPE, np.int64))
    for table in _rebatch(batches):
        parts = table[PART].to_numpy()
        ids = table[ID].to_numpy()
        order = np.argsort(parts)
        unique_parts, starts = np.unique(parts[order], return_index=True)
        for part, part_ids in zip(
            unique_parts.tolist(), np.split(ids[order], starts[1:])
        ):
            terms = _terms(part_ids)
            indices = _cell_indices(terms).ravel()
            sums = [
                np.bincount(indices, term.repeat(_ID_PIECES), _SHAPE[0])
                for term in terms.T
            ]
            cells_by_part[part] += np.column_stack(sums).astype(np.int64)
            if len(cells_by_part) > _PARTS_PER_TASK:
                oldest_part = next(iter(cells_by_part))
                yield _summary_row(oldest_part, cells_by_part.pop(oldest_part))
    yield from (_summary_row(part, cells) for part, cells in cells_by_part.items())


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into tables of about ``_IDS_AT_ONCE`` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _IDS_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _merge_part_summaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    cells = np.zeros(_SHAPE, np.int64)
    for batch in batches:
        cells += sum(map(_unpack_cells, batch["cells"]))
    yield _summary_row(batch[PART][0].as_py(), cells)


def _decode_part(part: pa.Table) -> pa.Table:
    cells = sum(
        sign.as_py() * _unpack_cells(packed)
        for sign, packed in zip(part["sign"], part["cells"])
    )
    decoded_ids = []
    while len(decoded_ids) < len(cells):
        ids, counts = _decode_pure_cells(cells)
        if len(ids) == 0:
            break
        terms = _terms(ids)
        np.subtract.at(cells, _cell_indices(terms), (terms * counts[:, None])[:, None])
        decoded_ids += ids.tolist()
    ids = pa.array([None] if cells.any() else decoded_ids, pa.int64())
    return pa.table({PART: pa.repeat(part[PART][0], len(ids)), ID: ids})


def _decode_pure_cells(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and signed counts from cells that hold an exact multiple of one id and its checksum."""
    candidates = cells[cells[:, 0] != 0]
    chunks = candidates[:, 1 : 1 + _ID_PIECES] // candidates[:, :1]
    ids = np.ascontiguousarray(chunks, "<u2").view("<i8").ravel()
    is_pure = (_terms(ids) * candidates[:, :1] == candidates).all(axis=1)
    ids, first_indices = np.unique(ids[is_pure], return_index=True)
    return ids, candidates[is_pure, 0][first_indices]


def _terms(ids: np.ndarray) -> np.ndarray:
    """Return the terms each id adds to a cell: a count of one, then chunks of the id and a nonlinear checksum."""
    checksum = ids.view(np.uint64) + 0x9E3779B97F4A7C15
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        checksum = (checksum ^ checksum >> 31) * factor
    chunks = [ids.astype("<i8").view("<u2"), (checksum >> 32).astype("<u4").view("<u2")]
    columns = [
        chunk.reshape(-1, count)
        for chunk, count in zip(chunks, (_ID_PIECES, _CHECK_PIECES))
    ]
    return np.column_stack([np.ones(len(ids), np.int64), *columns])


def _cell_indices(terms: np.ndarray) -> np.ndarray:
    """Return the four cell indices of each id."""
    return np.arange(_ID_PIECES) * _WIDTH + terms[:, 1 : 1 + _ID_PIECES] % _WIDTH


def _summary_row(part: int, cells: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({PART: [part], "cells": [cells.astype("<i8").tobytes()]})


def _unpack_cells(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), "<i8").reshape(_SHAPE)
