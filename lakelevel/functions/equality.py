"""Value and row equality, and hashes consistent with it.

Null equals null at any depth, NaN equals NaN, 0.0 equals -0.0, strings and bytes compare exactly,
arrays compare in order, and maps compare by their entries in any order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    array_sort,
    lit,
    map_entries,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from lakelevel.functions.names import column, columns
from lakelevel.functions.types import common_type, nested_types

_DIGEST_COLUMNS = ("__digest1", "__digest2")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def all_not_null(column_names: Sequence[str]) -> Column:
    """Return a condition that is true where all the named columns are non-null."""
    return all_of(col.isNotNull() for col in columns(column_names))


def resolve_comparison_types(first: StructType, *others: StructType) -> list[DataType]:
    """Return the common types for comparing the columns of ``first`` with ``others`` by position.

    Raises ``ValueError`` listing every column that cannot be compared exactly.
    """
    types = [field.dataType for field in first]
    for other in others:
        if len(other) < len(first):
            raise ValueError(
                f"a table of {len(first)} columns cannot be compared with one of {len(other)}"
            )
        types = [
            common_type(current_type, field.dataType)
            for current_type, field in zip(types, other)
        ]
        mismatches = [
            f"{left.name} ({left.dataType.simpleString()}) with "
            f"{right.name} ({right.dataType.simpleString()})"
            for left, right, common in zip(first, other, types)
            if common is None
        ]
        if mismatches:
            raise ValueError("cannot compare exactly: " + "; ".join(mismatches))
    return types


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Convert maps in ``value`` to sorted entry arrays so that Spark can compare and hash it."""
    if not _contains_map(data_type):
        return value
    if isinstance(data_type, MapType):
        return array_sort(
            to_comparable(map_entries(value), _map_entries_type(data_type))
        )
    if isinstance(data_type, ArrayType):
        return transform(value, lambda item: to_comparable(item, data_type.elementType))
    fields = [to_comparable(value[f.name], f.dataType).alias(f.name) for f in data_type]
    return when(value.isNotNull(), struct(*fields))


def differs(left: Column, right: Column, data_type: DataType) -> Column:
    """Return a null-safe inequality condition for two values of ``data_type``."""
    return ~to_comparable(left, data_type).eqNullSafe(to_comparable(right, data_type))


def digest(
    df: DataFrame, column_names: Sequence[str] | None = None, seed: int = 0
) -> Column:
    """Return a 64-bit hash of the named columns (all by default) that is equal for equal rows.

    ``xxhash64`` alone skips nulls, so (1, null) and (null, 1) would always collide. To avoid this,
    null positions and array lengths are hashed too. Different seeds give independent hashes.
    Tables must have the same column types for their digests to be comparable.
    """
    inputs = [
        part
        for name in (df.columns if column_names is None else column_names)
        for part in _hash_inputs(column(name), df.schema[name].dataType)
    ]
    return xxhash64(lit(seed), *inputs)


def fingerprint_digests(
    df: DataFrame, column_names: Sequence[str] | None = None
) -> dict[str, Column]:
    """Return two independent row digests, to add as columns before using :func:`fingerprint_terms`."""
    return {
        name: digest(df, column_names, seed)
        for seed, name in enumerate(_DIGEST_COLUMNS, start=1)
    }


def fingerprint_terms() -> list[Column]:
    """Split the row digests into 16-bit chunks, whose sums overflow only beyond 10^14 rows.

    The sums form a 128-bit fingerprint of a multiset of rows. It is order-independent, counts
    duplicates, and is additive: the fingerprints of two multisets sum to that of their union.
    """
    return [
        shiftrightunsigned(name, shift).bitwiseAND(0xFFFF)
        for name in _DIGEST_COLUMNS
        for shift in range(0, 64, 16)
    ]


def _hash_inputs(value: Column, data_type: DataType) -> list[Column]:
    if isinstance(data_type, MapType):
        entries = array_sort(
            transform(
                map_entries(value),
                lambda entry: struct(
                    *_hash_inputs(entry, _map_entries_type(data_type).elementType)
                ),
            )
        )
        return [value.isNull(), array_size(entries), entries]
    if isinstance(data_type, ArrayType):
        items = transform(
            value, lambda item: struct(*_hash_inputs(item, data_type.elementType))
        )
        return [value.isNull(), array_size(value), items]
    if isinstance(data_type, StructType):
        fields = [
            part for f in data_type for part in _hash_inputs(value[f.name], f.dataType)
        ]
        return [value.isNull(), *fields]
    return [value.isNull(), value]


def _map_entries_type(map_type: MapType) -> ArrayType:
    key = StructField("key", map_type.keyType)
    value = StructField("value", map_type.valueType)
    return ArrayType(StructType([key, value]))


def _contains_map(data_type: DataType) -> bool:
    return isinstance(data_type, MapType) or any(
        map(_contains_map, nested_types(data_type))
    )
