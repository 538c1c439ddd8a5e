"""Lossless type widening rules for comparing and storing columns.

Spark's implicit coercion compares a bigint with a double as two doubles, so different rows could
appear equal. These rules only widen losslessly, and otherwise treat the types as incompatible.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
    VariantType,
)

# Decimal digits needed to hold every value of each integer type.
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_MAX_DECIMAL_DIGITS = 38

TEXT_TYPES = (StringType, VarcharType, CharType)
TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
TIME_TYPES = (DateType, *TIMESTAMP_TYPES)
FLOAT_TYPES = (FloatType, DoubleType)


def common_type(first: DataType, second: DataType) -> DataType | None:
    """Return a comparable type that represents both types losslessly, or None if there is none.

    If the types differ only in struct field names or in timestamp time zone awareness,
    ``first`` takes precedence.
    """
    if isinstance(first, VariantType) or isinstance(second, VariantType):
        return None
    if isinstance(first, NullType):
        return second
    if isinstance(second, NullType):
        return first
    if isinstance(first, TEXT_TYPES) and isinstance(second, TEXT_TYPES):
        return StringType()
    if isinstance(first, NumericType) and isinstance(second, NumericType):
        return _common_numeric_type(first, second)
    if isinstance(first, TIME_TYPES) and isinstance(second, TIME_TYPES):
        return second if isinstance(first, DateType) else first
    if type(first) is type(second) and isinstance(
        first, (ArrayType, MapType, StructType)
    ):
        return _common_nested_type(first, second)
    return first if first == second else None


def can_safely_cast(source_type: DataType, target_type: DataType) -> bool:
    """Return whether a column of ``target_type`` can store every value of ``source_type``."""
    if source_type.simpleString() == target_type.simpleString():
        return True
    common = common_type(target_type, source_type)
    return common is not None and common == common_type(target_type, target_type)


def is_preserved_by_grouping(data_type: DataType) -> bool:
    """Return whether ``groupBy`` leaves values of this type unchanged.

    Grouping normalises -0.0 to 0.0 and sorts map entries.
    """
    if isinstance(data_type, (*FLOAT_TYPES, MapType)):
        return False
    return all(is_preserved_by_grouping(child) for child in nested_types(data_type))


def nested_types(data_type: DataType) -> list[DataType]:
    """Return the direct child types of an array, map or struct, or an empty list for other types."""
    if isinstance(data_type, ArrayType):
        return [data_type.elementType]
    if isinstance(data_type, MapType):
        return [data_type.keyType, data_type.valueType]
    if isinstance(data_type, StructType):
        return [field.dataType for field in data_type]
    return []


def _common_numeric_type(first: DataType, second: DataType) -> DataType | None:
    if first == second:
        return first
    if first in _INTEGER_DIGITS and second in _INTEGER_DIGITS:
        return max(first, second, key=_INTEGER_DIGITS.get)
    if isinstance(first, FLOAT_TYPES) or isinstance(second, FLOAT_TYPES):
        input_types = {first, second}
        float_safe_types = {ByteType(), ShortType(), FloatType()}
        if input_types <= float_safe_types:
            return FloatType()
        return (
            DoubleType()
            if input_types <= float_safe_types | {IntegerType(), DoubleType()}
            else None
        )
    integer_digits, scale = map(
        max, zip(_integer_digits_and_scale(first), _integer_digits_and_scale(second))
    )
    return (
        DecimalType(integer_digits + scale, scale)
        if integer_digits + scale <= _MAX_DECIMAL_DIGITS
        else None
    )


def _integer_digits_and_scale(data_type: DataType) -> tuple[int, int]:
    """Return the number of digits before and after the decimal point for an integer or decimal type."""
    if isinstance(data_type, DecimalType):
        return data_type.precision - data_type.scale, data_type.scale
    return _INTEGER_DIGITS[data_type], 0


def _common_nested_type(first: DataType, second: DataType) -> DataType | None:
    left = nested_types(first)
    right = nested_types(second)
    child_types = [common_type(a, b) for a, b in zip(left, right)]
    if len(left) != len(right) or any(child is None for child in child_types):
        return None
    if isinstance(first, StructType):
        return StructType(
            [StructField(name, child) for name, child in zip(first.names, child_types)]
        )
    return type(first)(*child_types)
