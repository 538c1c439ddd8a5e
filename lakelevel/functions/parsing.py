"""Strict parsing of exported text into typed values.

Spark's casts accept whitespace, plus signs and partial dates. A loader must reject these, because
they indicate a corrupt record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
)

from lakelevel.functions.types import TIMESTAMP_TYPES

# The only accepted formats. The subsequent cast validates ranges and calendar dates.
_INTEGER = r"-?[0-9]+"
_FLOAT = r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = _DATE + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_BOOLEAN = r"true|false"


def parse_strictly(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null for empty or invalid values."""
    if isinstance(data_type, StringType):
        return when(text != "", text)
    return when(
        text.rlike(rf"\A(?:{_pattern_for_type(data_type)})\z"), text.try_cast(data_type)
    )


def _pattern_for_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return _INTEGER
    if isinstance(data_type, DecimalType):
        return _INTEGER + (
            rf"(\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
    if isinstance(data_type, FractionalType):
        return _FLOAT
    if isinstance(data_type, TIMESTAMP_TYPES):
        return _TIMESTAMP
    if isinstance(data_type, DateType):
        return _DATE
    if isinstance(data_type, BooleanType):
        return _BOOLEAN
    raise ValueError(f"a text export cannot hold {data_type.simpleString()} values")
