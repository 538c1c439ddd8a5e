"""A blocked Bloom filter of lake keys, stored as a regular table so that it scales to any size.

Each row is one 256-bit block, and a key sets eight bits within a single block. Building the filter
is therefore an aggregation and probing it is a join, so no single node has to hold the whole filter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    lit,
    pmod,
    shiftrightunsigned,
)

from lakelevel.functions.equality import all_of, digest, all_not_null
from lakelevel.functions.names import Keys, columns, resolve_keys
from lakelevel.operators.skew import lookup_join

_WORD_COLUMNS = ["bits0", "bits1", "bits2", "bits3"]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


def build_key_filter(lake: DataFrame, keys: Keys, bits_per_key: int = 14) -> DataFrame:
    """Build a Bloom filter of the non-null keys in ``lake``. 14 bits per key give 0.3% false positives."""
    lake_keys = _select_non_null_keys(lake, keys)
    n_keys = lake_keys.agg(approx_count_distinct(digest(lake_keys), 0.02)).collect()[0][
        0
    ]
    n_blocks = max(1, math.ceil(n_keys * bits_per_key / _BLOCK_BITS))
    return (
        _placed(lake_keys, n_blocks)
        .groupBy("__block")
        .agg(
            *[
                bit_or(_bit_mask(i)).alias(word_col)
                for i, word_col in enumerate(_WORD_COLUMNS)
            ]
        )
        .select(
            col("__block").alias("block_no"),
            *_WORD_COLUMNS,
            lit(n_blocks).cast("long").alias("n_blocks"),
            lit(_key_types(lake_keys)).alias("key_types"),
        )
    )


def find_definitely_missing_keys(
    source: DataFrame, key_filter: DataFrame, keys: Keys
) -> DataFrame:
    """Return the non-null keys of ``source`` that are not in the filter, with their ``source_rows`` count.

    A key that exists in the lake is never returned, but false positives hide a few missing keys.
    """
    source_keys = _select_non_null_keys(source, keys)
    metadata = key_filter.select("n_blocks", "key_types").first()
    n_blocks, key_types = metadata or (1, _key_types(source_keys))
    if key_types != _key_types(source_keys):
        raise ValueError(
            f"the filter holds keys of ({key_types}), not ({_key_types(source_keys)})"
        )
    blocks = key_filter.select(
        col("block_no").alias("__block"), array(*_WORD_COLUMNS).alias("__bits")
    )
    might_contain = all_of(
        col("__bits")[i].bitwiseAND(_bit_mask(i)) == _bit_mask(i)
        for i in range(len(_WORD_COLUMNS))
    )
    return (
        lookup_join(_placed(source_keys, n_blocks), blocks, ["__block"], "left")
        .where(~coalesce(might_contain, lit(False)))
        .groupBy(*columns(source_keys.columns))
        .agg(count("*").alias("source_rows"))
    )


def _select_non_null_keys(df: DataFrame, keys: Keys) -> DataFrame:
    key_cols = resolve_keys(df, keys)
    return df.select(*columns(key_cols)).where(all_not_null(key_cols))


def _key_types(keys: DataFrame) -> str:
    return ", ".join(data_type for _, data_type in keys.dtypes)


def _placed(keys: DataFrame, n_blocks: int) -> DataFrame:
    """Add each key's block number and a second hash that determines its bit positions."""
    return keys.withColumns(
        {
            "__block": pmod(digest(keys, seed=1), lit(n_blocks)),
            "__hash": digest(keys, seed=2),
        }
    )


def _bit_mask(word_index: int) -> Column:
    """Return a mask of the two bits a key sets in one word. Each position uses six bits of its hash."""
    first_mask, second_mask = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftrightunsigned("__hash", 6 * (2 * word_index + bit))
            .bitwiseAND(63)
            .cast("int"),
        )
        for bit in (0, 1)
    )
    return first_mask.bitwiseOR(second_mask)
