"""Skew-tolerant joins, write partitioning and row replication for tables with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, DataType, IntegralType, VariantType

from lakelevel.functions.equality import all_of, to_comparable, resolve_comparison_types
from lakelevel.functions.names import column, columns, other_columns, get_column_type
from lakelevel.functions.numbers import ceil_div, floor_div
from lakelevel.functions.types import TIME_TYPES, is_preserved_by_grouping
from lakelevel.operators.windows import day_ranges_predicate

# A key is hot if it has at least this fraction of the average rows per task, so there are at most
# twice as many hot keys as tasks. Keys with fewer than HOT_KEY_ROWS rows are too small to cause stragglers.
HOT_TASK_SHARE = 0.5
HOT_KEY_ROWS = 20_000
SALTS = 256

# Each limit is about 100 MB as a hash table, for single hashes and narrow numeric rows respectively.
MAX_BROADCAST_HASHES = 2_000_000
MAX_BROADCAST_ROWS = 1_000_000

# 8 MB Bloom filter. Saturation sends more false positives to the join but does not affect results.
_FILTER_WORDS = 1 << 20

_SAMPLE_FRACTION = 0.01
_HOT_PARTITION_SHARE = 0.1
_COPIES_PER_PIECE = 10_000
_MAX_PIECES = 100_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows with ``groupBy``, which supports map columns, unlike ``df.distinct()``."""
    return (
        df.groupBy(*columns(df.columns))
        .agg(lit(None).alias("__nothing"))
        .drop("__nothing")
    )


def aggregate_preserving_keys(
    df: DataFrame, names: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``df.groupBy(names).agg(*aggregates)``, keeping the original key values of one row per group.

    A plain ``groupBy`` would normalize -0.0 to 0.0 and reorder map entries.
    """
    normalized_keys = [
        name
        for name in names
        if not is_preserved_by_grouping(get_column_type(df, name))
    ]
    if not normalized_keys:
        return df.groupBy(*columns(names)).agg(*aggregates)
    original_values = F.first(struct(*columns(normalized_keys))).alias("__as_read")
    grouped_df = df.groupBy(*columns(names)).agg(*aggregates, original_values)
    return grouped_df.withColumns(
        {name: col("__as_read")[name] for name in normalized_keys}
    ).drop("__as_read")


def find_hot_key_hashes(
    rows: DataFrame, key: Sequence[Column], min_share: float | None = None
) -> list[int]:
    """Return the hashes of keys estimated to account for at least ``min_share`` of all rows.

    ``min_share`` defaults to the hot key threshold. The estimate uses a sample of the key columns
    only. It affects how work is distributed, never query results.
    """
    threshold = min_share or HOT_TASK_SHARE / get_shuffle_partitions(rows.sparkSession)
    sample_df = rows.select(xxhash64(*key).alias("hash")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    counts_df = (
        sample_df.rollup("hash")
        .count()
        .where(col("count") >= HOT_KEY_ROWS * _SAMPLE_FRACTION)
    )
    # The rollup total (null hash) sorts first. At most 1 / threshold keys can reach the threshold.
    top_counts = counts_df.orderBy(desc("count"), "hash").take(int(1 / threshold) + 1)
    return [
        row.hash
        for row in top_counts[1:]
        if row["count"] >= threshold * top_counts[0]["count"]
    ]


def clustered(
    df: DataFrame, partition_by: Sequence[str], sample_from: DataFrame | None = None
) -> DataFrame:
    """Rebalance by the partition columns so that each partition is written as few files.

    A partition with at least 10% of all rows is salted across many tasks instead, and adaptive query
    execution (AQE) splits any other oversized partition. See :func:`lookup_join` for ``sample_from``.
    """
    if not partition_by:
        return df
    key = columns(partition_by)
    hot_hashes = find_hot_key_hashes(
        df if sample_from is None else sample_from, key, _HOT_PARTITION_SHARE
    )
    if not hot_hashes:
        return df.hint("rebalance", *key)
    return (
        df.withColumn("__salt", _salt(df, key, hot_hashes))
        .hint("rebalance", *key, "__salt")
        .drop("__salt")
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    null_safe: bool = False,
    sample_from: DataFrame | None = None,
    n_lookup: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with one row per join key, salting hot keys to handle skew.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The columns and types of ``rows``
    are preserved. Inner and left joins add the lookup's non-key columns; semi and anti joins also
    accept a lookup with duplicate keys.

    Each hot key's rows are spread across ``SALTS`` salt values, and its lookup row is replicated
    for each. Both sides then enter the join as plain shuffles, so AQE can split any partition that
    is still too large. If ``sample_from`` is given, hot keys are detected there to avoid computing
    ``rows`` twice.

    ``n_lookup`` is the row count of a lookup with narrow rows. Up to ``MAX_BROADCAST_ROWS``, the
    lookup is broadcast and ``rows`` is neither sampled nor shuffled.
    """
    row_key, lookup_key = _align_key_types(rows, lookup, keys)
    key_aliases = [f"__key{position}" for position in range(len(keys))]
    lookup = lookup.select(
        *[key_col.alias(alias) for key_col, alias in zip(lookup_key, key_aliases)],
        *columns(other_columns(lookup, keys)),
    )
    condition = all_of(
        key_col.eqNullSafe(col(alias)) if null_safe else key_col == col(alias)
        for key_col, alias in zip(row_key, key_aliases)
    )
    if n_lookup is not None and n_lookup <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), condition, how).drop(*key_aliases)

    hot_hashes = find_hot_key_hashes(
        rows if sample_from is None else sample_from, row_key
    )
    if hot_hashes:
        max_salt = when(xxhash64(*key_aliases).isin(hot_hashes), SALTS - 1).otherwise(0)
        lookup = lookup.withColumn("__lookup_salt", explode(sequence(lit(0), max_salt)))
        rows = rows.withColumn("__row_salt", _salt(rows, row_key, hot_hashes))
        condition &= col("__row_salt") == col("__lookup_salt")
    return rows.join(lookup, condition, how).drop(
        *key_aliases, "__row_salt", "__lookup_salt"
    )


def flag_matches(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    flag_column: str,
    *,
    null_safe: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether ``other`` has a row with the same keys."""
    lookup = distinct_rows(other.select(*columns(keys))).withColumn(
        flag_column, lit(True)
    )
    joined_df = lookup_join(
        rows, lookup, keys, "left", null_safe=null_safe, sample_from=sample_from
    )
    return joined_df.withColumn(flag_column, column(flag_column).isNotNull())


def split_by_keys_of(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a large table into rows that may match a key in ``batch`` and rows that cannot.

    This lets a batch be merged into the lake with a pruned scan instead of a full shuffle.
    Candidates are always filtered by the batch's date ranges and the min/max of its integer keys.
    For batches of up to ``MAX_BROADCAST_HASHES`` rows, the key hashes are also broadcast. Both
    filters allow false positives, so an exact comparison must follow.
    """
    batch_key, row_key = _align_key_types(batch, rows, keys)
    batch_size, in_bounds = _get_size_and_key_bounds(batch, rows, keys)
    null_safe_in_bounds = coalesce(in_bounds, lit(False))
    if batch_size > MAX_BROADCAST_HASHES:
        return rows.where(in_bounds), rows.where(~null_safe_in_bounds)
    hashes_df = broadcast(batch.select(xxhash64(*batch_key).alias("__hash")))
    hash_matches = xxhash64(*row_key) == col("__hash")
    return rows.where(in_bounds).join(hashes_df, hash_matches, "left_semi"), rows.join(
        hashes_df, hash_matches & null_safe_in_bounds, "left_anti"
    )


def filter_possible_matches(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that may match a key in ``batch``. See :func:`split_by_keys_of`."""
    return split_by_keys_of(rows, batch, keys)[0]


def bloom_filter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that may match a key in ``other``, using a null-safe Bloom filter.

    Use this when ``other`` has too many keys to broadcast. The fixed-size filter is broadcast instead,
    so ``rows`` is not shuffled. The false positive rate is 1% at 5 million keys and 9% at 12 million,
    so an exact comparison must follow.
    """
    other_key, row_key = _align_key_types(other, rows, keys)
    word_index = shiftright("__hash", 18).bitwiseAND(_FILTER_WORDS - 1)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(__hash >> {shift} & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = other.select(xxhash64(*other_key).alias("__hash")).groupBy(
        word_index.alias("__word")
    )
    bloom_filter = broadcast(bloom_filter.agg(bit_or(bitmask).alias("__bits")))
    may_match = (word_index == col("__word")) & (
        col("__bits").bitwiseAND(bitmask) == bitmask
    )
    return (
        rows.withColumn("__hash", xxhash64(*row_key))
        .join(bloom_filter, may_match)
        .drop("__hash", "__word", "__bits")
    )


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Replicate each row ``count_column`` times (the count must be at least 1) and drop that column.

    Large counts are split into chunks that separate tasks explode. The partition count is fixed
    because the chunks are tiny before the explode and would otherwise be coalesced into one task.
    """
    output_columns = other_columns(df, [count_column])
    n_chunks = least(
        ceil_div(column(count_column), _COPIES_PER_PIECE), lit(_MAX_PIECES)
    )
    chunk_size = floor_div(column(count_column) + col("__piece"), n_chunks).cast("int")
    return (
        df.withColumn("__piece", explode(sequence(lit(0), n_chunks - 1)))
        .repartition(
            get_shuffle_partitions(df.sparkSession), *columns(output_columns), "__piece"
        )
        .withColumn("__copy", explode(array_repeat(lit(True), chunk_size)))
        .select(*columns(output_columns))
    )


def _get_size_and_key_bounds(
    batch: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> tuple[int, Column]:
    """Return the row count of ``batch`` and a pushdown predicate that all matching ``rows`` satisfy."""

    def get_keys_of_type(key_type: type | tuple) -> list[str]:
        return [
            name
            for name in keys
            if all(
                isinstance(get_column_type(df, name), key_type) for df in (batch, rows)
            )
        ]

    time_keys = get_keys_of_type(TIME_TYPES)
    integer_keys = get_keys_of_type(IntegralType)
    day_sets = [collect_set(unix_date(column(name).cast("date"))) for name in time_keys]
    bounds = [array(F.min(column(name)), F.max(column(name))) for name in integer_keys]
    null_flags = [bool_or(column(name).isNull()) for name in time_keys + integer_keys]
    n_rows, *key_stats = batch.agg(
        count("*"), *day_sets, *bounds, *null_flags
    ).collect()[0]

    in_bounds = lit(True)
    for name, values, has_nulls in zip(
        time_keys + integer_keys, key_stats, key_stats[len(null_flags) :]
    ):
        in_range = (
            day_ranges_predicate(rows, name, values)
            if name in time_keys
            else column(name).between(*values)
        )
        in_bounds &= in_range | column(name).isNull() if has_nulls else in_range
    return n_rows, in_bounds


def _align_key_types(
    first: DataFrame, second: DataFrame, keys: Sequence[str]
) -> tuple[list[Column], list[Column]]:
    """Return both DataFrames' key columns cast to common types, so equal keys have equal hashes."""
    schemas = [df.select(*columns(keys)).schema for df in (first, second)]
    common_types = resolve_comparison_types(*schemas)
    left, right = (
        [
            to_comparable(column(field.name).cast(data_type), data_type)
            for field, data_type in zip(schema, common_types)
        ]
        for schema in schemas
    )
    return left, right


def _salt(rows: DataFrame, key: Sequence[Column], hot_hashes: list[int]) -> Column:
    """Return a deterministic salt for hot keys and 0 for all others.

    Unlike a random salt, it is stable across task retries. Hashing the row values spreads a key's
    distinct rows, and hashing the partition ID spreads its duplicates.
    """
    hash_columns = [column(f.name) for f in rows.schema if _is_simple_type(f.dataType)]
    salt = pmod(xxhash64(spark_partition_id(), *hash_columns), lit(SALTS)).cast("int")
    return when(xxhash64(*key).isin(hot_hashes), salt).otherwise(0)


def _is_simple_type(data_type: DataType) -> bool:
    return isinstance(data_type, AtomicType) and not isinstance(data_type, VariantType)
