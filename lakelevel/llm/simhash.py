"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and Golay-code fuzzy hashing.

Fingerprints are deduplicated first, which handles exact copies. Each gets about fifty bucket keys,
chosen so that no near-duplicate pair is missed. Candidates in a bucket are verified by Hamming
distance and emitted as a spanning forest rather than all pairs, giving fewer edges than members. A
bucket too large for one task is split into blocks, and each pair of blocks is compared in its own task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from lakelevel.llm import golay
from lakelevel.llm.batches import (
    as_bytes,
    map_batches,
    get_column,
    row_key,
    text_as_utf8,
    with_batch_columns,
)
from lakelevel.operators.components import connected_components
from lakelevel.operators.skew import lookup_join, get_shuffle_partitions
from lakelevel.scratch import materialize, materialize_counted

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 100_000

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 19
_SMALL_BUCKET_SIZE = 32
_SAMPLES_PER_BLOCK = 100


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit fingerprint: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    A-Z are lowercased and words are split on ASCII whitespace. Repeated shingles count each time, a
    text shorter than ``shingle_words`` is one shingle, and a text without words has fingerprint zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def with_fingerprints(
    docs: DataFrame, text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add each row's :func:`simhash` as a ``fingerprint`` column of type long."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> dict:
        return {
            "fingerprint": [simhash(text, shingle_words) for text in as_bytes(texts)]
        }

    return with_batch_columns(
        docs, text_as_utf8(docs, text_column), compute_fingerprints, "fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is
    the smallest id in the connected component, or null if all its ids are null. Texts without words are
    matched like any others. Sharing an id does not connect two rows.
    """
    rows = docs.select(
        get_column(docs, id_column).alias("doc_id"),
        get_column(docs, text_column).alias("text"),
    )
    rows = materialize(with_fingerprints(rows, "text", shingle_words).drop("text"))
    clusters = _cluster_fingerprints(rows, col("doc_id"), max_distance)
    min_ids = clusters.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = lookup_join(clusters, min_ids, ["component"], "inner").select(
        "fingerprint", "component_id"
    )
    return lookup_join(rows, labels, ["fingerprint"], "inner")


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, nulls last, with ties broken by row contents. Duplicates are identified
    without shuffling the texts, which are shuffled only if there are too many duplicate keys to broadcast.
    """
    key = row_key(docs, id_column, text_column).alias("key")
    rows = docs.select(
        get_column(docs, id_column).alias("doc_id"),
        key,
        get_column(docs, text_column).alias("text"),
    )
    rows = materialize(with_fingerprints(rows, "text", shingle_words).drop("text"))
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    canonical = (
        _cluster_fingerprints(rows, sort_key, max_distance)
        .groupBy("component")
        .agg(F.min("first")["key"].alias("key"))
    )
    duplicates = (
        rows.groupBy("key")
        .count()
        .join(canonical, "key", "left")
        .where("component IS NULL OR count > 1")
    )
    duplicate_keys, n_duplicate_keys = materialize_counted(
        duplicates.selectExpr("key", "component IS NOT NULL AS repeated")
    )

    keyed_docs = docs.select(key, struct("*").alias("row"))
    join_docs = partial(
        lookup_join,
        keyed_docs,
        keys=["key"],
        sample_from=rows,
        n_lookup=n_duplicate_keys,
    )
    deduplicated = join_docs(duplicate_keys, how="left_anti")
    if not duplicate_keys.where("repeated").isEmpty():
        tiebreaker = to_json(col("row").withField(f"`{text_column}`", lit("")))
        tied_rows = join_docs(duplicate_keys.where("repeated"), how="left_semi")
        deduplicated = deduplicated.union(
            tied_rows.groupBy("key").agg(min_by("row", tiebreaker))
        )
    return deduplicated.select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct fingerprints, giving the same components as all near-duplicate pairs."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {golay.MAX_DISTANCE}")
    keyed = _keyed(
        fingerprints.repartition(
            get_shuffle_partitions(fingerprints.sparkSession), "fingerprint"
        ),
        max_distance,
    )

    # Sampling only affects how work is distributed; every fingerprint is still compared.
    fraction = min(_SAMPLES_PER_BLOCK / block_size, 1.0)
    sample_counts = (
        _keyed(fingerprints.sample(fraction, seed=0), max_distance)
        .groupBy("key")
        .count()
    )
    hot_keys = sample_counts.select(
        "key", ceil(col("count") / (fraction * block_size)).alias("blocks")
    ).where("blocks > 1")
    hot_keys, n_hot_keys = materialize_counted(hot_keys)
    if n_hot_keys:
        n_blocks = coalesce("blocks", lit(1))
        block = pmod(xxhash64("fingerprint"), n_blocks)
        other_block = col("other")
        keyed = lookup_join(keyed, hot_keys, ["key"], "left")
        keyed = keyed.withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        # Hash collisions are harmless: the colliding block pairs are just verified together.
        keyed = keyed.select(
            xxhash64(
                "key", least(block, other_block), greatest(block, other_block)
            ).alias("key"),
            "fingerprint",
        )
    buckets = keyed.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "key"
    ).sortWithinPartitions("key")
    return map_batches(
        buckets, partial(_verify_buckets, max_distance=max_distance), "a long, b long"
    )


def _cluster_fingerprints(
    rows: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``sort_key`` (as ``first``) and its ``component``."""
    distinct = materialize(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        build_fingerprint_edges(distinct.select("fingerprint"), max_distance)
    )
    joined = distinct.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    return materialize(
        joined.withColumn("component", coalesce("component", "fingerprint"))
    )


def _keyed(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    def generate_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield dict(
                zip(
                    ("key", "fingerprint"),
                    golay.fuzzy_keys(batch["fingerprint"].to_numpy(), max_distance),
                )
            )

    return map_batches(fingerprints, generate_bucket_keys, "key long, fingerprint long")


def _verify_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[dict]:
    """Yield edges from rows sorted by key, buffering each batch's last bucket because it may be incomplete."""
    keys = fingerprints = np.zeros(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, batch["key"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        last_bucket_start = np.searchsorted(keys, keys[-1]) if len(keys) else 0
        yield _spanning_forest(
            keys[:last_bucket_start], fingerprints[:last_bucket_start], max_distance
        )
        keys = keys[last_bucket_start:]
        fingerprints = fingerprints[last_bucket_start:]
    yield _spanning_forest(keys, fingerprints, max_distance)


def _spanning_forest(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> dict:
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    for left, right in _find_near_pairs(
        keys, fingerprints.view(np.uint64), max_distance
    ):
        _union_sets(roots, nodes[left], nodes[right])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return {"a": distinct[non_roots], "b": distinct[roots[non_roots]]}


def _find_near_pairs(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of fingerprints that share a key and are within ``max_distance``, in bounded batches."""
    _, starts, sizes = np.unique(keys, return_index=True, return_counts=True)
    ends = np.repeat(starts + sizes, sizes)
    rows = np.flatnonzero(np.repeat(sizes <= _SMALL_BUCKET_SIZE, sizes))
    for offset in range(1, _SMALL_BUCKET_SIZE):
        rows = rows[rows + offset < ends[rows]]
        if len(rows) == 0:
            break
        matches = rows[
            np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + offset])
            <= max_distance
        ]
        yield matches, matches + offset
    for start, size in zip(
        starts[sizes > _SMALL_BUCKET_SIZE], sizes[sizes > _SMALL_BUCKET_SIZE]
    ):
        end = start + size
        step = max(_PAIR_BATCH_SIZE // size, 1)
        for base in range(start, end, step):
            distances = np.bitwise_count(
                fingerprints[base : min(base + step, end), None]
                ^ fingerprints[base:end]
            )
            left, right = np.divmod(
                np.flatnonzero(distances <= max_distance), end - base
            )
            yield base + left, base + right


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair of nodes in place, compressing paths so every node points to the minimum of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
