"""Detect benchmark contamination in a corpus using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum k-gram hash in each window of ``window_words`` words is selected as a fingerprint. A document
and a benchmark item that share a window select the same k-gram, so joining on fingerprints has no false
negatives. Each fingerprint stores its context words. A matched fingerprint is expanded to every window
that contains it, and each window is verified against the item's actual words. The lookup side of both
joins is unique on the join key, so passages shared by many items cause no join fan-out.

A bounded-size bitmap filter drops nearly all corpus fingerprints before the join, so the
benchmark can be any size and the texts are not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    zip_with,
)

from lakelevel.llm.batches import get_column, row_key, text_as_utf8, with_batch_columns
from lakelevel.llm.words import WordBatch, ngram_hashes
from lakelevel.operators.skew import lookup_join
from lakelevel.scratch import materialize

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# 16 MB. A larger benchmark only lets more false positives through to the join.
MAX_FILTER_BITS = 1 << 27

_FILTER_BITS_PER_WINDOW = 1024
_PICKS = "n_words long, picks array<struct<window int, hash long, position long, words array<binary>>>"

FingerprintFilter = Callable[[WordBatch, int, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Winnowing:
    """Winnowing parameters.

    Shared spans of ``window_words`` words are always detected. Shorter k-grams produce fewer but
    less selective fingerprints.
    """

    window_words: int = 10
    gram_words: int = 7

    def __post_init__(self):
        if not 1 <= self.gram_words <= self.window_words:
            raise ValueError("gram_words must be from 1 to window_words")

    @property
    def reach(self) -> int:
        """Maximum number of context words on either side of a window's selected k-gram."""
        return self.window_words - self.gram_words

    def pick(
        self, words: WordBatch, hashes: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and value of the leftmost minimum k-gram hash in each span of ``window`` words."""
        gram_size = min(self.gram_words, window)
        gram_hashes = ngram_hashes(hashes, gram_size, seed=window)
        n_spans = max(len(hashes) - window + 1, 0)
        min_hashes = gram_hashes[:n_spans].copy()
        min_offsets = np.zeros(n_spans, np.int32)
        for offset in range(1, window - gram_size + 1):
            min_offsets[gram_hashes[offset : offset + n_spans] < min_hashes] = offset
            np.minimum(
                min_hashes, gram_hashes[offset : offset + n_spans], out=min_hashes
            )
        is_selected = np.zeros(len(gram_hashes), bool)
        is_selected[
            (np.arange(n_spans) + min_offsets)[words.words_left[:n_spans] >= window]
        ] = True
        return np.flatnonzero(is_selected), gram_hashes[is_selected].view(np.int64)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    winnowing: Winnowing = Winnowing(),
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` for each row.

    Text is lowercased (A-Z only) and split on ``SEPARATORS``. Each run of ``window_words`` consecutive
    words in an item is a window; a shorter item is a single window. A document word is a hit if it
    falls within an occurrence of a window. ``spans`` holds the runs of hit words (``start``, exclusive
    ``end``) and ``item_ids`` the distinct matching items, both sorted ascending. Null texts have no
    words. Benchmark rows with the same id count as one item. An item with a null id still matches
    but is omitted from ``item_ids``.
    """
    benchmark_windows = _build_benchmark_windows(
        benchmark, winnowing, get_column(benchmark, item_column), item_text_column
    )
    fingerprinted, hits = _find_window_matches(
        docs, benchmark_windows, winnowing, id_column, text_column
    )
    hits = materialize(hits)
    covered_positions = flatten(
        transform(
            collect_set(struct("first", "last")),
            lambda hit: sequence(hit.first, hit.last),
        )
    )
    item_lookup = benchmark_windows.select("owners", "item_ids").dropDuplicates(
        ["owners"]
    )
    items_by_doc = lookup_join(
        hits.select("key", "owners").distinct(), item_lookup, ["owners"], "inner"
    ).groupBy("key")
    doc_hits = hits.groupBy("key").agg(_sorted_distinct(covered_positions).alias("hit"))
    doc_hits = doc_hits.join(
        items_by_doc.agg(
            _sorted_distinct(flatten(collect_list("item_ids"))).alias("item_ids")
        ),
        "key",
    )
    hit_positions = col("hit")
    span_starts = F.filter(
        hit_positions,
        lambda position, i: ~get(hit_positions, i - 1).eqNullSafe(position - 1),
    )
    span_ends = F.filter(
        hit_positions,
        lambda position, i: ~get(hit_positions, i + 1).eqNullSafe(position + 1),
    )
    spans = zip_with(
        span_starts,
        span_ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )
    doc_hits = doc_hits.select(
        "key",
        size(hit_positions).cast("long").alias("n_hit"),
        "item_ids",
        spans.alias("spans"),
    )
    return lookup_join(fingerprinted.drop("picks"), doc_hits, ["key"], "left").select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("spans", array()).alias("spans"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    winnowing: Winnowing = Winnowing(),
    id_column: str = "doc_id",
    text_column: str = "text",
    item_text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, preserving all columns."""
    benchmark_windows = _build_benchmark_windows(
        benchmark, winnowing, lit(0), item_text_column
    )
    fingerprinted, hits = _find_window_matches(
        docs, benchmark_windows, winnowing, id_column, text_column
    )
    keyed_docs = docs.select(
        row_key(docs, id_column, text_column).alias("key"), struct("*").alias("row")
    )
    contaminated_keys = materialize(hits.select("key").distinct())
    return lookup_join(
        keyed_docs, contaminated_keys, ["key"], "left_anti", sample_from=fingerprinted
    ).select("row.*")


def _find_window_matches(
    docs: DataFrame,
    benchmark_windows: DataFrame,
    winnowing: Winnowing,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted documents, and each match's ``first`` and ``last`` positions and ``owners``."""
    counts_by_size = dict(benchmark_windows.groupBy("window").count().collect())
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(benchmark_windows, sum(counts_by_size.values()))
    )

    def might_match_benchmark(
        words: WordBatch, window: int, positions: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        return (
            bitmap.value[(hashes >> 6) & (len(bitmap.value) - 1)] >> (hashes & 63) & 1
            == 1
        )

    key = row_key(docs, id_column, text_column).alias("key")
    rows = docs.select(
        get_column(docs, id_column).alias("doc_id"),
        key,
        text_as_utf8(docs, text_column).alias("text"),
    )
    rows = materialize(
        _with_fingerprints(
            rows, winnowing, sorted(counts_by_size), might_match_benchmark
        )
    )

    fingerprints = rows.select("key", inline("picks"))
    candidates = lookup_join(
        fingerprints,
        benchmark_windows.select("window", "hash").distinct(),
        ["window", "hash"],
        "left_semi",
    )
    windows = materialize(_expand_to_windows(candidates, winnowing))
    hits = lookup_join(
        windows,
        benchmark_windows.select("hash", "passage", "owners"),
        ["hash", "passage"],
        "inner",
    )
    return rows, hits.selectExpr("key", "owners", "first", "first + window - 1 AS last")


def _build_benchmark_windows(
    benchmark: DataFrame, winnowing: Winnowing, item_id: Column, text_column: str
) -> DataFrame:
    """Return each distinct ``passage`` per fingerprint ``hash``, with ``item_ids`` and their digest, ``owners``."""

    def matches_item_window_size(
        words: WordBatch, window: int, positions: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        return (
            np.minimum(words.counts, winnowing.window_words)[words.text_no[positions]]
            == window
        )

    items = benchmark.select(
        item_id.alias("item_id"), text_as_utf8(benchmark, text_column).alias("text")
    )
    fingerprinted = _with_fingerprints(
        items, winnowing, range(1, winnowing.window_words + 1), matches_item_window_size
    )
    windows = _expand_to_windows(
        fingerprinted.select("item_id", inline("picks")), winnowing
    ).groupBy("window", "hash", "passage")
    windows_with_ids = windows.agg(sort_array(collect_set("item_id")).alias("item_ids"))
    return materialize(
        windows_with_ids.withColumn("owners", unhex(sha2(to_json("item_ids"), 256)))
    )


def _expand_to_windows(picks: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Explode each fingerprint into the full windows containing it, with start ``first`` and text ``passage``."""
    shifts = sequence(lit(0), greatest(col("window") - winnowing.gram_words, lit(0)))
    words = array_compact(
        F.slice("words", winnowing.reach + 1 - col("shift"), col("window"))
    )
    windows = picks.withColumn("shift", explode(shifts)).where(
        size(words) == col("window")
    )
    new_columns = {
        "first": col("position") - col("shift"),
        "passage": array_join(words.cast("array<string>"), " "),
    }
    return windows.withColumns(new_columns).drop("position", "shift", "words")


def _with_fingerprints(
    rows: DataFrame,
    winnowing: Winnowing,
    window_sizes: Sequence[int],
    predicate: FingerprintFilter,
) -> DataFrame:
    """Replace ``text`` with its word count and the fingerprints that satisfy ``predicate``.

    Each fingerprint includes its context words, padded with nulls beyond the text boundaries.
    """
    context_offsets = np.arange(-winnowing.reach, winnowing.window_words)

    def compute_fingerprints(texts: pa.Array) -> dict:
        words = WordBatch.split(texts, SEPARATORS, lower=True)
        fingerprints = [np.zeros((3, 0), np.int64)]
        for window in window_sizes:
            positions, hashes = winnowing.pick(words, words.hashes, window)
            keep_mask = predicate(words, window, positions, hashes)
            fingerprints.append(
                np.stack([positions, hashes, np.full_like(hashes, window)])[
                    :, keep_mask
                ]
            )
        fingerprints = np.hstack(fingerprints)
        positions, hashes, sizes = fingerprints[:, np.argsort(fingerprints[0])]
        text_starts, text_ends = (
            words.offsets[words.text_no[positions] + side] for side in (0, 1)
        )
        context_positions = positions[:, None] + context_offsets
        out_of_bounds = (context_positions < text_starts[:, None]) | (
            context_positions >= text_ends[:, None]
        )
        context = words.vocabulary.take(
            pa.array(
                words.ids.take(context_positions, mode="clip").ravel(),
                mask=out_of_bounds.ravel(),
            )
        )
        context = pa.ListArray.from_arrays(
            np.arange(len(positions) + 1) * len(context_offsets), context
        )
        entries = pa.StructArray.from_arrays(
            [sizes.astype(np.int32), hashes, positions - text_starts, context],
            ["window", "hash", "position", "words"],
        )
        return {
            "n_words": words.counts,
            "picks": pa.ListArray.from_arrays(
                np.searchsorted(positions, words.offsets), entries
            ),
        }

    return with_batch_columns(rows, col("text"), compute_fingerprints, _PICKS).drop(
        "text"
    )


def _build_bitmap_filter(benchmark_windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a bitmap with a bit set for each benchmark hash, sized to a power-of-two number of 64-bit words."""
    n_words = (
        min(1 << (n_windows * _FILTER_BITS_PER_WINDOW).bit_length(), MAX_FILTER_BITS)
        // 64
        or 1
    )
    word_index = shiftright("hash", 6).bitwiseAND(n_words - 1)
    nonzero_words = (
        benchmark_windows.groupBy(word_index)
        .agg(expr("bit_or(shiftleft(1L, int(hash & 63)))"))
        .toArrow()
    )
    bitmap = np.zeros(n_words, np.int64)
    bitmap[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bitmap


def _sorted_distinct(values: Column) -> Column:
    return sort_array(array_distinct(values))
