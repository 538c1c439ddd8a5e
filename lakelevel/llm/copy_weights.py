"""Document weights that prevent heavily duplicated texts from dominating corpus statistics.

Each text gets a few LSH band keys from a one-permutation MinHash of its five-word shingles (Li, Owen
and Zhang, 2012). Exact duplicates always share a key, and near-duplicates almost always do. Texts with
the same key form an LSH bucket, or ``family``. Every text is counted, but a bucket's total weight is
capped at ``share`` of all words, or the weight of one member if that is larger. Only buckets over the
cap are collected to the driver, and there are at most ``BANDS / share`` of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest

from lakelevel.llm.batches import split_batches, map_batches, text_as_utf8
from lakelevel.llm.words import WordBatch, ngram_hashes
from lakelevel.scratch import materialize, scratch_scope

WINDOW_WORDS = 5
BANDS, BINS_PER_BAND = 8, 4

# Weights are integers so that their sums do not depend on partitioning.
FULL_WEIGHT = 1 << 14

# Limits the number of oversized buckets to 800,000 (about 13 MB).
MIN_DUPLICATE_SHARE = 1e-5

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class DuplicateWeights:
    """Sorted keys of the oversized LSH buckets and the per-member weight for each bucket."""

    families: np.ndarray
    weights: np.ndarray

    def of(self, words: WordBatch) -> np.ndarray:
        """Return each text's minimum weight across its buckets, from 1 to ``FULL_WEIGHT``."""
        weights = np.full(len(words.counts), FULL_WEIGHT)
        if len(self.families):
            keys, text_indices = _lsh_band_keys(words)
            bucket_indices = np.searchsorted(self.families, keys).clip(
                max=len(self.families) - 1
            )
            is_oversized = self.families[bucket_indices] == keys
            np.minimum.at(
                weights,
                text_indices[is_oversized],
                self.weights[bucket_indices[is_oversized]],
            )
        return weights


EQUAL_WEIGHTS = DuplicateWeights(np.empty(0, np.int64), np.empty(0, np.int64))


@scratch_scope()
def fit_duplicate_weights(
    docs: DataFrame, share: float, text_column: str = "text"
) -> DuplicateWeights:
    """Compute weights for oversized buckets over all rows, ignoring nulls and texts shorter than a shingle."""
    if not MIN_DUPLICATE_SHARE <= share <= 1:
        raise ValueError(f"share must be from {MIN_DUPLICATE_SHARE} to 1")

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in split_batches(batches):
            words = WordBatch.split(batch["text"])
            keys, text_indices = _lsh_band_keys(words)
            yield {"family": keys, "words": words.counts[text_indices]}

    texts = docs.select(text_as_utf8(docs, text_column).alias("text"))
    members = map_batches(texts, assign_buckets, "family long, words long")
    bucket_sizes = materialize(
        members.groupBy("family").agg(
            count("*").alias("n"), F.sum("words").alias("words")
        )
    )
    max_words = share * (bucket_sizes.agg(F.sum("words")).first()[0] or 0) / BANDS
    weight = ceil(FULL_WEIGHT * greatest(max_words / col("words"), 1 / col("n")))
    oversized = bucket_sizes.where((col("n") > 1) & (col("words") > max_words)).select(
        "family", weight
    )
    return DuplicateWeights(
        *(values.to_numpy() for values in oversized.toArrow().sort_by("family").columns)
    )


def _lsh_band_keys(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the key and text index of every non-empty LSH band."""
    n_bins = BANDS * BINS_PER_BAND
    starts = np.flatnonzero(words.words_left >= WINDOW_WORDS)
    shingles = ngram_hashes(words.hashes, WINDOW_WORDS)[starts]
    min_hashes = np.full(len(words.counts) * n_bins, _EMPTY_BIN, np.uint64)
    np.minimum.at(
        min_hashes,
        words.text_no[starts] * n_bins + (shingles % n_bins).astype(np.int64),
        shingles,
    )
    nonempty_bands = np.flatnonzero(
        (min_hashes != _EMPTY_BIN).reshape(-1, BINS_PER_BAND).any(axis=1)
    )
    return (
        ngram_hashes(min_hashes, BINS_PER_BAND)[nonempty_bands * BINS_PER_BAND].view(
            np.int64
        ),
        nonempty_bands // BANDS,
    )
