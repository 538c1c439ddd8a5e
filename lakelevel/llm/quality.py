"""Quality filtering with hard rules followed by a likelihood ratio over hashed n-grams.

Two multinomials are fitted over the same hashed features, one on trusted documents and one on
the full raw corpus. A document's score is the mean log ratio of its features, so it is independent
of length: text similar to the trusted sample scores near zero, and low-quality text much lower.
See Xie et al., "Data selection for language models via importance resampling" (2023).

Fitting takes one scan and shuffles one histogram per task. Evaluation takes another scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from lakelevel.llm.batches import (
    as_bytes,
    split_batches,
    map_batches,
    get_column,
    unpack_binary,
    text_as_utf8,
    with_batch_columns,
)
from lakelevel.llm.copy_weights import EQUAL_WEIGHTS, FULL_WEIGHT, fit_duplicate_weights
from lakelevel.llm.words import WHITE_SPACE, WordBatch, ngram_hashes, mix64

SYMBOLS = b"#*$%&|<>"

_WHITE_SPACE_AND_CONTINUATION_BYTES = WHITE_SPACE + bytes(range(0x80, 0xC0))
_VERDICT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, log_ratio double"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting documents with too few words, too many words in repeated n-grams, or a low score."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    min_log_ratio: float = -0.5


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    n_buckets: int = 16_384,
    max_trusted: int = 500_000,
    prior: float = 2.0,
    copy_share: float | None = None,
) -> np.ndarray:
    """Compute ln(trusted probability / raw probability) for each feature bucket.

    Raw counts cover every row. Trusted counts cover rows whose id is in the single-column DataFrame
    ``trusted_ids``. To bound the broadcast size, only the ``max_trusted`` ids with the lowest hashes
    are used. Both multinomials are smoothed with a pseudocount of ``prior`` trusted occurrences per
    bucket, so rare features are weak evidence. If there are no trusted words, all log ratios are zero.

    Rows are weighted equally by default, so text that is duplicated far more often than it is trusted scores
    low. If the corpus is deduplicated downstream, set ``copy_share`` to score such text almost as if it
    occurred once: at the cost of an extra scan, its exact and near duplicates are downweighted to count
    as that fraction of the corpus, or as a single copy.
    """
    weighting = (
        EQUAL_WEIGHTS
        if copy_share is None
        else fit_duplicate_weights(docs, copy_share, text_column)
    )
    broadcast_weighting = docs.sparkSession.sparkContext.broadcast(weighting)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros(2 * n_buckets, np.int64)
        for batch in split_batches(batches):
            words = WordBatch.split(batch["text"])
            trusted = batch["trusted"].to_numpy(zero_copy_only=False)
            weights = broadcast_weighting.value.of(words)
            for buckets, text_indices in _extract_hashed_features(words, n_buckets):
                np.add.at(
                    counts,
                    buckets + n_buckets * trusted[text_indices],
                    weights[text_indices],
                )
        untrusted, trusted = counts.reshape(2, -1)
        nonempty = np.flatnonzero(untrusted + trusted)
        yield {
            "bucket": nonempty,
            "raw": (untrusted + trusted)[nonempty],
            "trusted": trusted[nonempty],
        }

    sampled_ids = (
        trusted_ids.toDF("trusted_id")
        .distinct()
        .orderBy(xxhash64("trusted_id"))
        .limit(max_trusted)
    )
    texts = docs.select(
        get_column(docs, id_column).alias("doc_id"),
        text_as_utf8(docs, text_column).alias("text"),
    )
    flagged = texts.join(
        broadcast(sampled_ids), col("doc_id") == col("trusted_id"), "left"
    )
    flagged = flagged.select("text", col("trusted_id").isNotNull().alias("trusted"))
    partial_counts = map_batches(
        flagged, count_features, "bucket long, raw long, trusted long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("raw"), F.sum("trusted")).toArrow()
    )

    buckets = totals["bucket"].to_numpy()
    raw_counts, trusted_counts = (
        values.to_numpy() / FULL_WEIGHT for values in totals.columns[1:]
    )
    log_ratios = np.zeros(n_buckets)
    expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios[buckets] = np.log((trusted_counts + prior) / (expected_counts + prior))
    return log_ratios


def evaluate_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each row. Words are split on ASCII whitespace.

    - ``n_words``: word count. ``word_chars``: code points in words. ``n_symbols``: count of ``SYMBOLS`` characters.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an n-gram of length ``repeat_window`` that repeats within the text.
    - ``base_failed``: too few words, or too many repeated words. Null and empty texts fail.
    - ``log_ratio``: the score, or 0 if there are no words. ``kept``: passes the hard rules and the score threshold.
    """

    def evaluate_batch(texts: pa.Array) -> dict:
        words = WordBatch.split(texts)
        contents = as_bytes(texts)
        n_repeated = _count_repeated_words(words, rules.repeat_window)
        failed = (words.counts < rules.min_words) | (
            100 * n_repeated > rules.max_repeat_percent * words.counts
        )
        score = _mean_log_ratio(words, log_ratios)
        return {
            "n_words": words.counts,
            "word_chars": [
                len(text.translate(None, _WHITE_SPACE_AND_CONTINUATION_BYTES))
                for text in contents
            ],
            "n_symbols": [
                len(text) - len(text.translate(None, SYMBOLS)) for text in contents
            ],
            "n_dup_lines": [_count_duplicate_lines(text) for text in contents],
            "n_repeat_words": n_repeated,
            "base_failed": failed,
            "kept": ~failed & (score >= rules.min_log_ratio),
            "log_ratio": score,
        }

    return with_batch_columns(
        docs, text_as_utf8(docs, text_column), evaluate_batch, _VERDICT_SCHEMA
    )


def drop_low_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with only their original columns."""
    packed = docs.select(
        struct("*").alias("row"), get_column(docs, text_column).alias("text")
    )
    return evaluate_quality(packed, log_ratios, rules).where("kept").select("row.*")


def _extract_hashed_features(
    words: WordBatch, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bucket indices, text indices) for the unigrams and bigrams of words, then of word shapes.

    A word that repeats the previous word gets a distinct shape hash.
    """
    bigram_starts = np.flatnonzero(words.words_left > 1)
    text_indices = np.concatenate([words.text_no, words.text_no[bigram_starts]])
    is_repeat = np.zeros(len(words.ids), bool)
    is_repeat[bigram_starts + 1] = (
        words.ids[bigram_starts] == words.ids[bigram_starts + 1]
    )
    shape_hashes = _hash_word_shapes(words.vocabulary)[words.ids]
    shape_hashes[is_repeat] = mix64(shape_hashes[is_repeat])
    for hashes in (words.hashes, shape_hashes):
        ngrams = np.concatenate([hashes, ngram_hashes(hashes, 2)[bigram_starts]])
        yield ((ngrams >> 32) * n_buckets >> 32).astype(np.int64), text_indices


def _hash_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's first byte and last two bytes, mapping letters and digits to their character class.

    This catches noise that adds the same markup to many different words: each word is rare, but the shape is frequent.
    """
    data, offsets = unpack_binary(vocabulary)
    classes = np.arange(256, dtype=np.uint64)
    classes[ord("a") : ord("z") + 1] = classes[0x80:] = ord("a")
    classes[ord("A") : ord("Z") + 1], classes[ord("0") : ord("9") + 1] = ord("A"), ord(
        "0"
    )
    buffer = np.frombuffer(data, np.uint8)
    first = offsets[:-1]
    last = offsets[1:] - 1
    return mix64(
        classes[buffer[first]] << 16
        | classes[buffer[np.maximum(last - 1, first)]] << 8
        | classes[buffer[last]]
    )


def _mean_log_ratio(words: WordBatch, log_ratios: np.ndarray) -> np.ndarray:
    sums, n_features = np.zeros((2, len(words.counts)))
    for buckets, text_indices in _extract_hashed_features(words, len(log_ratios)):
        sums += np.bincount(text_indices, log_ratios[buckets], len(sums))
        n_features += np.bincount(text_indices, minlength=len(sums))
    return sums / np.maximum(n_features, 1)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordBatch, ngram_size: int) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram.

    N-grams are compared exactly, one word at a time; those with a unique prefix are pruned early.
    """
    starts = np.flatnonzero(words.words_left >= ngram_size)
    group_ids = words.text_no[starts]
    for offset in range(ngram_size):
        keys = pa.array(group_ids << 32 | words.ids[starts + offset])
        group_ids = keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[repeated]
        group_ids = group_ids[repeated]
    covered = np.zeros(len(words.ids), bool)
    for offset in range(ngram_size):
        covered[starts + offset] = True
    return words.sum_by_text(covered).astype(np.int64)
