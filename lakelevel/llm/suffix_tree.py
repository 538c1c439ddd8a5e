"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root is a unigram model with add-one smoothing. A longer context becomes a state only if its
next-token distribution diverges from that of its suffix by more than a storage penalty. A state
discounts its frequent continuations and backs off to its suffix with the remaining probability
mass, so every distribution sums to one. A token is scored from the longest matching state.

Every level grows with the corpus, so each is a DataFrame, and all counts cover the full training set. The
root matches words by exact bytes; states and continuations use the 64-bit keys from :mod:`sequences`.

In log space, a text's score is a sum of weights over its n-grams. A state's weight is its backoff, and
a stored continuation's weight corrects that backoff to its own probability. The most frequent words
and n-grams are broadcast and the rest are joined; the split does not affect results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextvars import copy_context
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    log,
    log10,
    monotonically_increasing_id,
)

from lakelevel.llm.batches import (
    PIECE_BYTES,
    split_batches,
    map_batches,
    get_column,
    structs_by_row,
    text_as_utf8,
    with_batch_columns,
)
from lakelevel.llm.sequences import (
    WANTED_KEYS,
    KeyBloomFilter,
    TokenBatch,
    find_frequent_sequences,
    combine_keys,
    get_range_ids,
    sum_lookup_values,
    build_lookup_keys,
)
from lakelevel.llm.words import WordBatch
from lakelevel.operators.compare import union_all
from lakelevel.operators.skew import lookup_join
from lakelevel.scratch import (
    with_shuffle_cleanup,
    materialize,
    materialize_counted,
    scratch_scope,
)

# Row limits for the broadcast caches. They affect shuffle volume, never scores.
HEAD_WORDS = 300_000
HEAD_SEQUENCES = 500_000

_SCORED_BY_HEADS = "n_tokens long, n_known long, root double, lift double, words array<struct<word binary, n long>>"


@dataclass(frozen=True)
class TreeSettings:
    """Training parameters. An n-gram must occur at least ``min_count`` times, regardless of corpus size.

    A context is retained if its count times its divergence from its suffix, in nats, exceeds
    ``penalty`` times ln(tokens) per stored continuation; 0.5 gives the Bayesian information criterion.
    For a smaller model, set ``min_share`` to also require a minimum fraction of the training tokens.
    """

    max_depth: int = 3
    min_count: int = 3
    min_share: float = 0.0
    discount: float = 0.5
    penalty: float = 0.5

    def __post_init__(self):
        if self.min_share < 0 or self.min_count < 1 or not 0 < self.discount < 1:
            raise ValueError("need min_share >= 0, min_count >= 1 and 0 < discount < 1")


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the ``count`` of every ``word``, and the weight of every state and stored continuation.

    Each row of ``weights`` has an n-gram's ``key``, ``length``, ``count`` and ``lift``, the log10 term it adds
    to the unigram score. ``root_total`` is the unigram denominator, and ``depth`` is the longest context tested.
    """

    words: DataFrame
    weights: DataFrame
    n_tokens: int
    root_total: int
    depth: int
    n_states: int


@dataclass(frozen=True)
class _FrequentKeyCache:
    """A cache of a table's most frequent rows, by ``key``. Rows evicted by a slot collision fall back to the join."""

    rows: pa.RecordBatch
    places: np.ndarray

    @classmethod
    def of(cls, table: DataFrame, n_rows: int) -> _FrequentKeyCache:
        """Cache the rows above the lowest ``count`` threshold that selects at most ``n_rows``."""
        histogram = (
            table.groupBy("count")
            .agg(count("*").alias("size"))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        tail_counts = histogram["count"].to_numpy()[
            np.cumsum(histogram["size"].to_numpy()) > n_rows
        ]
        rows = (
            table.where(col("count") > int(tail_counts.max(initial=0)))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        slot_to_row = np.full(8 * len(rows) + 1, len(rows) - 1, np.int32)
        slots = get_range_ids(rows["key"].to_numpy().view(np.uint64), len(slot_to_row))
        np.minimum.at(slot_to_row, slots, np.arange(len(rows), dtype=np.int32))
        return cls(
            pa.record_batch(
                {name: rows[name].combine_chunks() for name in rows.column_names}
            ),
            slot_to_row,
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the cache hits in ``keys`` and of their matching rows."""
        if len(self.rows) == 0:
            return np.empty((2, 0), np.int64)
        row_indices = self.places.take(get_range_ids(keys, len(self.places)))
        hits = np.flatnonzero(
            self.rows["key"].to_numpy().take(row_indices) == keys.view(np.int64)
        )
        return hits, row_indices[hits]


def train_model(
    docs: DataFrame, settings: TreeSettings = TreeSettings(), text_column: str = "text"
) -> LanguageModel:
    """Train on all rows. Tokenization lowercases A-Z, splits on ASCII whitespace and appends an end token."""
    caller_context = copy_context()

    def materialize_output(table: DataFrame) -> DataFrame:
        return caller_context.run(materialize, table, docs.sparkSession)

    with scratch_scope():
        texts = _with_isolated_session(
            docs.select(text_as_utf8(docs, text_column).alias("text"))
        )
        words = materialize_output(_count_words(texts))
        n_tokens, n_distinct = words.agg(
            coalesce(F.sum("count"), lit(0)), count("*")
        ).first()
        root_total = n_tokens + n_distinct + 1
        min_count = max(settings.min_count, settings.min_share * n_tokens)

        level = words.where(col("count") >= min_count).withColumn(
            "probability", (col("count") + 1) / root_total
        )
        terms = [
            texts.selectExpr(
                "0L AS key", "0 AS length", "0L AS count", "0D AS lift"
            ).limit(0)
        ]
        depth, n_states = 0, 0
        while depth < settings.max_depth:
            frequent, n_frequent = materialize_counted(
                find_frequent_sequences(texts, level, depth + 2, min_count, n_tokens)
            )
            if n_frequent == 0:
                break
            suffixes = level.selectExpr("key AS suffix", "probability AS inherited")
            continuations = materialize(
                lookup_join(frequent, suffixes, ["suffix"], "inner").drop("suffix")
            )
            states, n_retained = materialize_counted(
                _select_contexts(continuations, level, settings, root_total)
            )
            level = _with_probabilities(continuations, states, settings)
            depth, n_states = depth + 1, n_states + n_retained
            backoffs = states.selectExpr(
                "context AS key", "total AS count", "log10(backoff) AS lift"
            )
            lifts = level.where("lift IS NOT NULL").drop("probability")
            terms += [
                backoffs.withColumn("length", lit(depth)),
                lifts.withColumn("length", lit(depth + 1)),
            ]

        weights = (
            union_all(terms)
            .groupBy("key", "length")
            .agg(expr("max(count) count"), expr("sum(lift) lift"))
        )
        return LanguageModel(
            words, materialize_output(weights), n_tokens, root_total, depth, n_states
        )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the log10 probability of the text under the full tree. ``base_score`` uses only the unigram
    root, where all out-of-vocabulary words share one count. ``n_known`` counts tokens seen in training. A
    null or empty text is scored as just the end token. A model trained on no data scores every text as zero.
    """
    caches = _FrequentKeyCache.of(model.words, HEAD_WORDS), _FrequentKeyCache.of(
        model.weights.drop("length"), HEAD_SEQUENCES
    )
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (*caches, KeyBloomFilter.of(model.weights))
    )
    depth = model.depth

    def score_from_caches(texts: pa.Array) -> dict:
        tokens, (word_cache, weight_cache, bloom) = (
            TokenBatch.of(texts),
            broadcast.value,
        )
        keys = tokens.keys()
        return _lookup_unigram_terms(tokens.words(), keys, word_cache) | _lookup_lifts(
            tokens, keys, weight_cache, bloom, depth
        )

    rows = docs.select(
        get_column(docs, id_column).alias("doc_id"),
        text_as_utf8(docs, text_column).alias("text"),
    )
    schema = f"{_SCORED_BY_HEADS}, {WANTED_KEYS}"
    rows = with_batch_columns(
        _with_isolated_session(rows), col("text"), score_from_caches, schema
    ).drop("text")
    rows = materialize(
        rows.withColumn("row_no", monotonically_increasing_id()), docs.sparkSession
    )
    isolated = _with_isolated_session(rows)

    words = lookup_join(
        isolated.select("row_no", inline("words")), model.words, ["word"], "inner"
    )
    words = words.groupBy("row_no").agg(
        expr("sum(n) n_known"), expr("sum(n * log10(count + 1)) root")
    )
    terms = [rows.select("row_no", "n_known", "root", "lift")]
    terms += [
        materialize(sums, docs.sparkSession)
        for sums in (words, *sum_lookup_values(isolated, model.weights, "lift"))
    ]
    totals = (
        union_all(terms)
        .groupBy("row_no")
        .agg(*[F.sum(name).alias(name) for name in terms[0].columns[1:]])
    )
    base_score = col("root") - col("n_tokens") * math.log10(model.root_total)
    scored = rows.select("row_no", "doc_id", "n_tokens").join(totals, "row_no")
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        (base_score + col("lift")).alias("score"),
        F.pow(10, -(base_score + col("lift")) / col("n_tokens")).alias("perplexity"),
    )


def _with_isolated_session(df: DataFrame) -> DataFrame:
    """Move ``df`` to a session with shuffle cleanup and small Arrow batches, since the job has many heavy stages."""
    isolated = with_shuffle_cleanup(df)
    isolated.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", 4 * PIECE_BYTES
    )
    return isolated


def _count_words(texts: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in split_batches(batches):
            words = TokenBatch.of(batch["text"]).words()
            yield {"word": words.vocabulary, "count": np.bincount(words.ids)}

    def hash_words(words: pa.Array) -> dict:
        return {"key": TokenBatch.each(words).keys().view(np.int64)}

    counts = (
        map_batches(texts, count_words, "word binary, count long")
        .groupBy("word")
        .agg(F.sum("count"))
    )
    return with_batch_columns(
        counts.toDF("word", "count"), col("word"), hash_words, "key long"
    )


def _select_contexts(
    continuations: DataFrame,
    prev_level: DataFrame,
    settings: TreeSettings,
    root_total: int,
) -> DataFrame:
    """Return each ``context`` that passes the divergence test, with its ``total`` count and ``backoff`` weight."""
    context_stats = continuations.groupBy("context").agg(
        count("*").alias("n_followers"),
        F.sum("count").alias("followed"),
        F.sum("inherited").alias("inherited"),
        F.sum(
            col("count") * log((col("count") - settings.discount) / col("inherited"))
        ).alias("gain"),
    )
    total = col("total")
    covered_count = col("followed")
    n_continuations = col("n_followers")
    backoff = (
        (total - covered_count + settings.discount * n_continuations)
        / total
        / (1 - col("inherited"))
    )
    divergence = (
        col("gain")
        - covered_count * log(total)
        + (total - covered_count) * log(backoff)
    )
    return (
        context_stats.join(
            prev_level.selectExpr("key AS context", "count AS total"), "context"
        )
        .where(divergence > settings.penalty * math.log(root_total) * n_continuations)
        .select("context", "total", backoff.alias("backoff"))
    )


def _with_probabilities(
    continuations: DataFrame, states: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Compute each n-gram's conditional ``probability``, and its ``lift`` if its context is a state."""
    discounted_prob = (col("count") - settings.discount) / col("total")
    return materialize(
        lookup_join(continuations, states, ["context"], "left").select(
            "key",
            "count",
            coalesce(discounted_prob, "inherited").alias("probability"),
            log10(discounted_prob / col("inherited") / col("backoff")).alias("lift"),
        )
    )


def _lookup_unigram_terms(
    words: WordBatch, keys: np.ndarray, cache: _FrequentKeyCache
) -> dict:
    """Return each text's cached unigram terms, plus its distinct uncached words with their counts ``n``."""
    distinct_keys, counts = np.zeros((2, len(words.vocabulary)), np.uint64)
    distinct_keys[words.ids] = keys
    hits, row_indices = cache.find(distinct_keys)
    is_exact_match = np.asarray(
        pc.equal(cache.rows["word"].take(row_indices), words.vocabulary.take(hits))
    )
    counts[hits] = cache.rows["count"].to_numpy()[row_indices] * is_exact_match
    misses = np.flatnonzero((counts == 0)[words.ids])
    pairs, pair_counts = np.unique(
        words.text_no[misses] << 32 | words.ids[misses], return_counts=True
    )
    uncached_words = {
        "word": words.vocabulary.take(pairs & 0xFFFFFFFF),
        "n": pair_counts,
    }
    return {
        "n_tokens": words.counts,
        "n_known": words.counts - np.diff(np.searchsorted(misses, words.offsets)),
        "root": np.add.reduceat(np.log10(counts + 1)[words.ids], words.offsets[:-1]),
        "words": structs_by_row(pairs >> 32, len(words.counts), uncached_words),
    }


def _lookup_lifts(
    tokens: TokenBatch,
    keys: np.ndarray,
    cache: _FrequentKeyCache,
    bloom: KeyBloomFilter,
    depth: int,
) -> dict:
    """Return each text's total cached lift, plus lookup keys for the uncached n-grams that may have a weight."""
    lifts = np.zeros(len(keys))
    missed_keys = []
    owners = []
    text_ids = np.arange(len(tokens.offsets) - 1)
    for length in range(1, depth + 2):
        keys = combine_keys(keys[:-1], keys[1:]) if length > 1 else keys
        starts = tokens.within_texts(bloom.may_hold(keys), length)
        hits, row_indices = cache.find(keys[starts])
        lifts[starts[hits]] += cache.rows["lift"].to_numpy().take(row_indices)
        misses = np.delete(starts, hits)
        missed_keys.append(keys[misses])
        owners.append(text_ids.repeat(np.diff(np.searchsorted(misses, tokens.offsets))))
    lookup_keys = build_lookup_keys(
        np.concatenate(missed_keys), np.concatenate(owners), len(text_ids)
    )
    return {"lift": np.add.reduceat(lifts, tokens.offsets[:-1]), **lookup_keys}
