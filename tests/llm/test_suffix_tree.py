"""Test the suffix tree against a dictionary-based reference implementation and on held-out text."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from lakelevel.llm import queries, sequences, suffix_tree
from lakelevel.llm.suffix_tree import TreeSettings
from tests.llm.conftest import DOC_SCHEMA, EDGE_CASE_ROWS, generate_text
from tests.support import collect_rows


def tokenize(text):
    return (*(text or "").encode().lower().split(), sequences.END)


class ReferenceSuffixTree:
    def __init__(self, texts, settings):
        self.depth = settings.max_depth
        self.counts = Counter(
            tokens[start : start + n]
            for tokens in map(tokenize, texts)
            for n in range(1, self.depth + 2)
            for start in range(len(tokens) - n + 1)
        )
        word_counts = [count for ngram, count in self.counts.items() if len(ngram) == 1]
        self.n_tokens = sum(word_counts)
        self.total = sum(word_counts) + len(word_counts) + 1
        self.states = {}
        next_token_counts = defaultdict(dict)
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= max(
                settings.min_count, settings.min_share * self.n_tokens
            ):
                next_token_counts[ngram[:-1]][ngram[-1]] = count
        for context in sorted(next_token_counts, key=len):
            counts, context_count = next_token_counts[context], self.counts[context]
            probs = {
                token: (count - settings.discount) / context_count
                for token, count in counts.items()
            }
            parent_probs = {
                token: self.probability(context[1:], token) for token in counts
            }
            backoff = (1 - sum(probs.values())) / (1 - sum(parent_probs.values()))
            gain = sum(
                counts[token] * math.log(probs[token] / parent_probs[token])
                for token in counts
            )
            divergence = gain + (context_count - sum(counts.values())) * math.log(
                backoff
            )
            if divergence > settings.penalty * math.log(self.total) * len(counts):
                self.states[context] = probs, backoff

    def probability(self, context, token):
        if not context:
            return (self.counts[token,] + 1) / self.total
        probs, backoff = self.states.get(context, ({}, 1))
        return probs.get(token) or backoff * self.probability(context[1:], token)

    def scores(self, text):
        tokens = tokenize(text)
        log_probs = [
            sum(
                math.log10(self.probability(tokens[max(i - depth, 0) : i], token))
                for i, token in enumerate(tokens)
            )
            for depth in (0, self.depth)
        ]
        return len(tokens), sum(self.counts[token,] > 0 for token in tokens), *log_probs


def assert_same_scores(actual, expected):
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=lambda r: (str(r[:3]), r[3])),
        sorted(expected, key=lambda r: (str(r[:3]), r[3])),
    ):
        assert row[:3] == expected_row[:3] and row[3:5] == pytest.approx(
            expected_row[3:], rel=1e-9
        )


@pytest.mark.parametrize(
    "settings",
    [
        TreeSettings(),
        TreeSettings(max_depth=2, min_count=1, min_share=1e-4, penalty=0.1),
    ],
)
def test_edge_case_scores_match_reference(frame, odd_docs, settings):
    texts = [text for _, text in EDGE_CASE_ROWS[:-1]] + [
        f"{generate_text(n, 150, 60)} to be or not to be {generate_text(-n, 9)}"
        for n in range(60)
    ]
    model = suffix_tree.train_model(
        frame(list(enumerate(texts)), DOC_SCHEMA).repartition(3), settings
    )
    reference = ReferenceSuffixTree(texts, settings)
    assert (model.n_tokens, model.n_states) == (
        reference.n_tokens,
        len(reference.states),
    )
    assert max(map(len, reference.states)) > 1
    assert_same_scores(
        collect_rows(suffix_tree.score_documents(odd_docs, model)),
        [(n, *reference.scores(text)) for n, text in EDGE_CASE_ROWS],
    )

    vocabulary = [ngram[0] for ngram in reference.counts if len(ngram) == 1] + [
        b"unseen"
    ]
    assert sum(
        reference.probability((b"or", b"not", b"to"), token) for token in vocabulary
    ) == pytest.approx(1)


def test_query_matches_reference_and_beats_baseline_on_held_out_text(spark, corpus_dir):
    docs = collect_rows(
        queries.read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    held_out = {
        doc_id for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceSuffixTree(
        [text for doc_id, text in docs if doc_id not in held_out], TreeSettings()
    )
    actual = queries.language_model_scores(spark, corpus_dir).collect()
    assert {row.doc_id for row in actual if row.held_out} == held_out
    assert {row.train_tokens for row in actual} == {reference.n_tokens}
    assert_same_scores(
        [
            (row.doc_id, row.n_tokens, row.n_known, row.base_score, row.score)
            for row in actual
        ],
        [(doc_id, *reference.scores(text)) for doc_id, text in docs],
    )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_rare_phrase_is_not_pruned_in_heavily_duplicated_corpus(frame):
    phrase = "quartz heron vexes nimbus"
    duplicated_text = "a b " * 500
    texts = frame([(phrase, 3), (duplicated_text, 6_500)], "text string, copies int")
    model = suffix_tree.train_model(
        texts.selectExpr("explode(array_repeat(text, copies)) AS text")
    )
    actual = suffix_tree.score_documents(
        frame([(1, phrase)], DOC_SCHEMA), model
    ).first()
    assert model.n_tokens > 6_000_000
    assert actual.score == pytest.approx(
        math.log10(4 / model.root_total) + 4 * math.log10(2.5 / 3)
    )


def test_scores_are_independent_of_broadcast_limits(frame, monkeypatch):
    monkeypatch.setattr(suffix_tree, "HEAD_WORDS", 5)
    monkeypatch.setattr(suffix_tree, "HEAD_SEQUENCES", 10)
    monkeypatch.setattr(sequences, "MAX_FILTER_SLOTS", 2)
    monkeypatch.setattr(sequences, "KEYS_AT_ONCE", 2_000)
    texts = [text for _, text in EDGE_CASE_ROWS[:-1]] * 3 + [
        generate_text(n % 20, 100, 300) for n in range(70)
    ]
    docs = frame(list(enumerate(texts)), DOC_SCHEMA).repartition(3)
    reference = ReferenceSuffixTree(texts, TreeSettings())
    model = suffix_tree.train_model(docs)
    assert model.n_states == len(reference.states) > 100
    assert_same_scores(
        collect_rows(suffix_tree.score_documents(docs, model)),
        [(n, *reference.scores(text)) for n, text in enumerate(texts)],
    )


def test_non_broadcast_sequences_are_not_joined_per_occurrence(frame, monkeypatch):
    monkeypatch.setattr(suffix_tree, "HEAD_SEQUENCES", 0)
    monkeypatch.setattr(sequences, "MAX_FILTER_SLOTS", 1)
    monkeypatch.setattr(sequences, "KEYS_AT_ONCE", 100)
    texts = [generate_text(n % 5, 40, 50) for n in range(600)] + [
        None,
        "to be or not " * 2_000,
    ]
    docs = frame(list(enumerate(texts)), DOC_SCHEMA).repartition(2)
    reference = ReferenceSuffixTree(texts, TreeSettings())
    model = suffix_tree.train_model(docs)
    join_row_counts = []
    original_join = suffix_tree.lookup_join

    def join_spy(df, *args):
        join_row_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(suffix_tree, "lookup_join", join_spy)
    assert_same_scores(
        collect_rows(suffix_tree.score_documents(docs, model)),
        [(n, *reference.scores(text)) for n, text in enumerate(texts)],
    )
    assert sum(join_row_counts) < reference.n_tokens / 10


def test_ngram_counts_are_aggregated_across_partitions(frame):
    texts = [f"to be or not {generate_text(n, 20, 30)}" for n in range(12)]
    docs = frame(list(enumerate(texts)), DOC_SCHEMA).repartition(6)
    expected = ReferenceSuffixTree(texts, TreeSettings()).counts
    words = suffix_tree.train_model(docs).words
    assert dict(collect_rows(words.select("word", "count"))) == {
        ngram[0]: n for ngram, n in expected.items() if len(ngram) == 1
    }
    bigrams = sequences.find_frequent_sequences(
        docs.selectExpr("binary(text) AS text"), words, 2, 3, n_tokens=10**7
    )
    assert {
        (context, suffix): n for _, context, suffix, n in collect_rows(bigrams)
    } == {
        tuple(sequences.TokenBatch.each(pa.array(ngram)).keys().view("int64")): n
        for ngram, n in expected.items()
        if len(ngram) == 2 and n >= 3
    }


def test_handles_empty_inputs_and_preserves_session_conf(spark, no_docs, odd_docs):
    original_conf = spark.conf.getAll
    model = suffix_tree.train_model(no_docs)
    assert suffix_tree.score_documents(no_docs, model).count() == 0
    scored = suffix_tree.score_documents(odd_docs, model)
    assert {(row.n_known, row.score) for row in scored.collect()} == {(0, 0.0)}
    assert scored.sparkSession is spark and spark.conf.getAll == original_conf
