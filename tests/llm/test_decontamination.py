"""Test winnowing against a brute-force lookup of every window in every document."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from lakelevel.llm import decontamination, queries
from lakelevel.llm.decontamination import Winnowing
from tests.llm.conftest import DOC_SCHEMA, EDGE_CASE_ROWS, generate_text
from tests.support import to_multiset, collect_rows

ITEM_SCHEMA = "item_id long, text string"


def compute_reference_hits(docs, items, window_size=10):
    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - window_size + 1, bool(words))):
            ngram_index[words[start : start + window_size]].add(item_id)
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in docs):
        hit_positions, matched_ids = set(), set()
        for n in set(map(len, ngram_index)):
            for start in (
                i for i in range(len(words) - n + 1) if words[i : i + n] in ngram_index
            ):
                hit_positions.update(range(start, start + n))
                matched_ids |= ngram_index[words[start : start + n]]
        yield doc_id, len(words), sorted(hit_positions), sorted(matched_ids - {None})


def collect_hits(result):
    rows = result.collect()
    assert all(
        row.n_hit == sum(end - start for start, end in row.spans)
        and row.contaminated == (row.n_hit > 0)
        for row in rows
    )
    return [
        (
            row.doc_id,
            row.n_words,
            [pos for span in row.spans for pos in range(*span)],
            row.item_ids,
        )
        for row in rows
    ]


@pytest.mark.parametrize("winnowing", [Winnowing(), Winnowing(10, 1), Winnowing(6, 6)])
def test_finds_all_matches_with_small_vocabulary(frame, winnowing):
    docs = [(n, generate_text(n, n, vocabulary=4)) for n in range(120)]
    items = [(n, generate_text(-n, n, vocabulary=4)) for n in range(5, 25)]
    result = decontamination.find_contamination(
        frame(docs, DOC_SCHEMA), frame(items, ITEM_SCHEMA), winnowing
    )
    assert to_multiset(collect_hits(result)) == to_multiset(
        compute_reference_hits(docs, items, winnowing.window_words)
    )


def test_edge_case_rows_and_items_match_reference(frame, odd_docs, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    passage = generate_text(6, 80).split()
    items = [
        (1, None),
        (2, "--"),
        (3, "ONE!"),
        (None, "go on, and ON"),
        (4, ", ".join(passage[70:]) + " else"),
        (4, "中文"),
        (5, " ".join(passage[:9]) + " x"),
    ]
    expected = list(compute_reference_hits(EDGE_CASE_ROWS, items))
    benchmark = frame(items, ITEM_SCHEMA)
    assert to_multiset(
        collect_hits(decontamination.find_contamination(odd_docs, benchmark))
    ) == to_multiset(expected)
    clean = decontamination.drop_contaminated(odd_docs, benchmark)
    assert clean.columns == odd_docs.columns
    assert to_multiset(clean.select("doc_id", "text")) == to_multiset(
        row for row, hits in zip(EDGE_CASE_ROWS, expected) if not hits[2]
    )


def test_handles_empty_corpus_or_benchmark(frame, odd_docs, no_docs):
    assert (
        decontamination.find_contamination(
            no_docs, frame([(1, "a b")], ITEM_SCHEMA)
        ).count()
        == 0
    )
    assert decontamination.drop_contaminated(
        odd_docs, frame([], ITEM_SCHEMA)
    ).count() == len(EDGE_CASE_ROWS)


def test_overlap_query_matches_reference(spark, corpus_dir):
    docs, items = (
        collect_rows(queries.read_table(spark, corpus_dir, name))
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            bool(hit_positions),
        )
        for doc_id, n_words, hit_positions, ids in compute_reference_hits(
            [row[:2] for row in docs], items
        )
    ]
    assert any(row[-1] for row in expected) and to_multiset(
        queries.benchmark_overlap(spark, corpus_dir)
    ) == to_multiset(expected)


def test_joins_do_not_fan_out_when_items_share_a_passage(frame, monkeypatch):
    preamble = generate_text(0, 30)
    join_sizes = []
    original_join = decontamination.lookup_join

    def join_spy(*args):
        join_sizes.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(decontamination, "lookup_join", join_spy)
    docs = [
        (n, f"{generate_text(1000 + n, 20)} {preamble} {generate_text(n + 1, n % 3)}")
        for n in range(200)
    ]
    items = [(n, f"{preamble} {generate_text(n + 1, 15)}") for n in range(100)]
    result = decontamination.find_contamination(
        frame(docs, DOC_SCHEMA), frame(items, ITEM_SCHEMA)
    )
    assert (
        to_multiset(collect_hits(result))
        == to_multiset(compute_reference_hits(docs, items))
        and max(join_sizes) < 200 * 60
    )
