"""Test token alignment against a Python reference that encodes whole texts with tokenizers and sentencepiece."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise

import pytest
import sentencepiece
from pyspark.sql.functions import lit
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lakelevel.llm import alignment, queries
from lakelevel.llm.byte_tokenizers import ByteLevelTokenizer, SentencePieceTokenizer
from lakelevel.operators import skew
from tests.llm.conftest import DOC_SCHEMA, EDGE_CASE_ROWS
from tests.support import to_multiset, collect_rows

REPORT_COLUMNS = [
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
]


class ReferenceAligner:
    def __init__(self, tokenizer_dir):
        self.a = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(
            model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
        )
        alphabet = sorted(ByteLevel.alphabet())
        unprintable = iter(sorted(set(range(256)) - set(map(ord, alphabet))))
        self.byte_of = {
            char: ord(char) if ord(char) < 256 else next(unprintable)
            for char in alphabet
        }

    def tokens(self, text):
        """Return (token id, end byte offset) pairs for each tokenizer."""
        encoding = self.a.encode(" " + (text or ""), add_special_tokens=False)
        a_bytes = [bytes(map(self.byte_of.get, token)) for token in encoding.tokens]
        b_ids = self.b.encode(text or "")
        b_bytes = [
            (
                bytes([int(piece[1:-1], 16)])
                if self.b.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in zip(b_ids, map(self.b.id_to_piece, b_ids))
        ]
        if (
            not text
            or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode()
        ):
            return [], []
        encodings = (encoding.ids, a_bytes), (b_ids, b_bytes)
        return [
            list(zip(ids, accumulate(map(len, token_bytes))))
            for ids, token_bytes in encodings
        ]

    def groups(self, text):
        a, b = self.tokens(text)
        shared_boundaries = {end for _, end in a} & {end for _, end in b}

        def split_into_groups(tokens):
            group_ends = [
                i + 1 for i, (_, end) in enumerate(tokens) if end in shared_boundaries
            ]
            return [
                [token for token, _ in tokens[start:stop]]
                for start, stop in pairwise([0, *group_ends])
            ]

        return list(zip(split_into_groups(a), split_into_groups(b)))

    def overlaps(self, text):
        a, b = (
            list(pairwise([0, *(end for _, end in tokens)]))
            for tokens in self.tokens(text)
        )
        return [
            {"a": i, "b": j}
            for i, (a_start, a_end) in enumerate(a)
            for j, (b_start, b_end) in enumerate(b)
            if a_start < b_end and b_start < a_end
        ]

    def transferred(self, text, values, additive):
        """Map token values from tokenizer A to tokenizer B by expanding them to one value per byte."""
        a, b = (
            list(pairwise([0, *(end for _, end in tokens)]))
            for tokens in self.tokens(text)
        )
        byte_values = [
            value / (end - start if additive else 1)
            for value, (start, end) in zip(values, a, strict=True)
            for _ in range(start, end)
        ]
        return [
            sum(byte_values[start:end]) / (1 if additive else end - start)
            for start, end in b
        ]

    def report(self, rows):
        doc_groups = [self.groups(text) for _, text in rows]
        doc_links = [
            Counter((x, y) for left, right in groups for x in left for y in right)
            for groups in doc_groups
        ]
        counts = Counter(pair for links in doc_links for pair in links)
        max_counts = Counter()
        for (x, _), count in counts.items():
            max_counts[x] = max(max_counts[x], count)
        return [
            (
                doc_id,
                sum(len(left) for left, _ in groups),
                sum(len(right) for _, right in groups),
                len(groups),
                links.total(),
                sum(
                    n
                    for pair, n in links.items()
                    if counts[pair] == max_counts[pair[0]]
                ),
                sum(n * counts[pair] for pair, n in links.items()),
                ";".join(
                    "|".join(",".join(map(str, ids)) for ids in group)
                    for group in groups
                ),
            )
            for (doc_id, _), groups, links in zip(rows, doc_groups, doc_links)
        ]


@pytest.fixture(scope="module")
def plain(tokenizer_dir):
    return ReferenceAligner(tokenizer_dir)


@pytest.fixture(scope="module")
def sides(tokenizer_dir):
    a = ByteLevelTokenizer(f"{tokenizer_dir}/byte_bpe_50k.json")
    return a, SentencePieceTokenizer(f"{tokenizer_dir}/piece_bpe_32k.model")


@pytest.fixture(scope="module")
def align(sides):
    return lambda docs, **options: alignment.align_tokens(docs, *sides, **options)


def generate_edge_case_texts(count):
    """Generate synthetic texts mixing whitespace variants, words, special tokens and non-Latin scripts."""
    parts = [
        *" " * 9,
        *"\n\t\r\x1c\x7f\x85\xa0\u1680\u2003\u3000.'é1ß中😀\x00",
        "the",
        "'s",
        "Привет",
        "\u0301",
    ]
    parts += ["<s>", "</s>", "<unk>", "<0x41>", "<|endoftext|>", "\ufffd"]
    rng = random.Random(0)
    return [
        "".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(count)
    ] + ["a ▁ b", "▁"]


def test_groups_and_overlaps_match_reference_on_edge_case_texts(frame, plain, align):
    texts = generate_edge_case_texts(5000)
    result = align(frame(list(enumerate(texts)), DOC_SCHEMA), overlaps=True)
    assert to_multiset(result.select("text", "overlaps")) == to_multiset(
        (text, plain.overlaps(text)) for text in texts
    )
    assert to_multiset(
        alignment.score_links(result).select(REPORT_COLUMNS)
    ) == to_multiset(plain.report(list(enumerate(texts))))


@pytest.mark.parametrize("broadcast_bound", [0, 1_000_000])
def test_scores_edge_case_rows_with_and_without_broadcast(
    odd_docs, plain, align, monkeypatch, broadcast_bound
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_bound)
    docs = odd_docs.withColumns(
        {name: lit(name) for name in ("links", "groups", "n_best")}
    )
    scored = alignment.score_links(align(docs))
    assert to_multiset(scored.select(REPORT_COLUMNS)) == to_multiset(
        plain.report(EDGE_CASE_ROWS)
    )
    assert to_multiset(scored.select("row", "row_no")) == to_multiset(
        [("row", "row_no")] * len(EDGE_CASE_ROWS)
    )


def test_counts_links_in_large_group_without_enumerating_pairs(frame, plain, align):
    text = "er" * 100_000
    groups = plain.groups(text)
    n_links = sum(len(left) * len(right) for left, right in groups)
    result = align(frame([(1, text)], DOC_SCHEMA)).first()
    assert (
        n_links > 10**9
        and (result.n_groups, result.n_links) == (len(groups), n_links)
        and len(result.links) < 50
    )


def test_handles_empty_input_and_null_empty_or_malformed_text(spark, no_docs, align):
    assert alignment.score_links(align(no_docs)).count() == 0
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "explode(array(NULL, '', string(X'61FF2062'))) AS text"
    )
    assert to_multiset(
        alignment.score_links(align(docs)).select(REPORT_COLUMNS)
    ) == to_multiset([(0, 0, 0, 0, 0, 0, 0, "")] * 3)


@pytest.mark.parametrize("additive", [True, False])
def test_transfer_values_matches_per_byte_reference(frame, plain, sides, additive):
    rng = random.Random(1)
    texts = generate_edge_case_texts(1000) + [text for _, text in EDGE_CASE_ROWS]
    rows = [
        (text, [-rng.random() for _ in plain.tokens(text)[0]], "replaced")
        for text in texts
    ]
    docs = frame(rows, "text string, `log.p` array<double>, b_values string")
    result = collect_rows(
        alignment.transfer_values(docs, *sides, "LOG.P", additive=additive)
    )
    assert len(result) == len(rows)
    for text, a_values, b_values in result:
        assert b_values == pytest.approx(plain.transferred(text, a_values, additive))


def test_transfer_values_returns_null_on_length_mismatch(frame, sides):
    cases = [
        ("the house", None, None),
        ("the house", [1], None),
        ("the house", [1, 0], [1.0, 0.0]),
        ("the house", [1, 2, 3], None),
        ("the house", [None, 2], [None, 2.0]),
        (None, [1], None),
        ("", [], []),
    ]
    docs = frame([case[:2] for case in cases], "text string, mask array<int>")
    for df in (docs, docs.coalesce(1)):
        assert to_multiset(
            alignment.transfer_values(df, *sides, "mask")
        ) == to_multiset(cases)
    assert alignment.transfer_values(docs.limit(0), *sides, "mask").collect() == []


def test_alignment_query_matches_reference(spark, corpus_dir, plain):
    docs = collect_rows(
        queries.read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (*row, groups and sha256(groups.encode()).hexdigest())
        for *row, groups in plain.report(docs)
    ]
    assert to_multiset(queries.tokenizer_alignment(spark, corpus_dir)) == to_multiset(
        expected
    )
