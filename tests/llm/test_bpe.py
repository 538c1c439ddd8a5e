"""Tests for byte-level BPE and its components, using tiktoken as the reference encoder."""

from __future__ import annotations

import base64
import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lakelevel.llm import batches, bpe, queries
from lakelevel.llm.perfect_hash import PerfectHash
from lakelevel.llm.words import WordCache, WordBatch, hash_values
from tests.llm.conftest import EDGE_CASE_ROWS
from tests.support import to_multiset, collect_rows


@pytest.fixture(scope="module")
def codec(tokenizer_dir):
    return queries.load_byte_pair_codec(tokenizer_dir)


@pytest.fixture(scope="module")
def expected_ids(tokenizer_dir):
    lines = Path(tokenizer_dir, "byte_bpe_50k.tiktoken").read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(reference.encode_ordinary(text or ""), "<u4").tobytes()


def test_hash_is_minimal_and_perfect():
    keys = [b"", *(str(i).encode() for i in range(5000))]
    table = PerfectHash(keys)
    assert sorted(table.slots(hash_values(keys))) == list(range(len(keys)))
    assert table.find(pa.array([*keys, b"absent", b"5000"])).tolist() == [
        *range(len(keys)),
        -1,
        -1,
    ]
    with pytest.raises(ValueError):
        PerfectHash([b"twice", b"twice"])


def test_split_matches_tiktoken_for_every_code_point(codec, expected_ids):
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class, prefix in ((r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\t")):
        reference = tiktoken.Encoding(
            char_class,
            pat_str=char_class,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        matching_chars = [
            character
            for character in characters
            if len(codec.split(prefix + character)) == 1
        ]
        assert "".join(matching_chars) == reference.decode(
            reference.encode_ordinary("".join(characters))
        )
    assert codec.encode(pa.array(["a\u088f's".encode()])).to_pylist() == [
        expected_ids("a\u088f's")
    ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(st.sampled_from("ab e'st1 \n\t\x1c\x85\xa0é中😀!"))
        | st.text(st.characters(max_codepoint=0x52F))
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    encoded = codec.encode(pa.array(texts, pa.binary()))
    assert encoded.to_pylist() == [expected_ids(text) for text in texts]
    assert codec.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_edge_case_rows_round_trip_and_preserve_other_columns(
    codec, expected_ids, odd_docs
):
    decoded = bpe.decode(bpe.encode(odd_docs, codec), codec)
    assert decoded.columns == [
        name for name in odd_docs.columns if name != "n_tokens"
    ] + ["token_ids", "n_tokens", "decoded"]
    assert to_multiset(
        decoded.select("doc_id", "token_ids", "n_tokens", "decoded")
    ) == to_multiset(
        (
            doc_id,
            expected_ids(text),
            len(expected_ids(text)) // 4,
            (text or "").encode(),
        )
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_round_trip_query_matches_tiktoken(spark, corpus_dir, expected_ids):
    docs = collect_rows(
        queries.read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    assert to_multiset(queries.byte_pair_round_trip(spark, corpus_dir)) == to_multiset(
        (
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in docs
        for ids in [expected_ids(text)]
    )


def test_handles_empty_input_and_malformed_text(spark, codec, no_docs):
    assert bpe.encode(no_docs, codec).count() == 0
    # Deliberately invalid UTF-8.
    malformed = spark.sql("SELECT cast(x'61ff62' AS string) AS text")
    assert (
        bpe.encode(malformed, codec, round_trip=True).first().decoded
        == "a\ufffdb".encode()
    )


def test_rejects_unknown_ids_and_incomplete_vocabularies(codec):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(pa.array([np.array([50256], "<u4").tobytes()]))
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.BytePairCodec({b"a": 0})


def test_chunks_cover_batch_and_isolate_oversized_text(monkeypatch):
    monkeypatch.setattr(batches, "PIECE_BYTES", 4)
    texts = pa.array([b"skipped", b"ab", b"", b"cd", b"efghij", b"k"])[1:]
    assert [texts[chunk].to_pylist() for chunk in batches.pieces(texts)] == [
        [b"ab", b"", b"cd"],
        [b"efghij"],
        [b"k"],
    ]


@given(st.lists(st.binary() | st.text("aB \n").map(str.encode), min_size=1))
def test_words_do_not_cross_document_boundaries(texts):
    batch = WordBatch.split(pa.array(texts, pa.binary()), lower=True)
    words = batch.vocabulary.take(batch.ids).to_pylist()
    assert [
        words[start:end] for start, end in zip(batch.offsets, batch.offsets[1:])
    ] == [t.lower().split() for t in texts]


def test_word_cache_returns_correct_values_after_eviction():
    cache, computed = WordCache(capacity=3), []
    for start in (0, 0, 4, 8, 12, 0):
        words = [bytes([97 + i]) for i in range(start, start + 4)]
        assert cache.lookup(
            words, lambda misses: computed.extend(misses) or [w.upper() for w in misses]
        ) == [w.upper() for w in words]
    assert len(computed) == 20
