"""Test directly addressable codes, and check the token store against the tokenizers library."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from lakelevel.llm import addressable_codes, queries, token_store
from lakelevel.llm.text_encoders import TextEncoder, WordEncoder
from tests.llm.conftest import EDGE_CASE_ROWS
from tests.support import to_multiset, collect_rows


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return f"{tokenizer_dir}/word_bpe_49k.json"


@pytest.fixture(scope="module")
def expected_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    ).tobytes()


def make_code_reader(words, read_sizes=None):
    def read(offset, count):
        if read_sizes is not None:
            read_sizes.append(count)
        return words[offset : offset + count]

    return addressable_codes.CodeReader(read)


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1)))
def test_values_round_trip_via_bulk_and_random_access(values):
    reader = make_code_reader(addressable_codes.encode(np.array(values, np.uint32)))
    assert reader.all().tolist() == [reader[i] for i in range(len(reader))] == values


def test_skewed_values_use_multiple_levels_with_bounded_reads():
    values = (60_000 ** np.random.default_rng(0).random(20_000) ** 2).astype(np.uint32)
    words = addressable_codes.encode(values)
    read_sizes = []
    n_levels = len(addressable_codes.optimal_chunk_widths(values))
    reader = make_code_reader(words, read_sizes)
    assert n_levels > 1 and words.nbytes < 1.3 * len(values)
    for i in range(0, len(values), 7):
        read_sizes.clear()
        assert reader[i] == values[i] and sum(read_sizes) <= 10 * n_levels


@pytest.fixture(scope="module")
def word_encoder(tokenizer_file):
    return WordEncoder(tokenizer_file, 2)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(st.sampled_from("aeΣ's1, \n\x1c\x85\xa0\u0301中")) | st.text(),
        min_size=1,
    )
)
def test_word_encoding_matches_full_text_encoding(word_encoder, expected_ids, texts):
    ids, counts = word_encoder.encode(pa.array(texts, pa.binary()))
    assert [part.tobytes() for part in np.split(ids, np.cumsum(counts)[:-1])] == list(
        map(expected_ids, texts)
    )


def test_word_encoder_handles_case_punctuation_and_split_words(
    word_encoder, expected_ids
):
    # Synthetic cases: U+030C composes with j but not with J; U+0130 and U+0958 gain a combining mark.
    stems = [
        "",
        *"J j Word WORD J\u030c \u0130z \u0958 É It's 'S 7 <|ENDOFTEXT|>".split(),
    ]
    suffixes = ["", ".", ",", "..", "?!", ".\u0301", "<|endoftext|>", "\xa0"]
    texts = [
        first + suffix + second
        for first in stems
        for suffix in suffixes
        for second in ("", " a", *stems)
    ]
    ids, counts = word_encoder.encode(pa.array(texts, pa.binary()))
    assert [part.tobytes() for part in np.split(ids, np.cumsum(counts)[:-1])] == list(
        map(expected_ids, texts)
    )


def test_encoders_replace_invalid_utf8_consistently(word_encoder, tokenizer_file):
    texts = pa.array([b"A\xff. b\xc3, \xc3 Ab\xe2\x82", b"\x80a."], pa.binary())
    assert (
        word_encoder.encode(texts)[0].tolist()
        == TextEncoder(tokenizer_file, 2).encode(texts)[0].tolist()
    )


def test_word_encoder_rejects_vocabulary_without_end_of_word_marker(tokenizer_dir):
    with pytest.raises(ValueError, match="ends of words"):
        WordEncoder(f"{tokenizer_dir}/byte_bpe_50k.json", 2)


@pytest.mark.parametrize("kind", [TextEncoder, WordEncoder])
def test_edge_case_rows_are_stored_in_order(
    spark, tmp_path, odd_docs, tokenizer_file, expected_ids, kind
):
    encoder = kind(tokenizer_file, 2)
    token_store.write_token_store(odd_docs, str(tmp_path), encoder, shard_tokens=50)
    stored = sorted(
        collect_rows(token_store.read_token_store(spark, str(tmp_path))),
        key=lambda row: row[1],
    )
    assert to_multiset((doc_id, ids) for doc_id, _, _, ids in stored) == to_multiset(
        (doc_id, expected_ids(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert [row[0] for row in stored] == [None, None, -9, 1, 2, 3, 4, 5, 6, 6, 6, 2**62]
    assert [row[1] for row in stored] == np.cumsum(
        [0, *(len(row[3]) // 4 for row in stored)]
    )[:-1].tolist()


def test_reads_tokens_by_position_and_ignores_orphan_files(
    spark, frame, tmp_path, odd_docs, tokenizer_file
):
    encoder = WordEncoder(tokenizer_file, 2)
    store_dir = str(tmp_path)
    token_store.write_token_store(odd_docs, store_dir, encoder)
    Path(store_dir, "shards", "000000_0000_lost.dac").write_bytes(
        b"half a file, as a lost executor leaves it"
    )
    with pytest.raises(AnalysisException):
        token_store.write_token_store(odd_docs.limit(1), store_dir, encoder)

    stream = np.frombuffer(
        b"".join(
            row.token_ids
            for row in token_store.read_token_store(spark, store_dir)
            .sort("start")
            .collect()
        ),
        "<u4",
    )
    valid_positions = [*range(0, 400), *range(400, len(stream), 997), len(stream) - 1]
    positions = frame(
        [(pos,) for pos in [*valid_positions, 0, -1, None, len(stream)]],
        "position long",
    )
    assert dict(collect_rows(token_store.read_tokens_at(positions, store_dir))) == {
        pos: stream[pos] for pos in valid_positions
    }


def test_empty_store_returns_no_rows(spark, tmp_path, no_docs, tokenizer_file):
    token_store.write_token_store(
        no_docs, str(tmp_path), TextEncoder(tokenizer_file, 2)
    )
    assert token_store.read_token_store(spark, str(tmp_path)).count() == 0


def test_query_matches_tokenizers_library(spark, corpus_dir, expected_ids):
    expected, start = [], 0
    for doc_id, text in sorted(
        collect_rows(
            queries.read_table(spark, corpus_dir, "documents").select("doc_id", "text")
        )
    ):
        ids = expected_ids(text)
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert to_multiset(queries.stored_token_ids(spark, corpus_dir)) == to_multiset(
        expected
    )
