"""Byte-level BPE encoding and decoding with a given vocabulary of merge ranks.

Text is split into pre-tokens by a regex. Pre-tokens that are already in the vocabulary are looked up
with a minimal perfect hash. The rest are merged from their bytes, lowest rank first, using a heap over
a linked list, which takes O(n log n) time for any pre-token length. No shuffle is required.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers, the format that
training code memory-maps.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from lakelevel.llm.batches import (
    as_bytes,
    get_column,
    pack_binary,
    unpack_binary,
    text_as_utf8,
    with_batch_columns,
)
from lakelevel.llm.perfect_hash import PerfectHash
from lakelevel.llm.words import WordCache, WordBatch

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16.0. They are treated as unassigned, matching
# tiktoken, so that token ids do not depend on the installed version of the regex package.
_ADDED_AFTER_UNICODE_16 = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_ADDED = "".join(
    re.sub(
        r"\w+", lambda match: chr(int(match[0], 16)), _ADDED_AFTER_UNICODE_16
    ).split()
)
_TOO_NEW = re.compile(f"[{_ADDED[0]}-{_ADDED[-1]}](?<=[{_ADDED}])")

# Limits the broadcast size; the largest public vocabularies are a quarter of this size.
MAX_TOKEN_ID = 1_000_000

ID_TYPE = np.dtype("<u4")


class BytePairCodec:
    """A BPE vocabulary and its split pattern. Each worker caches recent merges in its own copy."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        if len(set(ranks.values())) < len(ranks) or not all(
            0 <= rank <= MAX_TOKEN_ID for rank in ranks.values()
        ):
            raise ValueError(f"ranks must be distinct, and from 0 to {MAX_TOKEN_ID}")
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError(
                "the split pattern must not capture; write groups as (?:...)"
            )
        self._ranks = dict(ranks)
        self._whole = PerfectHash(list(ranks))
        self._ids = np.array(list(ranks.values()), ID_TYPE)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self._merged = WordCache()

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a rank file with one base64-encoded token and its rank per line."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def split(self, text: str) -> list[str]:
        """Split a text into pre-tokens using Unicode 16.0 character classes."""
        if text.isascii() or not _TOO_NEW.search(text):
            return self._pattern.findall(text)
        return [
            text[slice(*match.span())]
            for match in self._pattern.finditer(_TOO_NEW.sub("\uffff", text))
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each binary text as packed token ids."""
        matches, offsets = [], [0]
        for text in as_bytes(texts):
            matches += self.split(text.decode(errors="replace"))
            offsets.append(len(matches))
        pre_tokens = WordBatch.of(pa.array(matches, pa.binary()), np.array(offsets))
        vocab_idx = self._whole.find(pre_tokens.vocabulary)
        packed = self._ids[vocab_idx].view("V4").astype(object)
        misses = np.flatnonzero(vocab_idx < 0)
        merged = self._merged.lookup(
            as_bytes(pre_tokens.vocabulary.take(misses)), self._merge_each
        )
        packed[misses] = np.array(merged, object)
        return pre_tokens.joined(packed)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each packed id sequence to bytes. Raise ``ValueError`` for out-of-vocabulary ids."""
        data, offsets = unpack_binary(packed_ids)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError("packed token ids must take four bytes each")
        ids = np.frombuffer(data, ID_TYPE)
        if (
            ids.max(initial=0) >= len(self._tokens)
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("a token id is not in the vocabulary")
        content, token_offsets = unpack_binary(tokens)
        return pack_binary(content, token_offsets[offsets // ID_TYPE.itemsize])

    def _merge_each(self, pre_tokens: list[bytes]) -> list[bytes]:
        return [merge_bytes(pre_token, self._ranks) for pre_token in pre_tokens]


def merge_bytes(data: bytes, ranks: Mapping[bytes, int]) -> bytes:
    """Apply BPE merges, lowest rank first and leftmost on ties, until none remain; return the packed ids.

    Segments are indexed by start offset, with ``ends`` and ``prev_starts`` forming a doubly linked
    list. A heap entry is stale once its pair of segments no longer ends at the recorded offset.
    """
    size, get_rank = len(data), ranks.get
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(data[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if (
            start
            and (rank := get_rank(data[(prev_start := prev_starts[start]) : end]))
            is not None
        ):
            heappush(heap, (rank, prev_start, end))
        if (next_end := ends[end]) and (
            rank := get_rank(data[start:next_end])
        ) is not None:
            heappush(heap, (rank, start, next_end))
    ids = [ranks[data[start:end]] for start, end in enumerate(ends) if end]
    return pack(f"<{len(ids)}I", *ids)


def encode(
    docs: DataFrame,
    codec: BytePairCodec,
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text without special tokens and add the ``token_ids`` and ``n_tokens`` columns.

    If ``round_trip`` is set, the ids are also decoded in the same pass into a binary ``decoded`` column.
    Null and empty texts produce no ids. Malformed UTF-8 is encoded as U+FFFD.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(texts: pa.Array) -> dict:
        ids = broadcast_codec.value.encode(texts)
        result = {
            "token_ids": ids,
            "n_tokens": np.diff(unpack_binary(ids)[1]) // ID_TYPE.itemsize,
        }
        return result | (
            {"decoded": broadcast_codec.value.decode(ids)} if round_trip else {}
        )

    schema = "token_ids binary, n_tokens long" + (
        ", decoded binary" if round_trip else ""
    )
    return with_batch_columns(
        docs, text_as_utf8(docs, text_column), encode_batch, schema
    )


def decode(
    df: DataFrame, codec: BytePairCodec, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column, binary because a sequence may end mid-character. Nulls are treated as empty."""
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)
    ids = coalesce(get_column(df, ids_column), lit(b""))
    return with_batch_columns(
        df,
        ids,
        lambda batch: {"decoded": broadcast_codec.value.decode(batch)},
        "decoded binary",
    )
