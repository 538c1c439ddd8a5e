"""Tokenizers whose tokens map to byte sequences, so that their outputs can be aligned by byte offset.

Each tokenizer prefixes the text with a space. No token spans a non-whitespace character and the space
after it, so texts are split into phrases at those boundaries and each worker encodes a distinct phrase once.
"""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from array import array
from functools import cached_property
from itertools import batched
from operator import invert
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lakelevel.llm.batches import as_bytes, pack_binary, unpack_binary
from lakelevel.llm.words import WordCache, WordBatch

_PHRASE_CACHE_SIZE = 200_000
_PHRASES_PER_CALL = 256

# Bytes that map to themselves in a byte-level vocabulary; the rest are remapped starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class ByteTokenizer(ABC):
    """Base tokenizer that holds its file's contents in memory, so executors do not need the file."""

    def __init__(self, path: str):
        self._definition = Path(path).read_bytes()

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The byte sequence of each token, indexed by token id."""
        tokens = self._tokens()
        if any(b" " in token.lstrip() for token in tokens if token.isascii()):
            raise ValueError("this vocabulary has tokens that span several words")
        return pa.array(tokens, pa.binary())

    @abstractmethod
    def encode(self, texts: list[str]) -> list[list[int]]:
        """Encode each text as token ids, with a prefix space and no special tokens."""

    @abstractmethod
    def _tokens(self) -> list[bytes]: ...


class ByteLevelTokenizer(ByteTokenizer):
    """A byte-level BPE tokenizer from the ``tokenizers`` library. Special token strings are encoded as plain text."""

    @cached_property
    def _library(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        if not isinstance(tokenizer.pre_tokenizer, ByteLevel):
            raise ValueError("this tokenizer is not byte-level")
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _tokens(self) -> list[bytes]:
        remapped_bytes = (byte for byte in range(256) if byte not in _PRINTABLE)
        unicode_to_byte = dict(enumerate(remapped_bytes, start=0x100))
        tokens = map(self._library.id_to_token, range(self._library.get_vocab_size()))
        return [
            (token or "").translate(unicode_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self._library.encode_batch_fast(
            [" " + text for text in texts], add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]


class SentencePieceTokenizer(ByteTokenizer):
    """A SentencePiece model that adds its own prefix space and preserves all other whitespace."""

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    def _tokens(self) -> list[bytes]:
        model = self._library
        pieces = enumerate(map(model.id_to_piece, range(model.vocab_size())))
        return [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in pieces
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._library.encode(texts, num_threads=1)


class TokenizerPair:
    """Two tokenizers sharing a cache of recent phrases, which stores the second one's ids bitwise inverted."""

    def __init__(self, first: ByteTokenizer, second: ByteTokenizer):
        self._first = first
        self._second = second
        self._known = WordCache(_PHRASE_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> tuple[WordBatch, WordBatch]:
        """Encode binary texts into one batch per tokenizer, using its ``token_bytes`` as the vocabulary."""
        phrases = _split_phrases(texts)
        packed = self._known.lookup(as_bytes(phrases.vocabulary), self._packed_ids)
        data, offsets = unpack_binary(phrases.joined(packed))
        ids = np.frombuffer(data, np.intc)
        first_positions = np.flatnonzero(ids >= 0)
        second_positions = np.flatnonzero(ids < 0)
        offsets = offsets // ids.itemsize
        return (
            WordBatch(
                self._first.token_bytes,
                ids[first_positions],
                np.searchsorted(first_positions, offsets),
            ),
            WordBatch(
                self._second.token_bytes,
                ~ids[second_positions],
                np.searchsorted(second_positions, offsets),
            ),
        )

    def _packed_ids(self, phrases: list[bytes]) -> list[bytes]:
        packed = []
        for batch in batched(phrases, _PHRASES_PER_CALL):
            texts = [phrase.decode(errors="replace") for phrase in batch]
            pairs = zip(self._first.encode(texts), self._second.encode(texts))
            packed += [
                array("i", [*first_ids, *map(invert, second_ids)]).tobytes()
                for first_ids, second_ids in pairs
            ]
        return packed


def _split_phrases(texts: pa.Array) -> WordBatch:
    """Split binary texts at each space that follows a visible character and is not the last byte of its text.

    Skipping a split only affects performance, so none is made after UTF-8 ranges that contain whitespace.
    """
    data, text_offsets = unpack_binary(texts)
    buffer = np.frombuffer(data, np.uint8)
    is_candidate = buffer == ord(" ")
    boundaries = np.concatenate([text_offsets, text_offsets - 1])
    is_candidate[boundaries[(boundaries >= 0) & (boundaries < len(buffer))]] = False
    spaces = np.flatnonzero(is_candidate)
    prev_byte = buffer[spaces - 1]
    lead_byte = buffer[np.maximum(spaces - 2, 0)]
    is_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (prev_byte >= 0x80) & (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    splits = spaces[is_visible]

    starts = np.sort(
        np.concatenate([text_offsets[:-1][np.diff(text_offsets) > 0], splits + 1])
    )
    phrase_offsets = np.append(
        starts - np.searchsorted(splits, starts), len(buffer) - len(splits)
    )
    return WordBatch.of(
        pack_binary(np.delete(buffer, splits), phrase_offsets),
        np.searchsorted(starts, text_offsets),
    )
