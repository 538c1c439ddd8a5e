"""Batch-encode texts to token ids using a ``tokenizers`` definition file."""

from __future__ import annotations

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from lakelevel.llm.batches import as_bytes, pack_binary, unpack_binary
from lakelevel.llm.bpe import ID_TYPE
from lakelevel.llm.words import WordCache, WordBatch

_WORDS_PER_CALL = 200
_PUNCTUATION = list(b".,;:!?")
_LOWER_CASE_BIT = 0x20


class TextEncoder:
    """Encode texts with any ``tokenizers`` file, appending ``end_id`` to each. Invalid UTF-8 becomes U+FFFD."""

    def __init__(self, tokenizer_file: str, end_id: int):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end = np.array([end_id], ID_TYPE).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of the binary texts, each followed by the end id, and per-text token counts."""
        packed = self._encode_texts(texts)
        counts = np.array([len(ids) // ID_TYPE.itemsize + 1 for ids in packed])
        return np.frombuffer(self._end.join([*packed, b""]), ID_TYPE), counts

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._load()

    def _load(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_texts(self, texts: pa.Array) -> list[bytes]:
        return [
            self._ids(text.decode(errors="replace")).tobytes()
            for text in as_bytes(texts)
        ]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )


class WordEncoder(TextEncoder):
    """Produce the same ids as :class:`TextEncoder` several times faster by caching each distinct word's ids.

    Requires a BPE vocabulary with an end-of-word suffix. The tokenizer must lowercase, drop whitespace,
    and always split at whitespace and between a letter and the punctuation that follows it.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        super().__init__(tokenizer_file, end_id)
        if not getattr(self._load().model, "end_of_word_suffix", None):
            raise ValueError(
                f"{tokenizer_file} does not mark the ends of words; use TextEncoder"
            )
        self._known = WordCache()

    def _load(self) -> Tokenizer:
        tokenizer = super()._load()
        tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        suffix = self._tokenizer.model.end_of_word_suffix
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        return is_word_end

    def _encode_texts(self, texts: pa.Array) -> list[bytes]:
        words = WordBatch.split(texts)
        parts = _split_stems_and_punctuation(words.vocabulary)
        part_ids = self._known.lookup(as_bytes(parts.vocabulary), self._encode)
        return as_bytes(words.joined(parts.joined(part_ids)))

    def _encode(self, words: list[bytes]) -> list[bytes]:
        strings = np.array([word.decode(errors="replace") for word in words], object)
        is_alpha = np.fromiter(map(str.isalpha, strings), bool, len(words))
        packed = np.empty(len(words), object)
        for mask, encode in (
            (is_alpha, self._by_word_ends),
            (~is_alpha, self._by_line_breaks),
        ):
            indices = np.flatnonzero(mask)
            for start in range(0, len(indices), _WORDS_PER_CALL):
                batch_indices = indices[start : start + _WORDS_PER_CALL]
                ids, end_offsets = encode(strings[batch_indices].tolist())
                encoded_words = pack_binary(
                    ids, np.append(0, end_offsets) * ID_TYPE.itemsize
                )
                packed[batch_indices] = encoded_words.to_numpy(zero_copy_only=False)
        return packed.tolist()

    def _by_word_ends(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of alphabetic words and each word's end offset.

        Every word has at least one end-of-word token, so equal counts mean exactly one per word. Extra
        ones appear only when normalization splits a word, which triggers the newline fallback.
        """
        ids = self._ids(" ".join(words))
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            (ids, end_offsets)
            if len(end_offsets) == len(words)
            else self._by_line_breaks(words)
        )

    def _by_line_breaks(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and end offsets using a newline token as the delimiter. Slower, but handles any word."""
        ids = self._ids("\n".join([*words, ""]))
        is_newline = ids == self._tokenizer.token_to_id("\n")
        return ids[~is_newline], np.flatnonzero(is_newline) - np.arange(len(words))


def _split_stems_and_punctuation(vocabulary: pa.Array) -> WordBatch:
    """Lowercase initials and split off trailing punctuation, so that "Word", "word" and "word." share a stem.

    Only ASCII is modified: a capital is preserved before a non-ASCII character, which might combine with it.
    """
    data, offsets = unpack_binary(vocabulary)
    buffer = np.frombuffer(data + b" ", np.uint8).copy()
    first = offsets[:-1]
    last = offsets[1:] - 1

    def is_letter(indices: np.ndarray) -> np.ndarray:
        lowered = buffer[indices] | _LOWER_CASE_BIT
        return (lowered >= ord("a")) & (lowered <= ord("z"))

    buffer[first[is_letter(first) & (buffer[first + 1] < 0x80)]] |= _LOWER_CASE_BIT
    has_punctuation = (
        (last > first) & np.isin(buffer[last], _PUNCTUATION) & is_letter(last - 1)
    )
    part_offsets = np.insert(
        offsets, np.flatnonzero(has_punctuation) + 1, last[has_punctuation]
    )
    return WordBatch.of(
        pack_binary(buffer, part_offsets), np.append(0, np.cumsum(has_punctuation + 1))
    )
