"""Vectorized word splitting and hashing for batches of texts, using numpy arrays."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from lakelevel.llm.batches import as_bytes, pack_binary, unpack_binary

WHITE_SPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded texts. The words of text ``t`` are ``vocabulary[ids[offsets[t] : offsets[t + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> WordBatch:
        """Build a batch from a flat array of words and per-text offsets."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ) -> WordBatch:
        """Split binary texts on the ASCII ``separators``; ``lower`` lowercases ASCII letters only."""
        data, byte_offsets = unpack_binary(texts)
        in_word = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        is_word_start = in_word.copy()
        is_word_start[1:] &= ~in_word[:-1]
        text_starts = byte_offsets[byte_offsets < len(data)]
        is_word_start[text_starts] = in_word[text_starts]
        word_bytes = (data.lower() if lower else data).translate(None, separators)
        words = pack_binary(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes)),
        )
        return cls.of(
            words, np.searchsorted(np.flatnonzero(is_word_start), byte_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @cached_property
    def text_no(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    @cached_property
    def words_left(self) -> np.ndarray:
        """For each word, the number of words remaining in its text, including itself."""
        return self.offsets[1:][self.text_no] - np.arange(len(self.ids))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_values(as_bytes(self.vocabulary))[self.ids]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.text_no, values, len(self.offsets) - 1).astype(
            np.float64
        )

    def joined(self, replacements: Sequence[bytes] | pa.Array) -> pa.Array:
        """Map words to ``replacements``, given in vocabulary order, and concatenate them per text."""
        data, byte_offsets = unpack_binary(
            pa.array(replacements, pa.binary()).take(self.ids)
        )
        return pack_binary(data, byte_offsets[self.offsets])


@dataclass
class WordCache:
    """Cache for an expensive per-word function, with two generations of ``capacity`` entries each."""

    capacity: int = 350_000
    _young: dict[bytes, bytes] = field(default_factory=dict)
    _old: dict[bytes, bytes] = field(default_factory=dict)

    # Longer words rarely repeat, and caching them would make memory usage unbounded.
    LONGEST_WORD = 64

    def lookup(
        self, words: list[bytes], compute: Callable[[list[bytes]], list[bytes]]
    ) -> list[bytes]:
        """Return the result for each word, calling ``compute`` once with all cache misses."""
        if len(self._young) > self.capacity:
            self._young, self._old = {}, self._young
        results = list(map(self._young.get, words))
        young_misses = [i for i, result in enumerate(results) if result is None]
        for i in young_misses:
            results[i] = self._old.pop(words[i], None)
        cache_misses = [i for i in young_misses if results[i] is None]
        for i, result in zip(
            cache_misses, compute([words[i] for i in cache_misses]), strict=True
        ):
            results[i] = result
        self._young.update(
            (words[i], results[i])
            for i in young_misses
            if len(words[i]) <= self.LONGEST_WORD
        )
        return results


def hash_values(values: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each value that is stable across processes."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of ``n`` hashes, indexed by start position. Windows may cross text boundaries."""
    n_windows = max(len(hashes) - n + 1, 0)
    combined = np.full(n_windows, seed, np.uint64)
    for offset in range(n):
        combined *= 0x9E3779B97F4A7C15
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)
