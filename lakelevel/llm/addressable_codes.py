"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Level 0 stores the low-order bits of every value, level 1 the next bits of the values that need more,
and so on. Each level has a continuation bitmap, and the rank of a set bit (the number of set bits
before it) is the value's index in the next level. A rank directory makes this a single small read.

Binary layout, in little-endian 64-bit words:

    header: number of levels, then each level's chunk width and chunk count
    for each level: its chunks, packed ``64 // width`` per word, starting at the low-order bits;
        except for the last level: its bitmap, and the rank at the start of each 512-bit block
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np

WORD = np.dtype("<u8")
_WORDS_PER_RANK = 8

ReadWords = Callable[[int, int], np.ndarray]


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    chunks_at: int
    bitmap_at: int | None
    ranks_at: int | None


def encode(values: np.ndarray) -> np.ndarray:
    """Encode ``values`` as 64-bit words, using the chunk widths that minimize the encoded size."""
    widths = optimal_chunk_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(values)]
        sections.append(_pack(values & ((1 << width) - 1), width))
        if level < len(widths):
            values = values >> width
            has_more_bits = values != 0
            bitmap = np.packbits(
                _pad_to_multiple(has_more_bits, 64 * _WORDS_PER_RANK), bitorder="little"
            ).view(WORD)
            popcounts = (
                np.bitwise_count(bitmap)
                .reshape(-1, _WORDS_PER_RANK)
                .sum(axis=1, dtype=WORD)
            )
            sections += [bitmap, np.cumsum(popcounts) - popcounts]
            values = values[has_more_bits]
    return np.concatenate([np.array(header, WORD), *sections])


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Compute the optimal chunk width per level by dynamic programming over the values' bit lengths."""
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    n_values_at_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, n_bits)),
    ]

    @cache
    def minimize_cost(start_bit: int) -> tuple[float, tuple[int, ...]]:
        candidates = [
            (
                n_values_at_bit[start_bit] * 64 / (64 // (n_bits - start_bit)),
                (n_bits - start_bit,),
            )
        ]
        for width in range(1, n_bits - start_bit):
            cost, widths = minimize_cost(start_bit + width)
            bits_per_chunk = 64 / (64 // width) + 1 + 1 / _WORDS_PER_RANK
            candidates.append(
                (cost + n_values_at_bit[start_bit] * bits_per_chunk, (width, *widths))
            )
        return min(candidates)

    return list(minimize_cost(0)[1])


class CodeReader:
    """Reads encoded values from memory or a file through a ``read(first_word, n_words)`` callback."""

    def __init__(self, read: ReadWords):
        self._read = read
        n_levels = int(read(0, 1)[0])
        self._levels, offset = [], 1 + 2 * n_levels
        for level, (width, count) in enumerate(
            read(1, 2 * n_levels).reshape(-1, 2).tolist(), start=1
        ):
            bitmap_offset = offset + -(-count // (64 // width))
            n_ranks = -(-count // (64 * _WORDS_PER_RANK))
            ranks_offset = bitmap_offset + n_ranks * _WORDS_PER_RANK
            self._levels.append(
                _Level(
                    width,
                    count,
                    offset,
                    *(
                        (bitmap_offset, ranks_offset)
                        if level < n_levels
                        else (None, None)
                    ),
                )
            )
            offset = ranks_offset + n_ranks

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, position: int) -> int:
        """Decode the value at ``position``, reading at most ten words per level."""
        if not 0 <= position < len(self):
            raise IndexError(position)
        value = shift = 0
        for level in self._levels:
            word_idx, slot = divmod(position, 64 // level.width)
            chunk = int(self._read(level.chunks_at + word_idx, 1)[0]) >> (
                slot * level.width
            )
            value |= (chunk & ((1 << level.width) - 1)) << shift
            shift += level.width
            if level.bitmap_at is None:
                break
            block, bit = divmod(position, 64 * _WORDS_PER_RANK)
            bitmap = int.from_bytes(
                self._read(level.bitmap_at + block * _WORDS_PER_RANK, _WORDS_PER_RANK),
                "little",
            )
            if not bitmap >> bit & 1:
                break
            position = (
                int(self._read(level.ranks_at + block, 1)[0])
                + (bitmap & ((1 << bit) - 1)).bit_count()
            )
        return value

    def all(self) -> np.ndarray:
        """Decode all values, one level at a time."""
        high_bits = None
        for level in reversed(self._levels):
            words = self._read(level.chunks_at, -(-level.count // (64 // level.width)))
            values = _unpack(words, level.width)[: level.count]
            if high_bits is not None:
                bitmap = self._read(level.bitmap_at, level.ranks_at - level.bitmap_at)
                has_more_bits = np.unpackbits(
                    bitmap.view(np.uint8), count=level.count, bitorder="little"
                )
                values[np.flatnonzero(has_more_bits.view(bool))] |= (
                    high_bits << level.width
                )
            high_bits = values
        return high_bits


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.concatenate([values, np.zeros(-len(values) % multiple, values.dtype)])


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    chunks_by_word = _pad_to_multiple(chunks, 64 // width).reshape(-1, 64 // width)
    words = np.zeros(len(chunks_by_word), WORD)
    for slot in range(64 // width):
        words |= chunks_by_word[:, slot].astype(WORD) << (slot * width)
    return words


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    chunks_by_word = np.empty((len(words), 64 // width), "<u4")
    for slot in range(64 // width):
        chunks_by_word[:, slot] = (words >> (slot * width)) & ((1 << width) - 1)
    return chunks_by_word.ravel()
