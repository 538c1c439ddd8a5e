"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code.

The (23, 12) code is perfect: every 23-bit vector decodes to exactly one of 4,096 codewords. A
vector and its 23 neighbours decode to at most six of them, and two vectors within Hamming distance
two share a neighbour, and therefore a codeword (Berkovich and El-Qawasmeh, 2000).

A fingerprint is split into two 23-bit segments and an 18-bit tail. For two fingerprints within
Hamming distance five, one of the following holds:

- Neither segment has more than two bit errors, so they share a pair of codewords.
- One segment has three or more. That leaves at most ``distance - 3`` errors, so they share a codeword
  for the other segment, and one of the ``distance - 2`` blocks of the tail matches exactly.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, pairwise

import numpy as np

MAX_DISTANCE = 5

# Generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_LENGTH = 23
_CHECK_BITS = 11
_INDEX_BITS = 12
_TAIL_BITS = 18
_MAX_CODEWORDS = 6
_TABLE_SHIFT = _INDEX_BITS + _TAIL_BITS


def nearby_codewords(segments: np.ndarray) -> np.ndarray:
    """Return the six codeword indices, possibly repeated, that each 23-bit segment and its neighbours decode to."""
    index_syndromes, corrections = _build_lookup_tables()
    indices = segments >> _CHECK_BITS
    syndromes = index_syndromes[indices] ^ (segments & ((1 << _CHECK_BITS) - 1))
    return indices[:, None] ^ corrections[syndromes]


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of blocking keys and signed fingerprints.

    Any two fingerprints within Hamming distance ``max_distance`` share at least one key.
    """
    segment_codewords = [
        nearby_codewords(fingerprints >> shift & ((1 << _LENGTH) - 1))
        for shift in (0, _LENGTH)
    ]
    tables = [
        (
            segment_codewords[0][:, :, None] << _INDEX_BITS
            | segment_codewords[1][:, None, :]
        ).reshape(-1, _MAX_CODEWORDS**2)
    ]
    n_blocks = max(max_distance - 2, 0)
    for low, high in pairwise(
        np.linspace(2 * _LENGTH, 64, n_blocks + 1).astype(int).tolist()
    ):
        tail_block = fingerprints >> low & ((1 << (high - low)) - 1)
        tables += [
            tail_block[:, None] << _INDEX_BITS | codewords
            for codewords in segment_codewords
        ]
    keys = np.sort(
        np.hstack(
            [
                table_index << _TABLE_SHIFT | keys
                for table_index, keys in enumerate(tables)
            ]
        )
    )
    is_distinct = np.diff(keys, prepend=-1) != 0
    return keys[is_distinct], np.repeat(fingerprints, is_distinct.sum(axis=1))


def _syndrome(vector: int) -> int:
    for shift in reversed(range(_INDEX_BITS)):
        if vector >> (shift + _CHECK_BITS) & 1:
            vector ^= _GENERATOR << shift
    return vector


@cache
def _build_lookup_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from index to syndrome, and from syndrome to the index XOR masks of nearby codewords."""
    bit_masks = [1 << bit for bit in range(_LENGTH)]
    errors = {
        _syndrome(sum(error_bits)): sum(error_bits)
        for weight in range(4)
        for error_bits in combinations(bit_masks, weight)
    }
    flips = [(flip, _syndrome(flip)) for flip in (0, *bit_masks)]
    corrections = [
        np.resize(
            sorted(
                {
                    (flip ^ errors[syndrome ^ flip_syndrome]) >> _CHECK_BITS
                    for flip, flip_syndrome in flips
                }
            ),
            _MAX_CODEWORDS,
        )
        for syndrome in range(1 << _CHECK_BITS)
    ]
    return np.array(
        [_syndrome(index << _CHECK_BITS) for index in range(1 << _INDEX_BITS)]
    ), np.array(corrections)
