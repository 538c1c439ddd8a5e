"""A keyed permutation of ``range(size)`` for any size, using a Feistel network with cycle walking.

See Black and Rogaway, "Ciphers with arbitrary finite domains" (2002).
"""

from __future__ import annotations

import hashlib
from math import isqrt

ROUNDS = 10


class FeistelPermutation:
    """A keyed permutation. Different ``tweak`` values give independent permutations for the same ``key``."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size, self._side = size, isqrt(size - 1) + 1
        self._width = self._side.bit_length() // 8 + 1
        self._keyed = hashlib.shake_256(
            hashlib.sha256(key).digest() + f"{size:x}:{tweak}:".encode()
        )

    def step(self, value: int, direction: int = 1) -> int:
        """Return the next value in a keyed cycle over the whole domain, or the previous if ``direction`` is -1.

        Unlike plain encryption, this mapping has no fixed points when ``size`` is greater than 1.
        """
        return self._walk((self._walk(value, 1) + direction) % self._size, -1)

    def _walk(self, value: int, direction: int) -> int:
        """Cycle-walk until the result is in range, since the network's square domain can exceed ``size``."""
        while True:
            left, right = divmod(value, self._side)
            for round_index in range(ROUNDS)[::direction]:
                if round_index % 2:
                    left = (
                        left + direction * self._round(round_index, right)
                    ) % self._side
                else:
                    right = (
                        right + direction * self._round(round_index, left)
                    ) % self._side
            value = left * self._side + right
            if value < self._size:
                return value

    def _round(self, round_index: int, half: int) -> int:
        state = self._keyed.copy()
        state.update(bytes([round_index]) + half.to_bytes(self._width))
        return int.from_bytes(state.digest(self._width + 16))
