"""Keyed permutations over integer domains of arbitrary size (Black and Rogaway, 2002)."""

import hashlib
import math

ROUNDS = 10


class FeistelPermutation:
    """A Feistel network over two digits in base ceil(sqrt(size)). Cycle walking keeps results below `size`."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self.size = size
        self._base = math.isqrt(size - 1) + 1
        self._digit_bytes = self._base.bit_length() // 8 + 1
        self._keyed = hashlib.shake_256(
            hashlib.sha256(key).digest() + f"{tweak}:{size:x}:".encode()
        )

    def _round_value(self, round_no: int, digit: int) -> int:
        state = self._keyed.copy()
        state.update(bytes([round_no]) + digit.to_bytes(self._digit_bytes, "big"))
        return int.from_bytes(state.digest(self._digit_bytes + 8), "big")

    def forward(self, number: int) -> int:
        """Apply the permutation to a number in [0, size)."""
        while True:
            left, right = divmod(number, self._base)
            for round_no in range(ROUNDS):
                left, right = (
                    right,
                    (left + self._round_value(round_no, right)) % self._base,
                )
            number = left * self._base + right
            if number < self.size:
                return number

    def backward(self, number: int) -> int:
        """Apply the inverse permutation."""
        while True:
            left, right = divmod(number, self._base)
            for round_no in reversed(range(ROUNDS)):
                left, right = (
                    right - self._round_value(round_no, left)
                ) % self._base, left
            number = left * self._base + right
            if number < self.size:
                return number

    def step(self, number: int, direction: int = 1) -> int:
        """Return the next or previous number in a keyed cycle over the whole domain, which avoids fixed points."""
        return self.backward((self.forward(number) + direction) % self.size)
