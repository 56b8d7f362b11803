"""Decoding to codewords of the binary Golay code (23, 12).

Every 23-bit word is within three bit errors of exactly one codeword, named
here by its 12 data bits.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

LENGTH, CHECK_BITS = 23, 11
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def _remainder(word: int) -> int:
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of each value of each byte, and the error that leaves each remainder."""
    by_byte = np.array([[_remainder(value << shift & (1 << LENGTH) - 1) for value in range(256)]
                        for shift in (0, 8, 16)], np.uint32)
    errors = np.zeros(1 << CHECK_BITS, np.uint32)
    for weight in (1, 2, 3):
        for bits in combinations(range(LENGTH), weight):
            error = sum(1 << bit for bit in bits)
            errors[_remainder(error)] = error
    return by_byte, errors


def decode(words: np.ndarray) -> np.ndarray:
    """The index (0 to 4095) of the codeword nearest to each word."""
    by_byte, errors = _tables()
    words = words.astype(np.uint32)
    remainder = by_byte[0][words & 255] ^ by_byte[1][words >> 8 & 255] ^ by_byte[2][words >> 16]
    return (words ^ errors[remainder]) >> CHECK_BITS


def nearby(words: np.ndarray, bits: int) -> list[np.ndarray]:
    """Codeword indices of each word and of each word with one of its low ``bits`` changed."""
    return [decode(words), *(decode(words ^ np.uint32(1 << bit)) for bit in range(bits))]
