"""Fuzzy keys of 64-bit fingerprints from the perfect binary Golay code (23, 12, 7).

Every 23-bit word lies within 3 bits of exactly one codeword, whose 12-bit
index names it. A word gets the indices that it and its 23 one-bit neighbours
decode to (one, or six for words at the rim of their codeword). Two words at
most 2 bits apart have a common neighbour and so share an index.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the code.
GENERATOR = 0b101011100011
LENGTH, CHECK_BITS = 23, 11
SEGMENTS, SEGMENT_BITS = 4, 16


def _remainder(word: int) -> int:
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and the error of at most 3 bits that each remainder stands for."""
    upper = np.array([_remainder(m << CHECK_BITS) for m in range(1 << (LENGTH - CHECK_BITS))], np.int64)
    error = np.zeros(1 << CHECK_BITS, np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(LENGTH), weight):
            word = sum(1 << b for b in bits)
            error[_remainder(word)] = word
    return upper, error


_UPPER, _ERROR = _tables()


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the codeword nearest to each 23-bit word."""
    syndrome = _UPPER[words >> CHECK_BITS] ^ (words & ((1 << CHECK_BITS) - 1))
    return (words ^ _ERROR[syndrome]) >> CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys such that fingerprints at most 3 bits apart share one; returns (row, key) arrays.

    Three errors leave one of four 16-bit segments untouched, and for at
    least one untouched segment no more than two errors fall into the 23 bits
    after it. A key joins a segment's number, its exact bits and one codeword
    index of the 23 bits that follow.
    """
    bits = fingerprints.view(np.uint64)
    neighbours = np.concatenate([[0], 1 << np.arange(LENGTH)])
    rows, keys = [], []
    for segment in range(SEGMENTS):
        shift = np.uint64(SEGMENT_BITS * segment)
        turned = bits if not segment else (bits >> shift) | (bits << (np.uint64(64) - shift))
        exact = (turned & np.uint64(0xFFFF)).astype(np.int64)
        window = (turned >> np.uint64(SEGMENT_BITS)).astype(np.int64) & ((1 << LENGTH) - 1)
        index = np.sort(codeword_index(window[:, None] ^ neighbours), axis=1)
        first = np.ones(index.shape, bool)
        first[:, 1:] = index[:, 1:] != index[:, :-1]
        row, column = np.nonzero(first)
        rows.append(row)
        keys.append(segment << 28 | exact[row] << 12 | index[row, column])
    return np.concatenate(rows), np.concatenate(keys)
