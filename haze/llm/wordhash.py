"""Vectorised words and n-gram hashes of whole Arrow text columns.

Texts stay in their Arrow buffer: words are found, and hashed with a rolling
polynomial, by numpy operations over the bytes of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
SLICE_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of MurmurHash3)."""
    x = x ^ (x >> U(33))
    x = x * U(0xFF51AFD7ED558CCD)
    x = x ^ (x >> U(33))
    x = x * U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U(33))


BYTE_VALUES = mix(np.arange(1, 257, dtype=U))
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]


#: A second hash modulo a prime: modulo 2**64 alone, some long regular texts have equal hashes.
PRIME = (1 << 31) - 1


class Powers:
    """Powers of a base and of its inverse, modulo 2**64 and modulo the prime, grown on demand."""

    def __init__(self, base: int):
        self.base = base
        self.up = self.down = self.prime_up = self.prime_down = np.ones(1, U)

    def upto(self, n: int) -> "Powers":
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, factor in (("up", self.base), ("down", pow(self.base, -1, 1 << 64))):
                table = np.full(size, factor, U)
                table[0] = 1
                setattr(self, name, np.multiply.accumulate(table))
            for name, factor in (("prime_up", self.base % PRIME), ("prime_down", pow(self.base, -1, PRIME))):
                table = np.ones(1, U)
                while len(table) < size:
                    table = np.concatenate((table, table * U(pow(factor, len(table), PRIME)) % U(PRIME)))
                setattr(self, name, table[:size])
        return self


FIRST, SECOND = Powers(0x9E3779B97F4A7C13), Powers(0xD6E8FEB86659FD93)


class Spans:
    """Hashes of any runs of a sequence of 64-bit values, from two prefix sums."""

    def __init__(self, values: np.ndarray, powers: Powers = FIRST):
        self.powers, n = powers.upto(len(values) + 1), len(values)
        self.sums, self.prime_sums = np.zeros(n + 1, U), np.zeros(n + 1, U)
        np.cumsum(values * self.powers.up[:n], dtype=U, out=self.sums[1:])
        np.cumsum((values >> U(33)) * self.powers.prime_up[:n] % U(PRIME), dtype=U, out=self.prime_sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        length = (end - start).astype(U) * U(0xA0761D6478BD642F)
        second = (self.prime_sums[end] - self.prime_sums[start]) % U(PRIME) * self.powers.prime_down[start] % U(PRIME)
        return mix(((self.sums[end] - self.sums[start]) * self.powers.down[start] + length) ^ mix(second))


class Words:
    """The words of several texts in order.

    ``hash`` holds one value a word, ``row`` its text, ``start`` and ``end`` its
    bytes in ``data``; the words of text i are ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data, self.offsets = data, offsets
        solid = ~SPACE[data]
        heads = offsets[:-1][offsets[:-1] < len(data)]
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = solid[1:] & solid[:-1]
        joined[heads] = False
        self.start = np.flatnonzero(solid & ~joined[:-1])
        self.end = np.flatnonzero(solid & ~joined[1:]) + 1
        self.hash = Spans((LOWER_VALUES if lower else BYTE_VALUES)[data])(self.start, self.end)
        self.first = np.searchsorted(self.start, offsets)
        self.row = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``n`` words inside one text."""
        at = np.arange(max(0, len(self.hash) - n + 1))
        at = at[self.row[at] == self.row[at + n - 1]]
        return at, Spans(self.hash)(at, at + n)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about 256 kB: first row, end row, bytes, offsets in the bytes."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield at, end, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def lists(values: np.ndarray, first: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column whose row i holds ``values[first[i]:first[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values, kind))
