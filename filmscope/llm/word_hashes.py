"""Hashes of all words of many texts at once, with array operations on their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

#: Bytes of text that are hashed together; a longer text goes alone.
TOGETHER = 1_000_000

FACTOR = 0x9E3779B97F4A7C15
U = np.uint64


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    """A fixed random number for every byte; A to Z share those of a to z."""
    values = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=2)
def powers(base: int, exponent: int) -> np.ndarray:
    """The first 2**exponent powers of ``base``, modulo 2**64."""
    factors = np.full(1 << exponent, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def scramble(h: np.ndarray) -> np.ndarray:
    """Spreads differences over all 64 bits, one to one."""
    h = (h ^ (h >> U(33))) * U(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> U(33))) * U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> U(33))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, in order, and the position of its text.

    Words are the runs of characters other than ASCII white space; A to Z count as a to z.
    """
    encoded = [(t or "").encode() for t in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    turns = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
    exponent = max(20, len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values()[data] * powers(FACTOR, exponent)[: len(data)], out=sums[1:])
    inverse = powers(pow(FACTOR, -1, 2**64), exponent)
    hashes = scramble((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    limits = np.cumsum([len(t) + 1 for t in encoded])
    return hashes, np.searchsorted(limits, starts, "right")


def in_portions(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Rows that end in a text, in lists of about ``TOGETHER`` characters."""
    portion: list[tuple] = []
    held = 0
    for row in rows:
        size = len(row[-1] or "")
        if portion and held + size > TOGETHER:
            yield portion
            portion, held = [], 0
        portion.append(row)
        held += size
    if portion:
        yield portion
