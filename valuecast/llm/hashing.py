"""Vectorised hashing of words and windows of text, for use inside tasks.

Texts are hashed as one buffer: a running polynomial hash gives the hash of any stretch
from its two ends, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
# Everything but the six ASCII white-space characters belongs to a word.
NOT_WHITE = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
# ASCII letters and digits, and all bytes of other characters.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BASE = 0xB5026F5AA96619E7  # odd, and 3 modulo 4
_INVERSE = pow(_BASE, -1, 1 << 64)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one buffer, and where each begins (one more for the end). Null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def portions(texts: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of whole texts of about ``size`` bytes: first row, bytes, offsets."""
    data, offsets = utf8(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class Hasher:
    """Hashes of stretches of a buffer. ``lower`` treats A to Z as a to z."""

    def __init__(self, lower: bool = False, seed: int = 5):
        self.codes = np.random.default_rng(seed).integers(1, 2**64 - 1, 256, np.uint64)
        if lower:
            self.codes[65:91] = self.codes[97:123]
        self.powers = self.inverses = np.zeros(0, np.uint64)

    def prefix(self, values: np.ndarray) -> np.ndarray:
        """Running hashes of a sequence of 64-bit values, one more than it has."""
        if len(self.powers) <= len(values):
            n = 1 << int(len(values)).bit_length()
            self.powers, self.inverses = (
                np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)], dtype=np.uint64) for base in (_BASE, _INVERSE)
            )
        return np.r_[np.uint64(0), np.cumsum(values * self.powers[:len(values)], dtype=np.uint64)]

    def between(self, prefix: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of each stretch first to last (exclusive)."""
        return mix((prefix[last] - prefix[first]) * self.inverses[first])

    def words(self, data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words of all texts: hash, first byte, end, and the number of words before each text.

        ``inside`` tells for each byte value whether it belongs to a word.
        """
        part = np.r_[False, inside[data], False]
        starts = np.zeros(len(data) + 1, bool)
        starts[offsets] = True
        first = np.flatnonzero(part[1:-1] & (~part[:-2] | starts[:-1]))
        last = np.flatnonzero(part[1:-1] & (~part[2:] | starts[1:])) + 1
        hashes = self.between(self.prefix(self.codes[data]), first, last)
        return hashes, first, last, np.searchsorted(first, offsets)
