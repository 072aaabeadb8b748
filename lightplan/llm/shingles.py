"""Word-shingle hashing over Arrow text columns, vectorised with NumPy.

Texts are cut into words at ASCII white space and folded with an ASCII
lower-case, then every run of ``width`` words becomes one 64-bit hash. The
work is done on the bytes of a whole batch at once, in pieces of bounded size,
so neither a long text nor a long batch needs a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
WHITE = (9, 10, 11, 12, 13, 32)
# Bytes hashed at a time; a longer text gets a piece of its own.
PIECE = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit (SplitMix64's finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class ShingleHasher:
    """Hashes of the ``width``-word shingles of texts.

    A text of fewer words is one shingle, its whole word sequence; a text
    without words, an empty text and a null have none.
    """

    def __init__(self, width: int):
        self.width = width
        codes = np.arange(256, dtype=np.uint64)
        upper = (codes >= 65) & (codes <= 90)
        self.byte_value = mix((codes + np.where(upper, np.uint64(32), np.uint64(0))) * _ODD + np.uint64(1))
        self.white = np.zeros(256, bool)
        self.white[list(WHITE)] = True
        # A byte's weight is a power of an odd base, which has an inverse modulo 2**64:
        # word hashes do not depend on where the word stands.
        self.base = 0xD1342543DE82EF95
        self.inverse = pow(self.base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)
        self.factors = mix(np.arange(1, width + 1, dtype=np.uint64) * _ODD) | np.uint64(1)

    def _powers(self, n: int) -> None:
        if len(self.up) < n:
            n = max(n, PIECE + 1)
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def words(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of adjoining texts, and at which word each text begins; ``starts`` has the end as well."""
        self._powers(len(data) + 1)
        solid = ~self.white[data]
        before = np.empty(len(data) + 1, bool)
        before[0], before[1:] = False, solid
        before[starts] = False
        first = np.flatnonzero(solid & ~before[:-1])
        after = np.append(solid, False)
        after[starts] = False
        last = np.flatnonzero(solid & ~after[1:]) + 1
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.byte_value[data] * self.up[: len(data)], out=total[1:])
        return mix((total[last] - total[first]) * self.down[first]), np.searchsorted(first, starts)

    def shingles(self, data: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """For each text its shingle hashes in text order, repeats included."""
        words, at = self.words(data, starts)
        k = self.width
        full = len(words) - k + 1
        joined = np.zeros(max(full, 0), np.uint64)
        for i, f in enumerate(self.factors):
            joined += words[i : i + max(full, 0)] * f
        joined = mix(joined)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= k:
                yield joined[a : b - k + 1]
            elif b > a:
                yield mix((words[a:b] * self.factors[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield words[:0]

    def column(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """``shingles`` for every row of an Arrow string column."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        if not len(texts):
            return
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        a = 0
        while a < len(texts):
            b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + PIECE, "right")) - 1)
            yield from self.shingles(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            a = b
