"""Words of whole texts and their hashes, computed for an Arrow column at once.

A word is a run of characters other than the six ASCII white-space characters. Other Unicode
spaces belong to words. Lower-casing touches A-Z only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

#: Bytes hashed at a time. A longer word is hashed on its own.
BLOCK = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0xD1342543DE82EF95)
_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit integers (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_POWER: list[np.ndarray] = []


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of n successive words; none if there are fewer words."""
    count = len(hashes) - n + 1
    if count <= 0:
        return hashes[:0]
    out = hashes[:count]
    for k in range(1, n):
        out = out * _STEP + hashes[k:k + count]
    return mix(out)


class Words:
    """The words of each text of a column; a NULL text has none.

    ``hashes`` holds the hash of every word, ``starts`` and ``ends`` its bytes in ``data``, and
    text ``k`` has the words from ``first[k]`` up to ``first[k + 1]`` and the bytes from
    ``bounds[k]`` up to ``bounds[k + 1]``. ``separators`` tells for each byte whether it ends a word.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, separators: np.ndarray = _SPACE):
        texts = pa.array(texts.to_pylist(), pa.large_string()) if texts.null_count else texts.cast(pa.large_string())
        _, offsets, data = texts.fill_null("").buffers()
        self.bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.data = np.frombuffer(data or b"", np.uint8)
        low, high = self.bounds[0], self.bounds[-1]
        inside = np.zeros(high - low + 2, bool)
        inside[1:-1] = ~separators[self.data[low:high]]
        before = inside[:-1].copy()
        before[self.bounds - low] = False  # a text's first word doesn't continue the last text
        self.starts = np.flatnonzero(inside[1:] & ~before) + low
        after = inside[1:].copy()
        after[self.bounds - low] = False
        self.ends = np.flatnonzero(inside[:-1] & ~after) + low
        self.first = np.searchsorted(self.starts, self.bounds)
        self.hashes = self._hash(_BYTE_LOWER if lower else _BYTE, lower)

    def _hash(self, of_byte: np.ndarray, lower: bool) -> np.ndarray:
        """Sum of byte value times a power of the base that counts from the word's start."""
        if not _POWER:
            _POWER.extend([_powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))])
        up, down = _POWER
        out = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(out):
            start = self.starts[at]
            upto = int(np.searchsorted(self.ends, start + BLOCK, "right"))
            if upto <= at:
                word = self.data[start:self.ends[at]].tobytes()
                out[at] = xxhash.xxh64_intdigest(word.lower() if lower else word)
                at += 1
                continue
            sums = np.zeros(self.ends[upto - 1] - start + 1, np.uint64)
            np.cumsum(of_byte[self.data[start:self.ends[upto - 1]]] * up[:len(sums) - 1], out=sums[1:])
            begin = self.starts[at:upto] - start
            out[at:upto] = mix((sums[self.ends[at:upto] - start] - sums[begin]) * down[begin])
            at = upto
        return out

    def of(self, k: int) -> np.ndarray:
        return self.hashes[self.first[k]:self.first[k + 1]]

    def text(self, k: int) -> bytes:
        return self.data[self.bounds[k]:self.bounds[k + 1]].tobytes()
