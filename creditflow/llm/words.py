"""Hashes of the words of many texts at once, with NumPy.

Words are runs of bytes other than white space (0x20 and 0x09 to 0x0D). A
word's 64-bit hash is a polynomial over random values per byte, taken from
running sums, so that no Python code runs per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WINDOW = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]  # A-Z as a-z
_UP = np.multiply.accumulate(np.full(_WINDOW, _BASE, np.uint64))
_DOWN = np.multiply.accumulate(np.full(_WINDOW, pow(_BASE, -1, 1 << 64), np.uint64))
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True

#: Texts are worked on in slices of about so many bytes, which bounds memory.
SLICE_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``batch`` whose texts have about ``size`` bytes; at least one row each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield first, last
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts (NULL: none) and the offset at which each text starts, with the end."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    all_bytes = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return all_bytes[at[0] : at[-1]], at - at[0]


def word_hashes(texts: pa.Array, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the position at which each text's words start.

    With ``fold``, A-Z count as a-z. The second array has one more entry, the
    number of words.
    """
    data, at = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    inside = ~_SPACE[data]
    before = np.concatenate([[False], inside[:-1]])
    before[at[:-1][at[:-1] < len(data)]] = False
    after = np.concatenate([inside[1:], [False]])
    after[at[1:][at[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    values, out, i = _FOLDED if fold else _VALUES, np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        first = starts[i]
        j = int(np.searchsorted(ends, first + _WINDOW, "right"))
        if j <= i:  # a word longer than the window
            word = data[first : ends[i]].tobytes()
            out[i] = int.from_bytes(hashlib.blake2b(word.lower() if fold else word, digest_size=8).digest(), "little")
            i += 1
            continue
        n = ends[j - 1] - first
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data[first : first + n]] * _UP[:n], out=sums[1:])
        a, b = starts[i:j] - first, ends[i:j] - first
        out[i:j] = (sums[b] - sums[a]) * _DOWN[a]
        i = j
    return mix(out), np.searchsorted(starts, at)


def shingles(hashes: np.ndarray, at: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words.

    A text with fewer words has one, of all its words; a text without words none.
    """
    odd = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    n = len(hashes) - size + 1
    runs = np.zeros(max(n, 0), np.uint64)
    for j in range(size if n > 0 else 0):
        runs += hashes[j : j + n] * odd[j]
    runs = mix(runs)
    out = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            out.append(mix(np.array([(hashes[a:b] * odd[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
