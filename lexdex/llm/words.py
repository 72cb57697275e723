"""Words of whole texts as 64-bit hashes, computed on an Arrow batch at a time.

A word is a run of bytes other than space and the control characters 9 to 13,
with A-Z lower-cased.  Two different words get the same hash with a chance of
about 2^-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed together; longer texts are taken alone, so memory follows the longest text.
SLICE_BYTES = 1 << 18


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits; different values stay different."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0x9E3779B97F4A7C15
_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_CODES[65:91] = _CODES[97:123]
_BLANK = np.zeros(256, bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_UP = _powers(_BASE, SLICE_BYTES)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), SLICE_BYTES)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets at which each begins; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    starts = np.zeros(len(texts) + 1, np.int64)
    if len(texts):
        starts[:] = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), starts


def text_slices(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts of up to SLICE_BYTES together, or of one longer text."""
    i = 0
    while i < len(starts) - 1:
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + SLICE_BYTES, "right")) - 1)
        yield i, j
        i = j


def _hash_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = _UP, _DOWN
    if len(data) > len(up):
        up, down = _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 1 << 64), len(data))
    solid = ~_BLANK[data]
    edges = starts[(starts > 0) & (starts < len(data))]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    begins[edges] = solid[edges]
    ends[edges - 1] = solid[edges - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    hashes = mixed((sums[last + 1] - sums[first]) * down[first])
    return hashes, np.searchsorted(first, starts)


def word_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of consecutive texts: the hashes of all their words, and where each text's words begin and end."""
    data, starts = text_bytes(texts)
    for i, j in text_slices(starts):
        yield _hash_words(data[starts[i] : starts[j]], starts[i : j + 1] - starts[i])


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; fewer words count as one run, none as no run."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[k : len(words) - size + 1 + k]
    return np.unique(mixed(out))
