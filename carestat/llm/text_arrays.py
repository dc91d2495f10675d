"""Whole Arrow batches of texts as NumPy arrays: bytes, words and their hashes.

The operators of this package that look at every word of a corpus work on these
arrays, so that the per-word cost is a few vector instructions and not a Python
object. Bytes are UTF-8; null texts count as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Words are hashed in blocks of so many bytes, which bounds the memory beyond the text itself.
BLOCK = 1 << 20
#: Texts are taken from a batch in groups of about so many bytes.
GROUP = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BASE = 0x9E3779B97F4A7C15 | 1
_SYMBOLS = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK + 1, base, U64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))

_all = np.arange(256)
LOWER = np.where((_all >= 65) & (_all <= 90), _all + 32, _all).astype(np.uint8)
#: Bytes of words that end at ASCII white space.
SPACED = ~((_all == 32) | ((_all >= 9) & (_all <= 13)))
#: Bytes of words that end at anything but digits, letters and characters beyond ASCII (after lower-casing).
ALPHANUMERIC = ((_all >= 48) & (_all <= 57)) | ((_all >= 97) & (_all <= 122)) | (_all >= 128)


def groups(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` for runs of rows of about ``GROUP`` bytes; a longer text stands alone."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + GROUP, "right")) - 1)
        stop = min(stop, len(texts))
        yield row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends (bytes) of the words of each text, and for each text where its words begin in them."""
    inside = kind[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edges[:-1]))
    ends = np.flatnonzero(inside & (~after | edges[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes; starts and ends ascend."""
    out = np.empty(len(starts), U64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        stop = int(np.searchsorted(ends, low + BLOCK, "right"))
        if stop <= at:  # one word beyond the block size
            out[at] = int.from_bytes(hashlib.blake2b(data[low : ends[at]].tobytes(), digest_size=8).digest(), "little")
            at += 1
            continue
        part = _SYMBOLS[data[low : ends[stop - 1]]]
        part *= _POWERS[: len(part)]
        total = np.concatenate([np.zeros(1, U64), np.cumsum(part, dtype=U64)])
        s, e = starts[at:stop] - low, ends[at:stop] - low
        out[at:stop] = mix((total[e] - total[s]) * _INVERSES[s])
        at = stop
    return out


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes at every position of at most ``BLOCK`` bytes; its high bits are the random ones."""
    part = _SYMBOLS[data]
    part *= _POWERS[: len(part)]
    total = np.concatenate([np.zeros(1, U64), part])
    np.cumsum(total, out=total)
    grams = total[size:] - total[:-size]
    grams *= _INVERSES[: len(grams)]
    return grams


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words, in order; windows may cross texts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, U64)
    out = np.zeros(n, U64)
    for k in range(size):
        out = out * U64(0xD6E8FEB86659FD93) + hashes[k : k + n]
    return mix(out)
