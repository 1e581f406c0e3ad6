"""Vectorised word and shingle hashing over Arrow text columns.

A word is a maximal run of bytes that aren't separators.  Whole columns are hashed
at once with numpy: every byte gets a random 64-bit code times a power of an odd
base, and a word's hash is the difference of two prefix sums, taken back to
position 0 by the inverse power.  Work arrays cover at most ``SLICE`` bytes, so
memory is bounded however long the texts are.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE = 1 << 20
BASE = 0x9E3779B97F4A7C15
_WHITE = bytes([0x20, *range(0x09, 0x0E)])
_PUNCTUATION = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


@lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    out = []
    for base in (BASE, inverse):
        p = np.full(SLICE, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


@lru_cache(4)
def _codes(lower: bool, punctuation: bool) -> tuple[np.ndarray, np.ndarray]:
    """The code of each byte, and which bytes separate words."""
    codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        codes[65:91] = codes[97:123]
    separates = np.zeros(256, dtype=bool)
    separates[list(_WHITE + (_PUNCTUATION if punctuation else b""))] = True
    return codes, separates


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and the offsets of its rows; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, dtype=np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _one_word(data: np.ndarray, codes: np.ndarray) -> int:
    """The hash of a word longer than a slice, summed slice by slice."""
    power, _ = _powers()
    total, factor, step = 0, 1, pow(BASE, SLICE, 1 << 64)
    for at in range(0, len(data), SLICE):
        part = data[at:at + SLICE]
        total += int((codes[part] * power[:len(part)]).sum(dtype=np.uint64)) * factor
        factor = factor * step % (1 << 64)
    return total % (1 << 64)


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True, punctuation: bool = False,
               head: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and the index of each row's first word (one
    more entry at the end).  ``punctuation`` makes ASCII punctuation separate words;
    ``head`` hashes only that many bytes of each word."""
    codes, separates = _codes(lower, punctuation)
    power, inverse = _powers()
    hashes, starts, at, n = [], [], 0, len(data)
    edges = np.zeros(n + 1, dtype=bool)
    edges[offsets] = True
    while at < n:
        end = min(n, at + SLICE)
        if end < n:  # cut where a word ends
            cut = np.flatnonzero(separates[data[at:end]] | edges[at + 1:end + 1])
            if len(cut):
                end = at + int(cut[-1]) + 1
            else:
                after = np.flatnonzero(separates[data[end:]] | edges[end + 1:])
                end = end + int(after[0]) + 1 if len(after) else n
                word = data[at:end - 1] if separates[data[end - 1]] else data[at:end]
                hashes.append(np.array([_one_word(word[:head], codes)], dtype=np.uint64))
                starts.append(np.array([at]))
                at = end
                continue
        part = data[at:end]
        inside = ~separates[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1] | edges[at + 1:end]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | edges[at + 1:end]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        e = e if head is None else np.minimum(e, s + head)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(codes[part] * power[:len(part)], out=sums[1:])
        hashes.append((sums[e] - sums[s]) * inverse[s])
        starts.append(s + at)
        at = end
    h = np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64)
    begins = np.concatenate(starts) if starts else np.zeros(0, dtype=np.int64)
    return mix(h), np.searchsorted(begins, offsets)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The hashes of all runs of ``size`` words; of the whole sequence when it is
    shorter, and nothing for no words."""
    n = min(size, len(words))
    if not n:
        return words
    out = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for k in range(n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[k:len(words) - n + 1 + k]
    return mix(out)
