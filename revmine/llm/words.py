"""Hashes of words and word n-grams for whole Arrow columns of text.

The bytes of a block of texts are hashed at once: a running polynomial sum modulo
2^64 gives every word's value as a difference of two entries. Letters A-Z count
as lower case. Two different n-grams share a 64-bit hash with a chance of about
2^-64, which the operators here accept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 19
SPACE = bytes([0x20, *range(0x09, 0x0E)])
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())


def alphabet(separators: bytes) -> np.ndarray:
    """A value for every byte: 0 for separators, the same for both cases of a letter."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(separators)] = 0
    return values


SPACED = alphabet(SPACE)           # words are what stands between white space
LETTERS = alphabet(PUNCTUATION)    # words are runs of letters, digits and non-ASCII characters


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


UP, DOWN = powers(BASE, BLOCK + 1), powers(pow(BASE, -1, 1 << 64), BLOCK + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _block(values: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word in a block; ``breaks``: where texts begin."""
    up, down = (UP, DOWN) if len(values) < len(UP) else (
        powers(BASE, len(values) + 1), powers(pow(BASE, -1, 1 << 64), len(values) + 1))
    inside = np.zeros(len(values) + 1, bool)
    inside[:-1] = values != 0
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    first[breaks] = inside[breaks]
    last = inside[:-1] & ~inside[1:]
    ends = breaks[breaks > 0] - 1
    last[ends] = inside[ends]
    start, end = np.flatnonzero(first), np.flatnonzero(last)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mixed((total[end + 1] - total[start]) * down[start]), start


def word_hashes(texts: pa.Array, values: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """All words of a string column in order, and the n + 1 places where each text's words begin."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    hashes, starts, at = [], [], 0
    while at < len(data):
        stop = min(at + BLOCK, len(data))
        while stop < len(data):  # a block ends before white space or a new text
            near = np.flatnonzero(values[data[stop - min(4096, stop - at - 1):stop]] == 0)
            if len(near):
                stop -= min(4096, stop - at - 1) - int(near[-1])
                break
            nearest = offsets[np.searchsorted(offsets, stop)]
            stop = int(min(nearest, stop + 4096))
            if stop == nearest:
                break
        breaks = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop)] - at
        found, start = _block(values[data[at:stop]], breaks)
        hashes.append(found)
        starts.append(start + at)
        at = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def pieces(texts: pa.Array, size: int = 2 << 20) -> Iterator[pa.Array]:
    """Cut a string column into slices of about ``size`` bytes, or one text."""
    large = texts.cast(pa.large_string())
    offsets = np.frombuffer(large.buffers()[1] or b"", np.int64)[large.offset:large.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size)))
        yield texts.slice(at, stop - at)
        at = stop


def ngrams(hashes: np.ndarray, cuts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams, and the places where each text's begin.

    A text with fewer words has its whole sequence as one n-gram, one without
    words has none.
    """
    factors = mixed(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    size = np.diff(cuts)
    counts = np.where(size >= n, size - n + 1, np.minimum(size, 1))
    at = np.concatenate([[0], np.cumsum(counts)])
    place = np.arange(at[-1]) + np.repeat(cuts[:-1] - at[:-1], counts)
    room = np.repeat(np.minimum(size, n), counts)
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    total = np.zeros(len(place), np.uint64)
    for j in range(n):
        total += np.where(room > j, padded[place + j], np.uint64(0)) * factors[j]
    return mixed(total), at
