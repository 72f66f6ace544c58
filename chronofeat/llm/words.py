"""Vectorised word hashing over Arrow text columns.

Texts are read straight from a column's byte buffer: each byte is looked up in a table of random
64-bit weights (0 for separators), a word's hash is the sum of its weights times powers of an odd
base, and the sum is mixed. A word thus costs a few vector operations instead of a Python object.
Two different words share a hash with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())
_BASE = 0x9E3779B97F4A7C15 | 1
_STEPS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole word (the 64-bit murmur finalizer)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@cache
def byte_weights(separators: bytes, fold: bool) -> np.ndarray:
    """A random weight for each byte, 0 for separators; with ``fold``, A-Z weigh as a-z."""
    weights = mix(np.arange(1, 257, dtype=np.uint64))
    if fold:
        weights[ord("A"):ord("Z") + 1] = weights[ord("a"):ord("z") + 1]
    weights[np.frombuffer(separators, np.uint8)] = 0
    return weights


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to exponent 2**bits."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


class Words(NamedTuple):
    """Words of several texts: hash and byte span of each; text i has words ptr[i] to ptr[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    ptr: np.ndarray


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes: first row, bytes, offsets.

    A null text counts as empty. A text longer than the limit is a block of its own.
    """
    column = pc.fill_null(column, "")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE, fold: bool = True,
               cuts: bytes = b"") -> Words:
    """Hash the words of a block; words are maximal runs of bytes that are no separators.

    A word is also cut between an ASCII letter and a following byte of ``cuts``.
    """
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    weights = byte_weights(separators, fold)[data]
    inside = weights != 0
    breaks = offsets[(offsets > 0) & (offsets < n)]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    first[breaks] = inside[breaks]
    last[breaks - 1] = inside[breaks - 1]
    if cuts:
        letter, cut = np.zeros(256, bool), np.zeros(256, bool)
        letter[[b for b in range(128) if chr(b).isalpha()]] = True
        cut[np.frombuffer(cuts, np.uint8)] = True
        at = np.flatnonzero(letter[data[:-1]] & cut[data[1:]])
        last[at] = True
        first[at + 1] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers, inverse = _powers(max(21, int(n).bit_length()))
    weights *= powers[:n]
    sums = np.add.reduceat(weights, starts) if len(starts) else np.zeros(0, np.uint64)
    return Words(mix(sums * inverse[starts]), starts, ends, np.searchsorted(starts, offsets))


def prefix_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes from each start on (A-Z as a-z); the bytes must be there."""
    powers, inverse = _powers(max(21, len(data).bit_length()))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(byte_weights(b"", True)[data] * powers[:len(data)])])
    return mix((total[starts + length] - total[starts]) * inverse[starts] + np.uint64(length))


def join_hashes(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash each run of a sequence of hashes; run i goes from starts[i] to starts[i + 1] and isn't empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverse = _powers(max(21, len(hashes).bit_length()))
    return mix(np.add.reduceat(hashes * powers[:len(hashes)], starts) * inverse[starts])


def sums(values: np.ndarray, ptr: np.ndarray) -> np.ndarray:
    """The sum of values[ptr[i]:ptr[i + 1]] for each i; empty runs give 0."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[ptr[1:]] - total[ptr[:-1]]


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of ``size`` words; a text with fewer words, but any, gives its whole sequence.

    Returns the hashes and the pointer of each text into them.
    """
    hashes, ptr = words.hashes, words.ptr
    counts = np.diff(ptr)
    n_windows = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_ptr = np.concatenate([[0], np.cumsum(n_windows)])
    at = np.arange(out_ptr[-1]) + np.repeat(ptr[:-1] - out_ptr[:-1], n_windows)
    end = np.repeat(ptr[1:], n_windows)
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    short = bool(np.any((counts > 0) & (counts < size)))
    for k in range(size):
        part = padded[at + k]
        if short:
            part = np.where(at + k < end, part, np.uint64(k + 1))
        total = (total + part) * _STEPS[k % 4]
        total ^= total >> np.uint64(29)
    return mix(total), out_ptr
