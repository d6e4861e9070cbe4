"""Word and shingle hashes of whole Arrow text columns, vectorized over bytes.

Words are runs of bytes from a given set, read from the UTF-8 form of a text
with A-Z folded to a-z. Every word gets a 64-bit hash, every run of ``width``
words a 64-bit shingle hash. Texts are read in blocks, so the scratch memory
does not grow with a text's length; only the hashes do.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

# Words between ASCII white space: everything but space and tab to carriage return.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

# Letters and digits: ASCII a-z, A-Z, 0-9 and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@functools.cache
def _byte_values() -> np.ndarray:
    """A random value per byte; upper-case ASCII letters share their lower-case value."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    values[0x41:0x5B] = values[0x61:0x7B]
    return values


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for positions 0 to size - 1."""
    length = max(BLOCK_BYTES, size)
    if length not in _powers:
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(length, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps))
        if length > BLOCK_BYTES:
            return tables[0], tables[1]
        _powers[length] = (tables[0], tables[1])
    return _powers[length]


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; null rows are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


class Block(NamedTuple):
    """A stretch of text that cuts no word: positions count from ``at``."""

    at: int
    data: np.ndarray
    inside: np.ndarray  # whether a byte belongs to a word
    heads: np.ndarray  # where rows begin
    begin: np.ndarray  # first byte of each word
    stop: np.ndarray  # last byte of each word
    hashes: np.ndarray


def word_blocks(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Iterator[Block]:
    """Read the rows' words block by block."""
    at, size = 0, len(data)
    while at < size:
        end = min(size, at + BLOCK_BYTES)
        if end < size:  # cut where no word is open: at a row's start or a byte outside words
            row = int(offsets[np.searchsorted(offsets, end, side="right") - 1])
            gap = np.flatnonzero(~word_bytes[data[max(at, end - 4096) : end]])
            cut = max(row, max(at, end - 4096) + int(gap[-1]) + 1 if len(gap) else 0)
            while cut <= at:  # one word fills the block: take it whole
                end = min(size, end + BLOCK_BYTES)
                row = int(offsets[np.searchsorted(offsets, end, side="right") - 1])
                gap = np.flatnonzero(~word_bytes[data[at:end]])
                cut = end if end == size else max(row, at + int(gap[-1]) + 1 if len(gap) else 0)
            end = cut
        part = data[at:end]
        inside = word_bytes[part]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        first, last = np.searchsorted(offsets, (at, end))
        heads = offsets[first:last] - at
        heads = heads[heads < len(part)]
        opens[heads] = inside[heads]
        tails = heads[heads > 0] - 1
        closes[tails] = inside[tails]
        begin, stop = np.flatnonzero(opens), np.flatnonzero(closes)
        powers, inverse = _power_tables(len(part))
        sums = np.cumsum(_byte_values()[part] * powers[: len(part)])
        values = sums[stop]
        values[begin > 0] -= sums[begin[begin > 0] - 1]
        yield Block(at, part, inside, heads, begin, stop, mix(values * inverse[begin]))
        at = end


def hash_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each row the index of its first word.

    The second array has one entry more than there are rows; row i owns the
    words from its entry up to the next one.
    """
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for block in word_blocks(data, offsets, word_bytes):
        hashes.append(block.hashes)
        starts.append(block.begin + block.at)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def hash_shingles(words: np.ndarray, rows: np.ndarray, width: int, whole_short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words within a row, and the row of each.

    With ``whole_short`` a row with fewer words, but at least one, gives one
    hash of its whole word sequence.
    """
    counts = np.diff(rows)
    owner = np.repeat(np.arange(len(counts)), counts)
    total = len(words) - width + 1
    if total > 0:
        runs = np.full(total, width, dtype=np.uint64)
        for k in range(width):
            runs = runs * _BASE + words[k : k + total]
        inside = owner[:total] == owner[width - 1 :]
        runs, owners = mix(runs[inside]), owner[:total][inside]
    else:
        runs, owners = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < width)) if whole_short else []
    if len(short):
        whole = []
        for row in short:
            value = int(counts[row])
            for word in words[rows[row] : rows[row + 1]].tolist():
                value = (value * int(_BASE) + word) & 0xFFFFFFFFFFFFFFFF
            whole.append(value)
        runs = np.concatenate([runs, mix(np.array(whole, dtype=np.uint64))])
        owners = np.concatenate([owners, short])
        order = np.argsort(owners, kind="stable")
        runs, owners = runs[order], owners[order]
    return runs, owners
