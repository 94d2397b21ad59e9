"""Vectorised 64-bit hashes of words, word shingles and byte windows of Arrow text columns.

Words are runs of bytes other than the six ASCII white-space bytes, with A-Z lower-cased;
UTF-8 keeps those bytes apart from all multi-byte characters, so bytes can stand for text.
A hash is a polynomial over random byte values modulo 2**64, scrambled at the end. It needs
no Python work per word, only per chunk of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
WORD_BASE = np.uint64(0xD6E8FEB86659FD93)

_byte_values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_word_values = _byte_values.copy()
_word_values[65:91] = _byte_values[97:123]
_in_word = np.ones(256, bool)
for _space in SPACES:
    _word_values[_space] = 0
    _in_word[_space] = False


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(length_bits: int, base: int) -> np.ndarray:
    out = np.full(1 << length_bits, np.uint64(base), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(length: int, base: int = BASE) -> np.ndarray:
    """base ** i modulo 2**64 for i from 0 to length - 1."""
    return _powers(max(length - 1, 1).bit_length(), base)[:length]


def text_chunks(column: pa.Array, max_bytes: int = 1 << 17) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts of a string column in runs of about ``max_bytes``: index of the first row,
    the bytes of the run, and the offsets of its rows in them. A null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, beginning: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a chunk in order, and for each row the index of its first word
    (with the number of words at the end). With ``beginning``, only so many first bytes of each
    word count."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = _in_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    rows = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), rows
    values = _word_values[data] * powers(len(data))
    if beginning:
        values = np.append(values, np.zeros(beginning, np.uint64))
        sums = values[starts].copy()
        within = np.ones(len(starts), bool)
        ends = np.append(starts[1:], len(data))
        for i in range(1, beginning):
            within &= (starts + i < ends) & (values[starts + i] != 0)
            sums += np.where(within, values[starts + i], np.uint64(0))
    else:
        sums = np.add.reduceat(values, starts)
    return scramble(sums * powers(len(data), BASE_INVERSE)[starts]), rows


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` successive words; none when there are fewer."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = words[:count] * WORD_BASE
    for i in range(1, n):
        total = (total + words[i : i + count]) * WORD_BASE
    return scramble(total + np.uint64(n))


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of the ``n``-word shingles of one text; a text of fewer words is
    one shingle, a text without words has none."""
    if not len(words):
        return np.empty(0, np.uint64)
    shingles = np.sort(ngram_hashes(words, min(n, len(words))))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all ``width``-byte windows of a byte array."""
    count = len(data) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values[data] * powers(len(data)), out=sums[1:])
    return scramble((sums[width:] - sums[:count]) * powers(len(data), BASE_INVERSE)[:count])
