"""Splitting Arrow batches of text into hashed words with numpy.

A word is a longest run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. Words are handled as 64-bit hashes of their
UTF-8 bytes, computed for many documents at once, so no Python object is made for
a word. Two different words share a hash with a chance of about 2**-63.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; the working arrays take about 40 times this.
CHUNK_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Letters are 1 and punctuation marks are 2, so that they add up to 3; nothing else does.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[ord(c) for c in string.ascii_letters]] = 1
_KIND[[ord(c) for c in string.punctuation if c != "'"]] = 2


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = x.astype(np.uint64, copy=True)
    x += np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(lower: bool) -> np.ndarray:
    code = np.arange(256)
    if lower:
        code[65:91] += 32
    values = mix(code)
    values[_SPACE] = 0
    return values


_VALUES = {False: _byte_values(False), True: _byte_values(True)}


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and the n + 1 offsets of the texts.

    A null text has no bytes.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_starts(data: np.ndarray, offsets: np.ndarray, marks: bool = False) -> np.ndarray:
    """Where each word begins. With `marks`, words also end between a letter A-Z and an ASCII
    punctuation mark other than the apostrophe."""
    blank = _SPACE[data]
    begins = ~blank
    begins[1:] &= blank[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = ~blank[heads]
    if marks:
        kind = _KIND[data]
        begins[1:] |= kind[1:] + kind[:-1] == 3
    return np.flatnonzero(begins)


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False,
               starts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the n + 1 offsets of the texts among them."""
    if starts is None:
        starts = word_starts(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    first = starts[0]
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(first, len(data)) - np.repeat(starts, lengths)
    weights = mix(np.arange(int(lengths.max())) + 1000) | np.uint64(1)
    terms = _VALUES[lower][data[first:]] * weights[place]
    return mix(np.add.reduceat(terms, starts - first)), np.searchsorted(starts, offsets)


def word_batches(texts: pa.Array, lower: bool = False, at_once: int = CHUNK_BYTES,
                 marks: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, word hashes, offsets of the texts among them) by chunks.

    A text is never split, so a chunk is larger than `at_once` bytes where one text is. For
    `marks` see `word_starts`.
    """
    data, offsets = text_buffer(texts)
    start = 0
    while start < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[start] + at_once, side="right")) - 1
        end = min(max(end, start + 1), len(offsets) - 1)
        own = offsets[start:end + 1]
        part, own = data[own[0]:own[-1]], own - own[0]
        yield start, *hash_words(part, own, lower, word_starts(part, own, marks))
        start = end


def shingle(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all windows of `size` words; fewer words make one window of them all."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = mix(total ^ words[k:len(words) - size + 1 + k])
    return total


def translated_batches(texts: pa.Array, table: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, UTF-8 bytes, offsets of the texts among them) by chunks.

    Each byte is replaced by its entry in `table`. A text is never split.
    """
    data, offsets = text_buffer(texts)
    start = 0
    while start < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, start + 1), len(offsets) - 1)
        own = offsets[start:end + 1]
        yield start, table[data[own[0]:own[-1]]], own - own[0]
        start = end
