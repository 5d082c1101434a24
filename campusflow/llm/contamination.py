"""Finding passages of test texts in documents by Wu-Manber search.

The search runs over words instead of letters. What is searched for are *windows*: every ten
words in a row of a test text, or the whole text where it is shorter. A cursor stands where a
window could end and looks at the last two words there. A shift table says how far the next
place is at which a window with these two words could end; most pairs are in no window, and the
cursor skips nine words. Where the shift is zero, the two words end some window. The windows
that begin and end with the right words lie in one bucket and are compared word by word.

A text is cut into short stretches, each with a cursor of its own, and numpy moves all cursors of
many documents at once. Documents are never shuffled. Test texts are sent to the tasks in blocks
of bounded size; with more than one block, the documents are passed over once for each.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.stored import stored
from campusflow.llm.words import hash_words, mix, translated_batches
from campusflow.session import ship_package

#: Words in a window.
WINDOW = 10

#: Test texts sent to the tasks at once.
BLOCK_BYTES = 16 << 20

#: Words that one cursor passes over.
STRETCH = 64

# Only ASCII digits, letters and all other characters beyond ASCII make words.
_LETTERS = np.full(256, ord(" "), np.uint8)
_LETTERS[128:] = np.arange(128, 256)
for _c in string.digits + string.ascii_letters:
    _LETTERS[ord(_c)] = ord(_c.lower())

HITS = "array<struct<start:int,end:int>>"


class Windows(NamedTuple):
    """All different windows of one length, ready for the search."""

    length: int
    shifts: np.ndarray  # by the hash of two words: how far a cursor on them may move
    buckets: np.ndarray  # hashes of the first two and last two words of each window, ascending
    places: np.ndarray  # where each window begins in `words`
    words: np.ndarray  # the words of all test texts
    names: np.ndarray  # names of the test texts with the first window, then with the second, ...
    named: np.ndarray  # where the names for each window begin


def _block(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hash of the last two words up to `at`, or of one word where windows have no more."""
    return words[at] if length == 1 else mix(words[at - 1]) ^ words[at]


def _bucket(words: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    first = ends - length + min(2, length)
    return mix(_block(words, ends, length)) ^ _block(words, first, length)


def _spread(counts: np.ndarray) -> np.ndarray:
    """0 to n - 1 for each count n."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def windows(texts: pa.Array, names: np.ndarray, width: int = WINDOW) -> list[Windows]:
    """The windows of the given test texts, one table for each length that occurs."""
    words, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, data, offsets in translated_batches(texts, _LETTERS):
        found, ends = hash_words(data, offsets)
        words.append(found)
        sizes.append(np.diff(ends))
    words, sizes = np.concatenate(words), np.concatenate(sizes)
    begins = np.cumsum(sizes) - sizes
    tables = []
    for length in np.unique(np.minimum(sizes, width)).tolist():
        texts_here = np.flatnonzero(np.minimum(sizes, width) == length)
        if not length:
            continue
        count = sizes[texts_here] - length + 1
        places = np.repeat(begins[texts_here], count) + _spread(count)
        whole = np.zeros(len(places), np.uint64)
        for k in range(length):
            whole = mix(whole ^ words[places + k])
        _, first, which = np.unique(whole, return_index=True, return_inverse=True)
        places = places[first]
        ends = places + length - 1
        buckets = _bucket(words, ends, length)
        order = np.argsort(buckets)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        named = _distinct(rank[which], names[np.repeat(texts_here, count)])

        block = min(2, length)
        shifts = np.full(1 << int(8 * len(places)).bit_length(), length - block + 1, np.uint8)
        for k in range(block - 1, length):  # later words of a window allow shorter shifts
            shifts[_block(words, places + k, length) & np.uint64(len(shifts) - 1)] = length - 1 - k
        tables.append(Windows(length, shifts, buckets[order], places[order], words, named[1],
                              np.searchsorted(named[0], np.arange(len(order) + 1))))
    return tables


def occurrences(text: np.ndarray, table: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Where windows end in a sequence of words, and which windows these are."""
    length = table.length
    at = np.arange(length - 1, len(text), STRETCH)
    until = np.minimum(at + STRETCH, len(text))
    stops = [np.zeros(0, np.int64)]
    while len(at):
        shift = table.shifts[_block(text, at, length) & np.uint64(len(table.shifts) - 1)]
        stops.append(at[shift == 0])
        at = at + np.maximum(shift, 1)
        until, at = until[at < until], at[at < until]
    at = np.concatenate(stops)
    key = _bucket(text, at, length)
    first = np.searchsorted(table.buckets, key)
    count = np.searchsorted(table.buckets, key, side="right") - first
    at, window = np.repeat(at, count), np.repeat(first, count) + _spread(count)
    for k in range(length):
        same = text[at - k] == table.words[table.places[window] + length - 1 - k]
        at, window = at[same], window[same]
    return at, window


def _distinct(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """All different pairs in order."""
    return np.unique(np.stack([rows, values]), axis=1)


def _lists(rows: np.ndarray, values: pa.Array, n: int) -> pa.Array:
    """One list for each of n rows, of values ordered by row."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), values)


def _covered(opens: np.ndarray, closes: np.ndarray, begins: np.ndarray) -> pa.Array:
    """Join overlapping stretches of words; one list for each text, counted from where it begins."""
    size = int(max(closes.max(initial=0), begins[-1])) + 1
    depth = np.cumsum(np.bincount(opens, minlength=size) - np.bincount(closes, minlength=size))
    edges = np.diff((depth > 0).astype(np.int8), prepend=np.int8(0))
    opens, closes = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
    row = np.searchsorted(begins, opens, side="right") - 1
    ends = [pa.array(x - begins[row], pa.int32()) for x in (opens, closes)]
    return _lists(row, pa.StructArray.from_arrays(ends, ["start", "end"]), len(begins))


def search(texts: pa.Array, hits: pa.Array, tables: list[Windows]) -> Iterator[tuple[np.ndarray, pa.Array, pa.Array]]:
    """Yield by chunks of texts: words in each, their hits with those given, and names of what was found."""
    for start, data, offsets in translated_batches(texts, _LETTERS):
        words, ends = hash_words(data, offsets)
        text = np.insert(words, ends[1:], 0)  # no window reaches over the end of a text
        begins = ends[:-1] + np.arange(len(ends) - 1)
        known = hits.slice(start, len(begins))
        row = np.repeat(begins, known.value_lengths().to_numpy())
        opens, closes = ([row + known.flatten().field(k).to_numpy()] for k in (0, 1))
        rows, names = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for table in tables:
            at, window = occurrences(text, table)
            opens.append(at - table.length + 1)
            closes.append(at + 1)
            row, window = _distinct(np.searchsorted(begins, at, side="right") - 1, window)
            count = table.named[window + 1] - table.named[window]
            rows.append(np.repeat(row, count))
            names.append(table.names[np.repeat(table.named[window], count) + _spread(count)])
        row, name = _distinct(np.concatenate(rows), np.concatenate(names))
        yield (np.diff(ends), _covered(np.concatenate(opens), np.concatenate(closes), begins),
               _lists(row[name >= 0], pa.array(name[name >= 0]), len(begins)))


def contaminated(docs: DataFrame, tests: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 test_id: str = "item_id", test_text: str = "text", width: int = WINDOW) -> DataFrame:
    """Find the windows of the test texts in every document.

    Returns for each row its id, `n_words`, `hits` (stretches of words, from `start` to before
    `end`, that lie in an occurrence of a window) and `items` (ids of the test texts whose windows occur). Words are runs of ASCII
    letters and digits and of characters beyond ASCII; A-Z are lower-cased. A null or empty text
    has no words. A test text without words is never found, and one without an id is found but not
    named. Texts may have any length. Repeated documents each keep their row; test texts of one id
    count as one. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind, item = (df.schema[c].dataType.simpleString() for df, c in ((docs, id_column), (tests, test_id)))
    size = tests.agg(F.sum(F.octet_length(test_text))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast(HITS).alias("hits"), F.array().cast(f"array<{item}>").alias("items"))

    for block in range(blocks):
        own = tests.where(F.pmod(F.xxhash64(test_id), F.lit(blocks)) == block).select(test_id, test_text).toArrow()
        names = own[0].combine_chunks().dictionary_encode()
        tables = windows(own[1], names.indices.fill_null(-1).to_numpy().astype(np.int64), width)
        sent = spark.sparkContext.broadcast((tables, names.dictionary))
        last = block == blocks - 1

        def find(batches: Iterator[pa.RecordBatch], sent=sent, last=last) -> Iterator[pa.RecordBatch]:
            tables, ids = sent.value
            for batch in batches:
                start = 0
                for n_words, hits, names in search(batch["text"], batch["hits"], tables):
                    rows = batch.slice(start, len(n_words))
                    items = pa.ListArray.from_arrays(names.offsets, ids.take(names.values))
                    text = pa.nulls(len(rows), pa.string()) if last else rows["text"]
                    yield pa.RecordBatch.from_arrays([rows["id"], text, pa.array(n_words), hits, rows["items"], items],
                                                     ["id", "text", "n_words", "hits", "before", "items"])
                    start += len(rows)

        found = found.mapInArrow(
            find, f"id {kind}, text string, n_words long, hits {HITS}, before array<{item}>, items array<{item}>") \
            .select("id", "text", "n_words", "hits", F.concat("before", "items").alias("items"))
        if not last:
            found = stored(found, "searched-documents")
    return found.select(F.col("id").alias(id_column), "n_words", "hits", "items")
