"""Mining collocations: phrases whose words occur together more often than apart.

Phrases grow by one word at a time. The units of the first step are words, those of the next are
the frequent pairs, and so on; a phrase of k + 1 words is a pair of units of k words that overlap.
A pair can only be frequent if both of its units are, so all others are passed over.

Pairs are counted by tiles. Frequent units are numbered with the most frequent first, which puts
most pairs into a few tiles of the table of all pairs. A tile with many pairs is counted densely,
with one address for each of its cells; all other pairs are sorted and counted as coordinates.
Each task sends one row for each different pair it has, and Spark adds up these rows.

The numbers of at most HEAD units are sent to the tasks. If more are frequent, those that have no
number are counted as coordinates too, whether frequent or not, so no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.llm.stored import stored
from campusflow.llm.words import hash_words, mix, translated_batches, word_starts
from campusflow.session import ship_package

#: Units whose numbers are sent to the tasks, at 12 bytes each.
HEAD = 4 << 20

#: Units along the side of a tile.
TILE = 1 << 10

#: Pairs counted at once.
PAIRS = 1 << 22

_STOP, _BLANK = 10, 32

# Stops end a piece of text, blanks a word; A-Z are lower-cased.
_BYTES = np.arange(256, dtype=np.uint8)
_BYTES[65:91] += 32
_BYTES[[ord(c) for c in ".,;:!?\n\v\f\r"]] = _STOP
_BYTES[[ord(c) for c in " \t"]] = _BLANK


#: Tiles this near the corner of the most frequent units may be counted densely.
NEAR = 8

# Tables of units hold `words`, their `count`, and the counts of their first (`heads`) and last
# (`tails`) 1, 2, ... words.


def _words(texts: pa.Array, langs: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield by chunks: first text, bytes, and for each word its start, text, key and piece.

    A key stands for one word of one language.
    """
    for first, data, offsets in translated_batches(texts, _BYTES):
        stops = np.cumsum(data == _STOP)
        data[data == _STOP] = _BLANK
        starts = word_starts(data, offsets)
        hashes, ends = hash_words(data, offsets, starts=starts)
        text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        yield first, data, starts, text, mix(hashes ^ langs[first + text]), stops[starts] + text


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Key of the phrase that two overlapping units make."""
    return mix(mix(left) ^ right)


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes from each start to its end, without the blanks that follow a word."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[places]))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the different words of (lang, code of lang, text); a null word counts all of a language."""
    for batch in batches:
        langs = batch.column(1).to_numpy().view(np.uint64)
        for first, data, starts, text, keys, _ in _words(batch.column(2), langs):
            blanks = np.flatnonzero(np.append(data == _BLANK, True))
            keys, at, counts = np.unique(keys, return_index=True, return_counts=True)
            starts, after = starts[at], np.append(starts, len(data))[at + 1]
            ends = np.minimum(blanks[np.searchsorted(blanks, starts)], after)
            totals = np.bincount(text, minlength=0)
            lang = batch.column(0).slice(first)
            rows = pa.array(np.concatenate([text[at], np.arange(len(totals))]))
            yield pa.RecordBatch.from_arrays(
                [lang.take(rows), pa.concat_arrays([_strings(data, starts, ends), pa.nulls(len(totals), pa.string())]),
                 pa.array(np.concatenate([keys, np.zeros(len(totals), np.uint64)]).view(np.int64)),
                 pa.array(np.concatenate([counts, totals]))], ["lang", "word", "key", "count"])


def count_tiles(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the pairs of numbered units; returns the different pairs and their counts."""
    tile = np.minimum(left // TILE, NEAR) * (NEAR + 1) + np.minimum(right // TILE, NEAR)
    sizes = np.bincount(tile, minlength=(NEAR + 1) ** 2).reshape(NEAR + 1, NEAR + 1)
    found = []
    dense = np.zeros(sizes.size, bool)
    for row, column in np.argwhere(sizes[:NEAR, :NEAR] >= TILE * TILE // 4):
        dense[row * (NEAR + 1) + column] = True
        own = tile == row * (NEAR + 1) + column
        cells = np.bincount((left[own] % TILE) * TILE + right[own] % TILE)
        cell = np.flatnonzero(cells)
        found.append((row * TILE + cell // TILE, column * TILE + cell % TILE, cells[cell]))
    rest = ~dense[tile]
    cell, counts = np.unique(left[rest] << 32 | right[rest], return_counts=True)
    found.append((cell >> 32, cell & 0xFFFFFFFF, counts))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _numbered(units: DataFrame, least: int) -> tuple[np.ndarray, np.ndarray, bool]:
    """Keys of the most frequent units in order, their numbers by frequency, and whether these are all."""
    cut = least
    while units.where(F.col("count") >= cut).count() > HEAD:
        cut *= 2
    rows = units.where(F.col("count") >= cut).select("key", "count").toArrow()
    keys, counts = rows["key"].to_numpy().view(np.uint64), rows["count"].to_numpy()
    numbers = np.empty(len(keys), np.int32)
    numbers[np.lexsort([keys, -counts])] = np.arange(len(keys))
    order = np.argsort(keys)
    return keys[order], numbers[order], cut == least


def _pairs(docs: DataFrame, units: DataFrame, size: int, least: int) -> DataFrame:
    """Count the pairs of overlapping units of `size` words; returns (left, right, count) of frequent ones."""
    sent = docs.sparkSession.sparkContext.broadcast(_numbered(units, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, numbers, complete = sent.value
        by_number = np.empty_like(keys)
        by_number[numbers] = keys
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def rows(left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(counts)],
                                              ["left", "right", "count"])

        def counted() -> pa.RecordBatch:
            left, right, counts = count_tiles(*(np.concatenate(x) for x in zip(*waiting, strict=True)))
            waiting.clear()
            return rows(by_number[left], by_number[right], counts)

        for batch in batches:
            for _, _, _, _, unit, piece in _words(batch.column(1), batch.column(0).to_numpy().view(np.uint64)):
                for _ in range(size - 1):
                    unit = _joined(unit[:-1], unit[1:])
                if len(piece) <= size or not len(keys):
                    continue
                at = np.minimum(np.searchsorted(keys, unit), len(keys) - 1)
                number = np.where(keys[at] == unit, numbers[at], -1).astype(np.int64)
                inside = piece[:-size] == piece[size:]
                known = inside & (number[:-1] >= 0) & (number[1:] >= 0)
                waiting.append((number[:-1][known], number[1:][known]))
                if not complete:
                    left, right = unit[:-1][inside & ~known], unit[1:][inside & ~known]
                    _, first, counts = np.unique(_joined(left, right), return_index=True, return_counts=True)
                    yield rows(left[first], right[first], counts)
                if sum(len(x) for x, _ in waiting) >= PAIRS:
                    yield counted()
        if waiting:
            yield counted()

    return docs.select("code", "text").mapInArrow(count, "left long, right long, count long") \
        .groupBy("left", "right").agg(F.sum("count").alias("count")).where(F.col("count") >= least)


def _extended(units: DataFrame, pairs: DataFrame) -> DataFrame:
    """Phrases one word longer than the units, from the counts of overlapping pairs."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(k).to_numpy().view(np.uint64) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(_joined(left, right).view(np.int64)), *batch.columns],
                                             ["key", *batch.schema.names])

    joined = pairs.mapInArrow(keyed, "key long, left long, right long, count long").alias("p") \
        .join(units.alias("l"), F.expr("p.left = l.key")).join(units.alias("r"), F.expr("p.right = r.key"))
    return joined.selectExpr(
        "p.key", "l.lang", "concat(l.words, slice(r.words, -1, 1)) AS words", "p.count",
        "concat(l.heads, array(p.count)) AS heads", "concat(r.tails, array(p.count)) AS tails",
        "filter(array(if(l.count = p.count, l.key, null), if(r.count = p.count, r.key, null)), x -> x IS NOT NULL) AS covers")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000,
                 lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The `top` phrases of each language whose words attract each other most.

    Texts are cut into pieces at `.,;:!?` and line ends, and pieces into words at spaces and tabs;
    A-Z are lower-cased. A candidate is a phrase of 2 to `longest` words with at least `least`
    occurrences, overlapping ones included. Cut in two, it scores floor(1000 * a * n / (l * r)),
    where a, l and r count the phrase and its parts and n all words of the language; its weakest
    cut decides, the first of equal ones. A phrase inside a longer one that is as frequent is
    dropped. Returns `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`, by score, then a,
    then phrase.

    A null language is `und`; null and empty texts have no words. Texts may have any length,
    repeated ones all count, and other columns are ignored. Without candidates there are no rows.
    """
    ship_package(docs.sparkSession)
    lang = F.coalesce(lang_column, F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("code"), F.col(text_column).alias("text"))
    words = stored(
        texts.mapInArrow(_word_counts, "lang string, word string, key long, count long")
        .groupBy("lang", "word", "key").agg(F.sum("count").alias("count")).where(F.col("count") >= least), "frequent-words")
    units = words.where("word IS NOT NULL").selectExpr(
        "key", "lang", "array(word) AS words", "count", "array(count) AS heads", "array(count) AS tails")

    found = []
    for size in range(1, longest):
        units = stored(_extended(units, _pairs(texts, units, size, least)), "frequent-phrases")
        found.append(units)
    phrases = []
    for units, longer in zip(found, [*found[1:], None], strict=True):
        if longer is not None:
            units = units.join(longer.select(F.explode("covers").alias("key")).distinct(), "key", "left_anti")
        phrases.append(units.drop("covers"))
    every = phrases[0]
    for more in phrases[1:]:
        every = every.unionByName(more)

    totals = words.where("word IS NULL").select("lang", F.col("count").alias("n"))
    big = "cast({} AS decimal(19, 0))".format
    cuts = f"""array_min(transform(sequence(1, size(words) - 1), k -> named_struct(
        'score', (1000 * {big("count")} * {big("n")}) div ({big("heads[k - 1]")} * {big("tails[size(words) - k - 1]")}),
        'k', k, 'l', heads[k - 1], 'r', tails[size(words) - k - 1])))"""
    scored = every.join(totals, "lang").selectExpr("lang", "array_join(words, ' ') AS phrase", "count AS a", "n", f"{cuts} AS cut")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
