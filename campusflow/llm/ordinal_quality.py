"""Grading documents by ordinal regression on hashed text.

A cumulative-link model has one weight vector for all grades and ordered thresholds between
them: the chance that a text's grade is above g is the logistic function of its score less the
threshold of g. So a text gets an expected grade, and the probability of the top grade, by
which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.llm.words import text_buffer, word_batches
from campusflow.session import ship_package

#: Texts are hashed into 2**BITS features.
BITS = 18

#: Bytes of text hashed at once, and texts whose features are held at once, which bounds the memory of a Python process.
TEXT_BYTES = 256 << 10
TEXT_ROWS = 500


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all texts together: text number, feature number and value of each feature.

    Features are the lower-cased words, without punctuation at their ends; the shapes of the
    punctuation marks between them; and the share of capitals and of repeated words, in tenths.
    A word counts once, so one telling word weighs as much in a long text as in a short one.
    """
    data, offsets = text_buffer(texts)
    owners, numbers, values = [], [], []
    for first, words, ends in word_batches(texts, lower=True, at_once=TEXT_BYTES, marks=True):
        for i, (start, end) in enumerate(zip(ends[:-1], ends[1:], strict=True), first):
            if start == end:
                continue
            found, counts = np.unique(words[start:end], return_counts=True)
            text = data[offsets[i]:offsets[i + 1]]
            upper = int(10 * np.count_nonzero((text >= 65) & (text <= 90)) / len(text))
            common = (counts > max(3, 0.02 * (end - start)))
            numbers += [(found >> np.uint64(64 - BITS)).astype(np.int64),
                        (found[common] * np.uint64(3) >> np.uint64(64 - BITS)).astype(np.int64),
                        np.array([upper, 16 + int(10 * (1 - len(found) / (end - start)))])]
            values += [np.full(len(found), 1.0), np.full(np.count_nonzero(common) + 2, 1.0)]
            owners.append(np.full(len(found) + np.count_nonzero(common) + 2, i))
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return np.concatenate(owners), np.concatenate(numbers), np.concatenate(values)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most TEXT_ROWS rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXT_ROWS):
            yield batch.slice(start, TEXT_ROWS)


@dataclass
class OrdinalModel:
    """Weights shared by all grades, and the rising thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, texts: pa.Array) -> np.ndarray:
        """For each text, the chance that its grade is above 0, above 1, and so on."""
        owner, number, value = features(texts)
        score = np.bincount(owner, self.weights[number] * value, len(texts))
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -500, 500)))


def fit(owner: np.ndarray, number: np.ndarray, grades: np.ndarray, rounds: int = 300, rate: float = 0.05,
        penalty: float = 1e-3, least_texts: int = 5) -> OrdinalModel:
    """Fit by gradient steps on the likelihood of the grades, which are 0, 1, ... in order.

    The text `owner[i]` has the feature `number[i]`. Features of fewer than `least_texts` texts
    keep a weight of 0. Without any text, both of two grades are equally likely.
    """
    if not len(grades):
        return OrdinalModel(np.zeros(1 << BITS), np.zeros(1))
    common = np.bincount(number, minlength=1 << BITS)[number] >= min(least_texts, len(grades))
    owner, number = owner[common], number[common]
    used, column = np.unique(number, return_inverse=True)
    levels = max(2, int(grades.max()) + 1)
    weights, gaps = np.zeros(len(used)), np.concatenate([[-1.0], np.zeros(max(0, levels - 2))])
    state = [np.zeros(len(used) + len(gaps)) for _ in range(2)]
    share = np.bincount(grades, minlength=levels) / len(grades)
    balance = (1 / np.sqrt(np.maximum(share, 1e-3)))[grades]
    balance /= balance.sum()
    for step in range(1, rounds + 1):
        score = np.bincount(owner, weights[column], len(grades))
        thresholds = np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))
        upper = np.concatenate([thresholds, [np.inf]])[grades] - score
        lower = np.concatenate([[-np.inf], thresholds])[grades] - score
        high, low = (1 / (1 + np.exp(-np.clip(x, -500, 500))) for x in (upper, lower))
        chance = np.maximum(high - low, 1e-12)
        high, low = high * (1 - high) / chance * balance, low * (1 - low) / chance * balance
        by_threshold = np.zeros(levels + 1)
        np.add.at(by_threshold, grades + 1, -high)
        np.add.at(by_threshold, grades, low)
        by_threshold = by_threshold[1:-1]
        by_gap = np.cumsum(by_threshold[::-1])[::-1] * np.concatenate([[1.0], np.exp(gaps[1:])])
        by_weight = np.bincount(column, (high - low)[owner], len(used)) + penalty * weights
        slope = np.concatenate([by_weight, by_gap])
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.999 * state[1] + 0.001 * slope**2
        move = rate * state[0] / (1 - 0.9**step) / (np.sqrt(state[1] / (1 - 0.999**step)) + 1e-8)
        weights, gaps = weights - move[:len(used)], gaps - move[len(used):]
    everywhere = np.zeros(1 << BITS)
    everywhere[used] = weights
    return OrdinalModel(everywhere, np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])])))


def sample(docs: DataFrame, ratings: DataFrame, count: int, id_column: str = "doc_id") -> DataFrame:
    """At most `count` rated documents, those with the smallest hashed ids."""
    rated = ratings.where(F.col("grade").isNotNull()).select(id_column, "grade") \
        .orderBy(F.xxhash64(id_column), id_column).limit(count)
    return docs.select(id_column, "text").join(F.broadcast(rated), id_column)


def train(docs: DataFrame, ratings: DataFrame, count: int = 8000, id_column: str = "doc_id") -> OrdinalModel:
    """Fit on a sample of `count` rated documents; `ratings` has the id and an integer `grade`.

    Grades run from 0, and any number of them may be used. Unrated documents, and ratings
    without a grade or document, are left out. With none left, every document gets an even chance
    of the upper of two grades. Texts are turned into feature numbers where they are read.
    """
    ship_package(docs.sparkSession)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            owner, number, _ = features(batch.column(0))
            ends = np.searchsorted(owner, np.arange(len(batch) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).cast(pa.int32()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(number, pa.int32()))],
                ["grade", "numbers"])

    rows = sample(docs, ratings, count, id_column).select("text", "grade") \
        .mapInArrow(numbered, "grade int, numbers array<int>").toArrow()
    numbers = rows["numbers"].combine_chunks()
    owner = np.repeat(np.arange(len(numbers)), numbers.value_lengths().to_numpy())
    return fit(owner, numbers.flatten().to_numpy(), rows["grade"].to_numpy())


def graded(docs: DataFrame, model: OrdinalModel, text_column: str = "text") -> DataFrame:
    """Add `expected_grade` and `top_probability` to the documents.

    Null and empty texts have no features, so their score is 0. Columns of these names are
    replaced, all others kept.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("expected_grade", "top_probability")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    column = docs.columns.index(text_column)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            above = shared.value.above(part.column(column))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(above.sum(axis=1)), pa.array(above[:, -1])],
                [*part.schema.names, "expected_grade", "top_probability"])

    added = [T.StructField(name, T.DoubleType()) for name in ("expected_grade", "top_probability")]
    return docs.mapInArrow(grade, T.StructType([*docs.schema, *added]))
