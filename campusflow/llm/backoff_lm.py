"""Scoring documents with a bigram language model trained on the same corpus.

The model is a weighted backoff automaton. Its states are the last word read, and the empty
context. A word pair seen in training is an arc from the first word's state; its weight is the
smoothed log-probability of the second word. Any other word leaves by the state's failure arc,
whose weight leads to the empty context and its word probabilities. One pass from left to
right sums the weights of a text's path.

Neither the counts nor the automaton need fit on one machine. Documents are dealt into blocks;
each block sends its distinct words and pairs, with their training counts, to where equal ones
of all blocks are added up, and gets back the totals of its own. From these each block builds
the part of the automaton that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.stored import stored
from campusflow.llm.words import mix, word_batches
from campusflow.session import ship_package

#: Text in a block, on average.
BLOCK_BYTES = 10 << 20

#: How many imagined words the empty context adds to a state's own; larger means smoother.
SMOOTHING = 8.0

_END = np.uint64(0x5BD1E9955BD1E994)


def _path(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the tokens and of the pairs they end, and the offsets of the texts among them.

    A text's tokens are its words and one end; the first word's context is an end.
    Keys of tokens are even, those of pairs odd.
    """
    tokens, ends = [], [0]
    for _, words, offsets in word_batches(pa.array(texts, pa.binary()).cast(pa.string()), lower=True):
        tokens.append(np.insert(words, offsets[1:], _END))
        ends += (offsets[1:] + np.arange(1, len(offsets)) + ends[-1]).tolist()
    tokens = np.concatenate([np.zeros(0, np.uint64), *tokens]) & ~np.uint64(1)
    before = np.concatenate([[_END], tokens[:-1]]).astype(np.uint64)
    return tokens, mix(mix(before) ^ tokens) | np.uint64(1), np.array(ends)


def _distinct(tokens: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All distinct keys in order, and where each token and each pair is among them."""
    words, at = np.unique(tokens, return_inverse=True)
    found, pair_at = np.unique(pairs, return_inverse=True)
    keys = np.concatenate([words, found])
    order = np.argsort(keys)
    place = np.empty(len(keys), np.int64)
    place[order] = np.arange(len(keys))
    return keys[order], place[at], place[len(words) + pair_at]


def _unpacked(column: pa.ChunkedArray) -> list[bytes]:
    reader = zstandard.ZstdDecompressor()
    return [reader.decompress(x) for x in column.to_pylist()]


def scored(docs: DataFrame, training: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Train on the rows where the SQL condition `training` holds and score every row.

    Words are lower-cased (A-Z only); each text's end counts as a token. Returns the id column,
    `in_training`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (log10 probability under word counts alone, each raised by a half, with one
    unseen word) and `score` (that of the model). A null text is empty and has only its end; a
    null condition does not hold. With no training rows, every word is equally unlikely.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    slices = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema[id_column].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            texts = [packer.compress((t or "").encode()) for t in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(texts, pa.binary())],
                                             ["block", "id", "learn", "text"])

    dealt = docs.select(
        F.pmod(F.xxhash64(id_column, F.length(text_column)), F.lit(blocks)).alias("block"),
        F.col(id_column).alias("id"), F.coalesce(F.expr(training), F.lit(False)).alias("learn"),
        F.col(text_column).alias("text")).mapInArrow(pack, f"block long, id {kind}, learn boolean, text binary")

    def count(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        tokens, pairs, ends = _path(_unpacked(table["text"]))
        learn = np.repeat(table["learn"].to_numpy(), np.diff(ends))
        found, at, pair_at = _distinct(tokens, pairs)
        counts = (np.bincount(at, learn, len(found)) + np.bincount(pair_at, learn, len(found))).astype(np.uint32)
        cuts = np.searchsorted(found >> np.uint64(1), (np.arange(1, slices) * (2.0**63 / slices)).astype(np.uint64))
        return pa.table({
            "slice": pa.array(range(slices), pa.int32()), "block": pa.array([key[0].as_py()] * slices, pa.int64()),
            "keys": pa.array([x.tobytes() for x in np.split(found, cuts)]),
            "counts": pa.array([x.tobytes() for x in np.split(counts, cuts)])})

    def add(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()]
        counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()])
        distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(where, counts, len(distinct)).astype(np.int64)
        words = totals[distinct & np.uint64(1) == 0]
        parts = np.split(totals[where], np.cumsum([len(x) for x in keys])[:-1])
        first = np.arange(len(table)) == 0
        return pa.table({
            "block": table["block"], "slice": table["slice"], "totals": pa.array([x.tobytes() for x in parts]),
            "tokens": pa.array(first * words.sum()), "words": pa.array(first * np.count_nonzero(words))})

    totals = stored(
        dealt.groupBy("block").applyInArrow(count, "slice int, block long, keys binary, counts binary")
        .groupBy("slice").applyInArrow(add, "block long, slice int, totals binary, tokens long, words long"),
        "model-counts")
    trained, known = totals.agg(F.sum("tokens"), F.sum("words")).first()
    trained, known = trained or 0, known or 0

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, pairs, ends = _path(_unpacked(texts["text"]))
        answers = answers.sort_by("slice")["totals"].to_pylist()
        totals = np.concatenate([np.frombuffer(x, np.int64) for x in answers])
        _, at, pair_at = _distinct(tokens, pairs)
        seen, arcs = totals[at], totals[pair_at]
        contexts = np.concatenate([seen[-1:], seen[:-1]])  # what precedes a text is an end
        chance = (seen + 0.5) / (trained + 0.5 * (known + 1))
        failure = SMOOTHING / (contexts + SMOOTHING)
        weight = np.where(arcs > 0, np.log10(arcs / (contexts + SMOOTHING) + failure * chance),
                          np.log10(failure) + np.log10(chance))
        starts = ends[:-1]
        return pa.table({
            id_column: texts["id"], "in_training": texts["learn"], "n_tokens": np.diff(ends),
            "n_known": np.add.reduceat((seen > 0).astype(np.int64), starts),
            "train_tokens": np.full(len(texts), trained),
            "base_score": np.add.reduceat(np.log10(chance), starts), "score": np.add.reduceat(weight, starts)})

    return dealt.groupBy("block").cogroup(totals.select("block", "slice", "totals").groupBy("block")).applyInArrow(
        score, f"`{id_column}` {kind}, in_training boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")
