"""Packing tokenised documents into training sequences of fixed length.

Documents are cut only where they are longer than a sequence. The pieces are dealt at random
into groups that one task can hold, and each group is packed by best-fit decreasing. Dual-
feasible functions give a lower bound for a group's number of sequences. Groups that meet it
are certified: only the pieces of their emptiest sequence are exchanged further. Groups with a
gap exchange all their pieces. Exchanged pieces are dealt anew and packed again, until one
group holds them all or exchanging saves no more sequences.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from campusflow.llm.stored import stored
from campusflow.llm.words import hash_words, text_buffer, word_starts
from campusflow.session import ship_package

#: Pieces in a group, on average.
GROUP = 50_000

#: Bytes of text tokenised at once; the working arrays take over ten times this.
TEXT_BYTES = 4 << 20

#: Different words encoded at once. The tokenizer keeps far more for a word than its ids.
WORDS = 20_000


@cache
def _tokenizer(definition: str) -> tuple[Tokenizer, np.ndarray]:
    """The tokenizer, and for each id whether it ends a word.

    It works in one thread, since Spark runs a task for each core and every thread takes memory.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    found = Tokenizer.from_str(definition)
    found.encode_special_tokens = True
    suffix = json.loads(definition)["model"]["end_of_word_suffix"]
    ends = np.zeros(found.get_vocab_size(), bool)
    ends[[k for token, k in found.get_vocab().items() if token.endswith(suffix)]] = True
    return found, ends


def _word_ids(words: list[str], definition: str) -> tuple[np.ndarray, np.ndarray]:
    """The number of ids of each word, and all ids end to end.

    Words of letters only are encoded as running text, where their last ids tell them apart.
    """
    codec, ends = _tokenizer(definition)
    plain = np.array([word.lower().isalpha() for word in words], bool)
    letters = [word for word, own in zip(words, plain.tolist(), strict=True) if own]
    others = [word for word, own in zip(words, plain.tolist(), strict=True) if not own]
    runs = [" ".join(letters[i:i + 1000]) for i in range(0, len(letters), 1000)]
    sizes, found = np.zeros(len(words), np.int64), []
    for encoded in codec.encode_batch_fast(runs, add_special_tokens=False):
        found.append(np.array(encoded.ids, np.uint32))
    first = np.concatenate([np.zeros(0, np.uint32), *found])
    sizes[plain] = np.diff(np.flatnonzero(ends[first]), prepend=-1)
    found = [encoded.ids for encoded in codec.encode_batch_fast(others, add_special_tokens=False)]
    sizes[~plain] = [len(ids) for ids in found]
    second = np.array([k for ids in found for k in ids], np.uint32)
    owner = np.repeat(plain, sizes)
    together = np.zeros(len(owner), np.uint32)
    together[owner], together[~owner] = first, second
    return sizes, together


def token_ids(texts: pa.Array, definition: str, end: int) -> Iterator[np.ndarray]:
    """The ids of each text, with the id `end` after them.

    For tokenizers that drop white space, split words from punctuation and mark the ends of
    words: every distinct word
    of the batch is encoded once, and its ids are copied to where it occurs.
    """
    data, offsets = text_buffer(texts)
    starts, hashes, counts = [], [], [np.zeros(1, np.int64)]
    for i in range(0, len(offsets) - 1, 100):
        own = offsets[i:i + 101]
        part = data[own[0]:own[-1]]
        found = word_starts(part, own - own[0], marks=True) if len(part) else np.zeros(0, np.int64)
        words, ends = hash_words(part, own - own[0], starts=found)
        starts.append(found + own[0])
        hashes.append(words)
        counts.append(ends[1:] + counts[-1][-1])
    ends = np.concatenate(counts)
    starts = np.concatenate([*starts, [len(data)]]).astype(np.int64)
    hashes = np.concatenate([np.zeros(0, np.uint64), *hashes])
    _, first, where = np.unique(hashes, return_index=True, return_inverse=True)
    raw, found = memoryview(data), []
    for i in range(0, len(first), WORDS):
        words = [bytes(raw[starts[k]:starts[k + 1]]).strip(b" \t\n\v\f\r").decode() for k in first[i:i + WORDS]]
        found.append(_word_ids(words, definition))
    sizes = np.concatenate([np.zeros(0, np.int64), *[x for x, _ in found]])
    encoded = np.concatenate([np.zeros(0, np.uint32), *[x for _, x in found]])
    places = np.cumsum(sizes) - sizes
    for i in range(len(offsets) - 1):
        own = where[ends[i]:ends[i + 1]]
        lengths = sizes[own]
        total = int(lengths.sum())
        step = np.repeat(places[own] - np.cumsum(lengths) + lengths, lengths)
        yield np.append(encoded[step + np.arange(total)], np.uint32(end))


def text_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about TEXT_BYTES, or of one row where a text is longer."""
    rows = max(1, batch.num_rows * TEXT_BYTES // max(1, batch.nbytes))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def cut_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end: int = 0,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise whole texts and cut those longer than `length` tokens.

    Returns a row for each piece: the id column, piece (from 0), start (tokens before it), length,
    and ids_crc32 (of its ids as little-endian 32-bit numbers). Null and empty texts are the
    one id `end`.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_parts(whole)):
            rows = [(i, k // length, k, len(piece), zlib.crc32(piece.astype("<u4").tobytes()))
                    for i, ids in enumerate(token_ids(batch.column(1), definition.value, end))
                    for k in range(0, len(ids), length) for piece in [ids[k:k + length]]]
            found = np.array(rows, np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(found[:, 0])), pa.array(found[:, 1].astype(np.int32)),
                 *[pa.array(found[:, k]) for k in (2, 3, 4)]],
                [id_column, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        cut, f"`{id_column}` {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack by best-fit decreasing: the sequence of each piece, and its place there."""
    order = np.argsort(-lengths, kind="stable")
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_rest: list[list[int]] = [[] for _ in range(room + 1)]
    open_rests, count = 0, 0  # bit r is set while a sequence has r tokens of room left
    for k, size in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fits = open_rests >> size
        if fits:
            rest = size + (fits & -fits).bit_length() - 1
            at = by_rest[rest].pop()
            if not by_rest[rest]:
                open_rests ^= 1 << rest
        else:
            rest, at, count = room, count, count + 1
        bins[k], places[k] = at, room - rest
        if rest > size:
            by_rest[rest - size].append(at)
            open_rests |= 1 << (rest - size)
    return bins, places


def least_sequences(lengths: np.ndarray, room: int) -> int:
    """A lower bound for the number of sequences, by dual-feasible functions.

    For each t up to half a sequence, pieces longer than room - t count as full sequences,
    those shorter than t as nothing, and the others as they are.
    """
    count = np.bincount(lengths, minlength=room + 1)
    number, tokens = np.cumsum(count), np.cumsum(count * np.arange(room + 1))
    t = np.arange(room // 2 + 1)
    below = np.where(t > 0, tokens[t - 1], 0)
    full = number[room] - number[room - t]
    return int((-(-(tokens[room - t] - below) // room) + full).max(initial=0))


def packed(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces that have a `length` from 1 to the given one.

    Other columns stay as they are; rows need no key. Sequence ids are arbitrary; offsets are
    gapless from 0 in each sequence. An empty table gives an empty result.
    """
    ship_package(pieces.sparkSession)
    schema = pieces.drop("sequence_id", "offset", "open").schema
    pieces = stored(pieces.select(schema.names), "pieces")
    full = pieces.where(F.col("length") == length)
    results = [full.select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
                           F.lit(0).cast("long").alias("offset"))]
    waiting, turn, before = pieces.where(F.col("length") < length), 0, None

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        bins, places = best_fit(lengths, length)
        count = int(bins.max()) + 1
        exchanged = np.ones(len(table), bool)
        if count == least_sequences(lengths, length):
            exchanged = bins == np.bincount(bins, lengths).argmin()
        number = (key[0].as_py() << 24) + bins
        return table.drop(["_group"]).append_column("sequence_id", pa.array(number)) \
            .append_column("offset", pa.array(places)).append_column("open", pa.array(exchanged))

    out = schema.add("sequence_id", "long").add("offset", "long").add("open", "boolean")
    while number := waiting.count():
        groups = -(-number // GROUP)
        group = F.floor(F.rand(seed=turn) * groups).cast("long") + (turn << 32)
        done = stored(waiting.select(*pieces.columns, group.alias("_group")).groupBy("_group").applyInArrow(pack, out),
                      "packed-pieces")
        used = done.where("open").agg(F.count_distinct("sequence_id")).first()[0]
        last = groups == 1 or (before is not None and used >= before)
        results.append(done.where("true" if last else "not open").drop("open"))
        if last:
            break
        waiting, turn, before = done.where("open").select(pieces.columns), turn + 1, used
    result = results[0]
    for more in results[1:]:
        result = result.unionByName(more)
    return result
