"""Byte-level BPE encoding and decoding of text columns with tiktoken.

Ranks come from a local rank file, read once by the driver and sent to the tasks. Long texts
are encoded piece by piece. They are cut only where a white-space character follows another
character: no match of the split pattern spans such a place, and none looks past it from the
left, so the ids are those of the whole text. The pattern must have this property too.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from campusflow.session import ship_package

#: Splits off contractions, then words, numbers and other characters, each with a leading space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts longer than this many characters are encoded in pieces of about this length.
PIECE_CHARS = 1 << 16


@cache
def encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file's contents, built once in each Python worker."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={}, mergeable_ranks={
        base64.b64decode(token): int(rank) for token, rank in pairs})


def pieces(text: str, length: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text at safe places into pieces of at least `length` characters, but the last."""
    start = 0
    while len(text) - start > length:
        end = start + length
        while end < len(text) and not (text[end].isspace() and not text[end - 1].isspace()):
            end += 1
        yield text[start:end]
        start = end
    if start < len(text):
        yield text[start:]


def encode_text(codec: tiktoken.Encoding, text: str) -> np.ndarray:
    parts = [codec.encode_to_numpy(part, disallowed_special=()) for part in pieces(text)]
    return parts[0] if len(parts) == 1 else np.concatenate([np.zeros(0, np.uint32), *parts])


def encoded(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text",
            pattern: str = PATTERN) -> DataFrame:
    """Return the id column and `ids`, the token ids of each whole text.

    Null and empty texts have no ids. Text that looks like a special token is ordinary text.
    Rows are neither merged nor reordered; other columns are left out.
    """
    ship_package(docs.sparkSession)
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoding(ranks.value, pattern)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [encode_text(codec, text or "") for text in part.column(1).to_pylist()]
                ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                flat = pa.array(np.concatenate(found).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(ends, flat)], [id_column, "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(encode, f"`{id_column}` {kind}, ids array<int>")


def decoded(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Add `bytes`, the raw bytes that the column `ids` stands for; null ids give null.

    Bytes, not text: a slice of a text's ids may begin or end inside a character.
    """
    ship_package(tokens.sparkSession)
    with open(ranks_path, "rb") as file:
        ranks = tokens.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoding(ranks.value)
        for batch in batches:
            found = [None if ids is None else codec.decode_bytes(ids.values.to_pylist())
                     for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.binary())], [*batch.schema.names, "bytes"])

    schema = tokens.drop("bytes").schema.add("bytes", "binary")
    return tokens.drop("bytes").mapInArrow(decode, schema)
