"""Token counts of documents that stay right while the documents are edited.

A document is held as a segment tree. Its leaves are stretches of text, cut only where the
tokenizer's split pattern always begins a new match; each node has the sum of the characters
and tokens below it. An edit encodes only the leaves it touches, and a neighbour where the
edit has changed the text at their border, and then corrects the sums above them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.byte_bpe import encode_text, encoding, pieces
from campusflow.session import ship_package

#: Characters in a leaf, on average; one that grows to eight times this is cut up again.
LEAF_CHARS = 400


class TokenTree:
    """One document's text and token counts."""

    def __init__(self, codec: tiktoken.Encoding, text: str) -> None:
        self.codec = codec
        self._build([(part, self._count(part)) for part in pieces(text, LEAF_CHARS)])

    def _count(self, text: str) -> int:
        return len(encode_text(self.codec, text)) if text else 0

    def _build(self, leaves: list[tuple[str, int]]) -> None:
        self.width = 1 << max(0, len(leaves) - 1).bit_length()
        self.texts = [text for text, _ in leaves] + [""] * (self.width - len(leaves))
        self.chars, self.tokens = [0] * (2 * self.width), [0] * (2 * self.width)
        for k, (text, count) in enumerate(leaves, self.width):
            self.chars[k], self.tokens[k] = len(text), count
        for k in range(self.width - 1, 0, -1):
            self._add_up(k)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _set(self, leaf: int, text: str) -> None:
        node = leaf + self.width
        self.texts[leaf], self.chars[node], self.tokens[node] = text, len(text), self._count(text)
        while node := node // 2:
            self._add_up(node)

    def _find(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at `place`, and the leaf's own start."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def _beside(self, leaf: int, step: int) -> int | None:
        """The next leaf with text in one direction."""
        leaf += step
        while 0 <= leaf < self.width and not self.texts[leaf]:
            leaf += step
        return leaf if 0 <= leaf < self.width else None

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    @property
    def text(self) -> str:
        return "".join(self.texts)

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace `removed` characters from `start` on; both are cut to the text's length."""
        start = min(max(0, start), self.chars[1])
        removed = min(max(0, removed), self.chars[1] - start)
        first, begin = self._find(start)
        last, _ = self._find(start + max(0, removed - 1))
        old = "".join(self.texts[first:last + 1])
        new = old[:start - begin] + inserted + old[start - begin + removed:]
        while (left := self._beside(first, -1)) is not None and not (
                new[:1].isspace() and not self.texts[left][-1].isspace()):
            first, new = left, self.texts[left] + new
        while (right := self._beside(last, 1)) is not None and not (
                self.texts[right][0].isspace() and new and not new[-1].isspace()):
            last, new = right, new + self.texts[right]
        for leaf in range(first + 1, last + 1):
            if self.texts[leaf]:
                self._set(leaf, "")
        if len(new) <= 8 * LEAF_CHARS:
            self._set(first, new)
            return
        kept = [(text, self.tokens[k]) for k, text in enumerate(self.texts, self.width)]
        parts = [(part, self._count(part)) for part in pieces(new, LEAF_CHARS)]
        self._build([x for x in kept[:first] + parts + kept[first + 1:] if x[0]])


def counted(docs: DataFrame, edits: DataFrame, ranks_path: str) -> DataFrame:
    """The token count of every document and after each of its edits.

    `docs` has doc_id (distinct whole numbers) and text; `edits` has doc_id, edit_no (from 1 on,
    in order), start, removed and inserted. Returns doc_id, version (0 for the original, else the
    edit's number) and n_tokens. A null text or insertion is empty, a null start or removal 0.
    Edits past the end of a text apply at its end, and edits of unknown documents are left out.
    """
    ship_package(docs.sparkSession)
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, owner, tree = encoding(ranks.value), None, None
        for batch in batches:
            rows = []
            for doc_id, version, start, removed, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if version == 0:
                    owner, tree = doc_id, TokenTree(codec, text)
                elif owner != doc_id:
                    continue
                else:
                    tree.edit(start, removed, text)
                rows.append((doc_id, version, tree.n_tokens))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                                 ["doc_id", "version", "n_tokens"])

    def whole(name: str) -> Column:
        return F.coalesce(F.col(name).cast("long"), F.lit(0)).alias(name)

    texts = docs.select(F.col("doc_id").cast("long"), F.lit(0).cast("long").alias("version"),
                        F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("removed"),
                        F.coalesce("text", F.lit("")).alias("text"))
    changes = edits.where("edit_no > 0").select(
        F.col("doc_id").cast("long"), F.col("edit_no").cast("long").alias("version"), whole("start"),
        whole("removed"), F.coalesce("inserted", F.lit("")).alias("text"))
    return texts.union(changes).where("doc_id is not null").repartition("doc_id") \
        .sortWithinPartitions("doc_id", "version") \
        .mapInArrow(count, "doc_id long, version long, n_tokens long")
