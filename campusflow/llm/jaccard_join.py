"""Exact similarity join of documents on their sets of word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets reaches a
threshold. Candidates come from an index of token-combination prefixes:

1. The words of all documents are counted into a sketch of fixed size. A count is never
   too low, so a shingle with a word counted at most `rare` times is in at most `rare`
   documents. Such shingles are *rare*, all others *frequent*.
2. Each set is ordered with its rarest shingles first. Two similar sets have their first
   common shingle within their prefixes (the part that may be missing, plus one). If it is
   rare, it is indexed singly.
3. Otherwise both prefixes reach into the frequent shingles. For these *dense* documents,
   members of large groups of near copies and most documents of a large corpus, the shingles
   themselves are counted, and steps 1 and 2 are repeated with the new counts. Here a shingle is
   rare if its counter is not far above the average one.
4. If the first common shingle is frequent by these counts too, the two sets have no rare
   one in common. Then the prefix is extended to all frequent shingles, which are indexed
   in combinations: by their hash they fall into more groups than two similar sets can have
   differences, so one whole group is equal.
   Single shingles are sent once, packed by ranges of keys, and only documents whose sizes and
   places of the shingle allow a similar partner stay in the index.
5. Candidates are verified with both whole texts.

Equal sets are one class with one representative, so copies are never compared. Pairs whose bitmaps
differ too much are ruled out before any text is read. Within an
index bucket, members are first compared with one pivot, the member with the fewest rare
shingles. What that leaves unconnected is then compared with the rest, unless the number of
rare shingles, the sizes, a bitmap of each set or the triangle inequality of the Jaccard distance
already rule the pair out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.components import connected_components
from campusflow.llm.stored import intermediate_tables, stored
from campusflow.llm.words import mix, shingle, word_batches
from campusflow.session import ship_package

#: Sketches have 2**SKETCH_BITS one-byte counters, sent in 64 pieces.
SKETCH_BITS = 22
_PIECES = 64

#: Keys of single shingles that one task matches at a time, on average.
RANGE_KEYS = 1 << 19

#: Bytes of text and documents that a task handles at once, which bounds the memory of its Python process.
TEXT_BYTES = 512 << 10
TEXT_ROWS = 1000

#: How many marks an id can have, as a power of two.
_ID_BITS = 24


def _slots(hashes: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _counted(rows: DataFrame, add: Callable[[np.ndarray, pa.RecordBatch], None],
             bits: int, number: type[np.integer]) -> DataFrame:
    """2**bits counts in pieces, as `number`s up to the largest one; `add` enters a batch into an array of counts."""
    most = min(np.iinfo(number).max, np.iinfo(np.int32).max)

    def pack(counts: np.ndarray) -> bytes:
        values = np.minimum(counts, most).astype(number)
        return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()

    def unpack(part: pa.Scalar) -> np.ndarray:
        values = np.frombuffer(part.as_buffer(), np.uint8).reshape(np.dtype(number).itemsize, -1).T
        return np.ascontiguousarray(values).view(number)[:, 0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int32)
        for batch in batches:
            add(counts, batch)
        for piece, part in enumerate(counts.reshape(_PIECES, -1)):
            yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([pack(part)])], ["piece", "counts"])

    def total(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((1 << bits) // _PIECES, np.int64)
        for batch in batches:
            for part in batch.column("counts"):
                counts += unpack(part)
        counts = np.minimum(counts, most).astype(number)
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()], pa.int32()), pa.array([counts.tobytes()]), pa.array([counts.sum(dtype=np.int64)])],
            ["piece", "counts", "total"])

    return rows.mapInArrow(count, "piece int, counts binary") \
        .groupBy("piece").applyInArrow(total, "piece int, counts binary, total long")


def _joined(pieces: DataFrame, size: int) -> np.ndarray:
    """The bytes of all pieces (piece, counts), each of `size` bytes; missing ones are zeros."""
    found = dict(pieces.collect())
    return np.frombuffer(b"".join(found.get(piece, bytes(size)) for piece in range(_PIECES)), np.uint8)


def word_sketch(docs: DataFrame) -> np.ndarray:
    """Upper bounds of how often each word occurs in the column `text`."""

    def add(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, words, _ in word_batches(batch.column(0), lower=True, at_once=TEXT_BYTES):
            np.add.at(counts, _slots(words), np.int32(1))

    counts = _counted(docs.select("text"), add, SKETCH_BITS, np.uint8)
    return _joined(counts.select("piece", "counts"), (1 << SKETCH_BITS) // _PIECES)


def _shingle_sets(texts: pa.Array, word_counts: np.ndarray,
                  words_each: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, its distinct shingles and the count of the rarest word in each."""
    for _, words, offsets in word_batches(texts, lower=True, at_once=TEXT_BYTES):
        bounds = word_counts[_slots(words)]
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            found, at = np.unique(shingle(words[start:end], words_each), return_index=True)
            at += start
            least = bounds[at]
            for k in range(1, min(words_each, end - start)):
                least = np.minimum(least, bounds[at + k])
            yield found, least


def _is_dense(counts: np.ndarray, percent: int, rare: int) -> bool:
    """Whether the prefix of a set reaches into its frequent shingles."""
    return len(counts) > 0 and np.count_nonzero(counts <= rare) < prefix_length(len(counts), percent)


def levels(counts: np.ndarray, step: int) -> np.ndarray:
    """Counts as bytes: one stays one, and every `step` more are a level higher, up to 255."""
    return np.minimum(1 - (1 - counts.astype(np.int64)) // step, 255).astype(np.uint8)


def dense_sketch(docs: DataFrame, word_counts: Broadcast, words_each: int, percent: int,
                 rare: int) -> tuple[np.ndarray, int]:
    """Levels of upper bounds of how many dense documents hold each shingle, and the highest rare level.

    In a large corpus many shingles share a counter. What they add to it on average does not
    make a shingle frequent, so the share of rare ones is the same at every size.
    """

    def add(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for found, least in _shingle_sets(batch.column(0), word_counts.value, words_each):
            if _is_dense(least, percent, rare):
                np.add.at(counts, _slots(found), np.int32(1))

    counts = stored(_counted(docs.select("text"), add, SKETCH_BITS, np.uint32), "shingle-counts")
    rare += (counts.agg(F.sum("total")).first()[0] or 0) >> (SKETCH_BITS - 1)
    step = -(-rare // 200)

    def level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [levels(np.frombuffer(x.as_buffer(), np.uint32), step).tobytes() for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["piece", "counts"])

    pieces = counts.select("piece", "counts").mapInArrow(level, "piece int, counts binary")
    return _joined(pieces, (1 << SKETCH_BITS) // _PIECES), 1 + (rare - 1) // step


@cache
def _bands(percent: int) -> np.ndarray:
    """Upper ends of size bands such that similar sets are in the same or adjacent bands."""
    ends = [1]
    while ends[-1] < 1 << 40:
        ends.append(max(ends[-1] + 1, ends[-1] * 100 // percent))
    return np.array(ends)


def prefix_length(size: int, percent: int) -> int:
    """How many first shingles of a set must hold one of any similar set."""
    return size - -(-percent * size // 100) + 1


def _prefix(shingles: np.ndarray, counts: np.ndarray, length: int, rare: int) -> tuple[np.ndarray, np.ndarray]:
    """The rare ones among the first `length` shingles, rarest first, and their places.

    Those counted once are left out: no other document has them.
    """
    kept = counts <= rare
    shingles, counts = shingles[kept], counts[kept]
    order = np.lexsort((shingles, counts))[:length]
    places = np.flatnonzero(counts[order] > 1)
    return shingles[order[places]], places


def _packed(values: np.ndarray) -> bytes:
    """The bytes of 64-bit numbers, first all lowest ones, so that equal high ones compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(parts: pa.ChunkedArray) -> np.ndarray:
    values = [np.frombuffer(x, np.uint8).reshape(8, -1).T for x in parts.to_pylist()]
    return np.ascontiguousarray(np.concatenate(values)).view(np.uint64)[:, 0]


def with_partners(keys: np.ndarray, sizes: np.ndarray, places: np.ndarray, percent: int) -> np.ndarray:
    """Which rows (sorted by key) may have a similar set in another row of the same key.

    If a key is the first common shingle of two sets, they share at most what follows it in either.
    Keys with more than 64 rows keep them all.
    """
    found, step = np.zeros(len(keys), bool), 1
    left = sizes - places
    while len(at := np.flatnonzero(keys[step:] == keys[:-step])):
        if step == 64:
            return found | np.isin(keys, keys[at])
        to = at + step
        fits = 100 * np.minimum(sizes[at], sizes[to]) >= percent * np.maximum(sizes[at], sizes[to])
        fits &= (100 + percent) * np.minimum(left[at], left[to]) >= percent * (sizes[at] + sizes[to])
        found[at[fits]] = found[to[fits]] = True
        step += 1
    return found


def _shared_singles(found: DataFrame, percent: int) -> DataFrame:
    """Rows (key, id) for the single shingles that documents which may be similar have in common.

    Keys travel once, packed by ranges of keys. A range is of bounded size, because a rare shingle
    is in few documents.
    """
    total = found.agg(F.sum(F.size("singles"))).first()[0] or 0
    ranges = max(int(found.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // RANGE_KEYS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, singles, places = batch.columns
            held = np.diff(singles.offsets.to_numpy())
            keys = singles.flatten().to_numpy().view(np.uint64)
            order = np.argsort(keys)
            keys = keys[order]
            where = ((keys >> np.uint64(11)) * (ranges / 2.0**53)).astype(np.int64)
            # Size and place share a number; no text has 2**32 words.
            extent = np.repeat(sizes.to_numpy(), held) << 32 | places.flatten().to_numpy()
            columns = [keys, np.repeat(ids.to_numpy(), held)[order], extent[order]]
            own, starts = np.unique(where, return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), *[pa.array([_packed(x) for x in np.split(c, starts[1:])][:len(own)], pa.binary())
                                  for c in columns]], ["range", "keys", "ids", "extents"])

    def match(table: pa.Table) -> pa.Table:
        keys, ids, extents = (_unpacked(table[c]) for c in ("keys", "ids", "extents"))
        order = np.argsort(keys)
        keys, extents = keys[order], extents[order].view(np.int64)
        kept = with_partners(keys, extents >> 32, extents & 0xFFFFFFFF, percent)
        return pa.table({"key": keys[kept].view(np.int64), "id": ids[order][kept].view(np.int64)})

    return found.select("id", "n", "singles", "places") \
        .mapInArrow(pack, "range long, keys binary, ids binary, extents binary") \
        .groupBy("range").applyInArrow(match, "key long, id long")


def _marks(shingles: np.ndarray) -> np.ndarray:
    """A bit for each of 512 or more places, at least one for each shingle: whether an odd number fall there.

    Two sets differ in at least as many shingles as marks. The halves of a longer row of marks,
    combined by exclusive or, are the row of half its length.
    """
    bits = 512
    while bits < len(shingles):
        bits *= 2
    at = (shingles >> np.uint64(20)) & np.uint64(bits - 1)
    return np.packbits(np.bincount(at.astype(np.int64), minlength=bits) & 1).view(np.int64)


def _marks_apart(a: str, b: str) -> str:
    """SQL for the number of differing marks; 0 if one row is over twice as long as the other."""

    def cut(x: str, y: str) -> str:
        half = f"int(size({x}) / 2)"
        return f"if(size({x}) > size({y}), zip_with(slice({x}, 1, {half}), slice({x}, {half} + 1, {half}), " \
               f"(p, q) -> p ^ q), {x})"

    return f"coalesce(aggregate(zip_with({cut(a, b)}, {cut(b, a)}, (p, q) -> bit_count(p ^ q)), 0, (t, x) -> t + x), 0)"


def combinations(frequent: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Keys for the groups of a set's frequent shingles (sorted); odd numbers.

    A set has groups for pairs whose larger set is in its own size band, and for pairs
    whose larger set is in the next one. Empty groups count too.
    """
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(frequent))])
    ends, keys = _bands(percent), []
    own = int(np.searchsorted(ends, size))
    for band in (own, own + 1):
        groups = 2 * int(ends[band]) * (100 - percent) // (100 + percent) + 1
        cuts = np.searchsorted(frequent >> np.uint64(1),
                               (np.arange(groups + 1) * (2.0**63 / groups)).astype(np.uint64))
        cuts[-1] = len(frequent)
        keys.append(mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(np.arange(groups) + (band << 40))))
    return np.concatenate(keys) | np.uint64(1)


def _document_keys(docs: DataFrame, word_counts: Broadcast, dense_counts: Broadcast,
                   words_each: int, percent: int, rare: int, rare_dense: int) -> DataFrame:
    """Per document: size and 128-bit fingerprint of its set, how many of its shingles are
    rare among dense documents (0 if it is not dense), its index keys, and its marks. Keys of
    single shingles are even and come with the shingle's place; those of combinations are odd."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, TEXT_ROWS) for b in batches for at in range(0, b.num_rows, TEXT_ROWS)):
            sizes, prints, own, marks, lists = [], [], [], [], ([], [], [])
            for found, least in _shingle_sets(batch.column(1), word_counts.value, words_each):
                size, held, groups = len(found), 0, found[:0]
                length = prefix_length(size, percent)
                singles, places = _prefix(found, least, length, rare)
                if _is_dense(least, percent, rare):
                    counts = dense_counts.value[_slots(found)]
                    held = int(np.count_nonzero(counts <= rare_dense))
                    more, at = _prefix(found, counts, length, rare_dense)
                    singles, places = np.concatenate([singles, more]), np.concatenate([places, at])
                    if held < length:
                        groups = np.unique(combinations(found[counts > rare_dense], size, percent))
                singles &= ~np.uint64(1)
                order = np.lexsort((places, singles))  # of a shingle's places, the first counts
                singles, first = np.unique(singles[order], return_index=True)
                sizes.append(size)
                prints.append((mix(found).sum(), mix(~found).sum()))
                own.append(held)
                marks.append(_marks(found))
                for values, part in zip(lists, (singles, places[order[first]], groups), strict=True):
                    values.append(part.view(np.int64))
            prints = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]),
                 pa.array(own, pa.int64()), *[pa.array(x, pa.list_(pa.int64())) for x in (*lists, marks)]],
                ["id", "n", "p1", "p2", "own", "singles", "places", "groups", "marks"])

    return docs.select("id", "text").mapInArrow(
        keys, "id long, n long, p1 long, p2 long, own long, singles array<long>, places array<long>, "
              "groups array<long>, marks array<long>")


def _mark(id_column: Column) -> tuple[Column, Column]:
    """The place of an id's mark: a group of 64 marks, and the bit in it."""
    at = F.shiftrightunsigned(F.xxhash64(id_column.cast("long")), 64 - _ID_BITS)
    return F.shiftright(at, 6), at.bitwiseAND(63).cast("int")


def _id_marks(ids: DataFrame) -> DataFrame:
    """A mark for each id in the one column of `ids`, as at most 2**18 rows (group, marks); others may share a mark."""
    group, bit = _mark(F.col(ids.columns[0]))
    return ids.select(group.alias("group"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("mark")) \
        .groupBy("group").agg(F.bit_or("mark").alias("marks"))


def _by_mark(docs: DataFrame, id_column: str, marks: DataFrame, marked: bool = True) -> DataFrame:
    """The documents whose ids have a mark, or those without one; a null id has none."""
    group, bit = _mark(docs[id_column])
    found = (marks["group"] == group) & (F.getbit(marks["marks"], bit) == 1) & docs[id_column].isNotNull()
    return docs.join(F.broadcast(marks), found, "left_semi" if marked else "left_anti")


def _similarities(pairs: DataFrame, docs: DataFrame, words_each: int) -> DataFrame:
    """Sizes of intersection and union for the pairs (a, b), from the whole texts."""
    pairs = stored(pairs, "shingle-candidates")
    marks = _id_marks(pairs.select("a").union(pairs.select("b")).distinct())
    texts = stored(_by_mark(docs.select("id", "text"), "id", marks), "shingle-texts")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_set = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                both = np.zeros(part.num_rows, np.int64)
                union = np.zeros(part.num_rows, np.int64)
                left = part.column(0).to_numpy()
                for first, words, offsets in word_batches(part.column(3), lower=True, at_once=TEXT_BYTES):
                    for i in range(len(offsets) - 1):
                        row = first + i
                        if left[row] != last:
                            text = part.column(2).slice(row, 1)
                            _, own, _ = next(word_batches(text, lower=True))
                            last, last_set = left[row], np.unique(shingle(own, words_each))
                        other = np.unique(shingle(words[offsets[i]:offsets[i + 1]], words_each))
                        merged = np.sort(np.concatenate([last_set, other]))
                        both[row] = np.count_nonzero(merged[1:] == merged[:-1])
                        union[row] = len(merged) - both[row]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(both), pa.array(union)],
                    ["a", "b", "both", "union"])

    joined = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b") \
        .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return joined.select("a", "b", "text_a", "text_b") \
        .mapInArrow(verify, "a long, b long, both long, union long")


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      words_each: int = 5, percent: int = 80, rare: int = 16) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of `percent` or more.

    Words are lower-cased (A-Z only). A text with fewer than `words_each` words has its
    whole word sequence as its one shingle. Returns one row per row of `docs`: the id,
    `n_shingles` (size of its set), `class_id` (smallest id with the same set) and
    `component_id` (smallest id reachable through links, itself included). A null text, or
    one without words, has an empty set and is linked with nothing. Ids must be distinct
    integers; rows with a null id are left out. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"),
                       F.col(text_column).alias("text")).where("id is not null")
    ship_package(docs.sparkSession)
    with intermediate_tables(docs.sparkSession):
        found = stored(_grouped(docs, words_each, percent, rare), "similar-documents", keep=True)
    return found.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id", "class_id")


def _grouped(docs: DataFrame, words_each: int, percent: int, rare: int) -> DataFrame:
    """Size, class and component of each document (id, text)."""
    send = docs.sparkSession.sparkContext.broadcast
    words = send(word_sketch(docs))
    dense, rare_dense = dense_sketch(docs, words, words_each, percent, rare)
    found = stored(_document_keys(docs, words, send(dense), words_each, percent, rare, rare_dense), "shingle-keys")
    same = ["n", "p1", "p2"]
    classes = found.where("n > 0").groupBy(*same).agg(F.min("id").alias("class_id"))
    members = stored(found.where("n > 0").select("id", *same).join(classes, same)
                     .select("id", "class_id", "n"), "shingle-classes")

    groups = found.select(F.explode("groups").alias("key"), "id")
    shared = groups.groupBy("key").count().where("count > 1").select("key")
    chosen = found.select("id", "n", "own").join(members.where("id = class_id").select("id"), "id")
    index = _shared_singles(found, percent).union(groups.join(shared, "key").select("key", "id"))
    index = stored(index.join(chosen, "id"), "shingle-index")
    buckets = index.groupBy("key") \
        .agg(F.min(F.struct("own", "id", "n")).alias("pivot"), F.count("*").alias("held")) \
        .where("held > 1").selectExpr("key", "held", "pivot.id as a", "pivot.n as n_a", "pivot.own as own_a")
    held = stored(index.join(buckets, "key").where("id <> a"), "shingle-buckets")
    # Members of a combination's bucket have no rare shingle in common that matters here:
    # pairs with one also meet in the bucket of that shingle.
    fits = f"""100 * least(n, n_a) >= {percent} * greatest(n, n_a) and (key % 2 = 0 or {100 + percent}
        * (own + own_a + abs(n - own - n_a + own_a)) <= {100 - percent} * (n + n_a))"""
    ordered = [F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")]
    alike = f"{100 + percent} * {_marks_apart('marks', 'marks_a')} <= {100 - percent} * (n + n_a)"

    def with_like_marks(pairs: DataFrame) -> DataFrame:
        return pairs.distinct().join(found.select(F.col("id").alias("b"), "n", "marks"), "b") \
            .join(found.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("marks").alias("marks_a")), "a") \
            .where(alike).select("a", "b")

    pairs = with_like_marks(held.where(fits).select(*ordered))
    tested = stored(_similarities(pairs, docs, words_each), "shingle-pairs")
    linked = f"100 * both >= {percent} * union"
    labels = connected_components(tested.where(linked))

    # What is not yet connected within its bucket is compared with the bucket's other parts.
    far = F.lit(1) - F.col("both") / F.col("union")
    far = tested.select("a", F.col("b").alias("id"), far.alias("far")) \
        .union(tested.select("b", "a", far))
    rest = held.where("held > 2").join(labels, "id", "left") \
        .select("key", "a", "id", "n", "own", F.coalesce("component", "id").alias("label"))
    open_keys = rest.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")) \
        .where("low <> high").select("key")
    rest = rest.join(open_keys, "key").join(far, ["a", "id"], "left").drop("a")
    short = F.expr("""transform(sequence(0, 7), i ->
        aggregate(filter(marks, (x, at) -> at % 8 = i), 0L, (total, x) -> total ^ x))""")
    rest = stored(rest.join(found.select("id", short.alias("marks")), "id"), "shingle-rest")
    other = rest.select("key", *[F.col(c).alias(f"{c}_a") for c in ("n", "own", "label", "far", "marks")],
                        F.col("id").alias("a"))
    apart = f"coalesce(abs(far - far_a) <= {1 - percent / 100} + 1e-9, true)"
    marked = " + ".join(f"bit_count(marks[{i}] ^ marks_a[{i}])" for i in range(8))
    near = f"{100 + percent} * ({marked}) <= {100 - percent} * (n + n_a)"
    more = rest.join(other, "key").where(f"a < id and label <> label_a and {fits} and {apart} and {near}")
    more = stored(_similarities(with_like_marks(more.select(*ordered)), docs, words_each), "shingle-pairs").where(linked)
    if not more.isEmpty():
        labels = connected_components(tested.where(linked).union(more))

    reached = members.join(labels.withColumnRenamed("id", "class_id"), "class_id", "left") \
        .select("id", "n", "class_id", F.coalesce("component", "class_id").alias("component_id"))
    alone = found.where("n = 0").select("id", "n", F.col("id").alias("class_id"), F.col("id").alias("component_id"))
    return reached.union(alone)


def one_of_each(docs: DataFrame, found: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each component, with all its columns.

    `found` is the result of `similar_documents` for `docs`. Only documents that may have to go
    are shuffled; all others stay where they are read. Documents without an id were compared
    with nothing and stay. Of repeated rows with the same id and text, one stays.
    """
    ids = stored(
        found.groupBy(id_column).agg(F.bool_or(F.col(id_column) == F.col("component_id")).alias("first"),
                                     F.count("*").alias("rows")).where("not first or rows > 1"), "surplus-documents")
    marks = _id_marks(ids.select(id_column))
    unsure = _by_mark(docs, id_column, marks).join(ids.where("not first"), id_column, "left_anti")
    return _by_mark(docs, id_column, marks, marked=False) \
        .unionByName(unsure.dropDuplicates([id_column, text_column]))


def without(docs: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """Drop the documents whose id is among `ids`, a stored table of one column of integers.

    Like `one_of_each`, this shuffles only documents that may have to go.
    """
    marks = _id_marks(ids)
    return _by_mark(docs, id_column, marks, marked=False) \
        .unionByName(_by_mark(docs, id_column, marks).join(ids, id_column, "left_anti"))
