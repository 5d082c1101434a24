"""The similarity join against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from campusflow.llm.jaccard_join import (
    SKETCH_BITS,
    _shingle_sets,
    levels,
    one_of_each,
    similar_documents,
    with_partners,
    without,
)


def shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def components(texts: dict[int, str | None], size: int, percent: int) -> dict[int, int]:
    sets = {k: shingles(t, size) for k, t in texts.items()}
    label = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def near_copies(count: int, words: int, seed: int) -> list[str]:
    """Copies of one text, each with a few other words, as a large group of near duplicates."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(400)}" for _ in range(words)]
    found = []
    for _ in range(count):
        own = list(base)
        for _ in range(rng.randrange(1 + words // 12)):
            own[rng.randrange(words)] = f"w{rng.randrange(400)}"
        found.append(" ".join(own))
    return found


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (2, 60)])
def test_finds_every_link(spark, size, percent):
    texts = [None, "", " \n ", "one", "ONE", "one two", "One\ttwo", "x " * 3000]
    texts += near_copies(120, 60, 1) + near_copies(80, 150, 2) + near_copies(60, 20, 3)
    docs = dict(enumerate(texts))
    df = spark.createDataFrame([(k, t, k) for k, t in docs.items()], "doc_id long, text string, n long")
    rows = similar_documents(df, words_each=size, percent=percent, rare=4).collect()
    assert {r.doc_id: r.component_id for r in rows} == components(docs, size, percent)
    assert {r.doc_id: r.n_shingles for r in rows} == {k: len(shingles(t, size)) for k, t in docs.items()}


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_keeps_one_of_each(spark):
    copy, other, short = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(7, copy, "x"), (3, copy + " more", None), (5, other, "y"), (5, other, "y"), (5, short, "z"),
            (None, copy, "w"), (8, None, None), (9, "", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, component_id string")
    kept = one_of_each(docs, similar_documents(docs))
    assert kept.schema == docs.schema
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, {*rows} - {rows[0]}))


def test_keeps_rows_with_a_possible_partner():
    keys = np.array([1, 2, 2, 3, 3, 4, 4, 4], np.uint64)
    sizes = np.array([100, 100, 100, 100, 50, 100, 40, 95])
    places = np.array([0, 0, 5, 0, 0, 0, 0, 2])
    assert with_partners(keys, sizes, places, 80).tolist() == [False, True, True, False, False, True, False, True]
    assert with_partners(keys[1:3], sizes[1:3], np.array([0, 12]), 80).tolist() == [False, False]
    assert with_partners(np.repeat(keys[:1], 100), np.arange(100) ** 2 + 1, np.zeros(100, int), 80).all()
    assert not len(with_partners(keys[:0], sizes[:0], places[:0], 80))


def test_levels_keep_ones_apart():
    assert levels(np.array([1, 2, 16, 255, 999], np.uint32), 1).tolist() == [1, 2, 16, 255, 255]
    assert levels(np.array([1, 2, 11, 12, 9999], np.uint32), 10).tolist() == [1, 2, 2, 3, 255]


def test_drops_documents_by_id_without_python_processes(spark):
    docs = spark.range(1000).selectExpr("int(if(id = 7, null, id)) AS n", "string(id) AS text")
    kept = without(docs, spark.range(0, 1000, 3).toDF("n"), "n")
    assert "InArrow" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(int(r.text) for r in kept.collect()) == [i for i in range(1000) if i % 3 or i == 7]


def test_memory_for_texts_is_bounded():
    texts = pa.array([" ".join(f"w{i * k % 9973}" for k in range(400)) for i in range(2000)])
    counts = np.zeros(1 << SKETCH_BITS, np.uint8)
    tracemalloc.start()
    found = sum(1 for _ in _shingle_sets(texts, counts, 5))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == len(texts)
    assert peak < 40 << 20, peak
