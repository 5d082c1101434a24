"""Benchmark passages in documents against a plain comparison of all word windows."""

from __future__ import annotations

import random
import re

from campusflow.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    """Hit words and found items by comparing every place with every window."""
    text, hit, found = words(text), set(), set()
    for item, passage in items:
        passage = words(passage)
        size = min(10, len(passage))
        for k in range(len(passage) - size + 1 if size else 0):
            for at in range(len(text) - size + 1):
                if text[at:at + size] == passage[k:k + size]:
                    hit.update(range(at, at + size))
                    found.add(item)
    return len(text), hit, found - {None}


def check(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string") \
        .selectExpr("*", "'x' as hits", "1 as items", "2 as id")
    tests = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination.contaminated(docs, tests).collect()
    assert len(rows) == len(texts)
    for r in rows:
        hit = [k for h in r.hits for k in range(h.start, h.end)]
        assert (r.n_words, hit, sorted(r["items"])) == \
            (lambda n, h, f: (n, sorted(h), sorted(f)))(*plain(texts[r.doc_id], items))


def made_up(rng):
    passage = " ".join(rng.choices("abc", k=40))
    items = [(k, " ".join(rng.choices("abc", k=rng.choice([1, 2, 3, 7, 10, 12, 30])))) for k in range(5, 12)]
    items += [(1, passage), (1, passage), (2, passage + " É x"), (3, None), (4, " .,\n"), (None, "q r s")]
    texts = [None, "", " \n", "a", "Q-R_s!", passage.upper().replace(" ", "--"), passage[:30], passage + " é x",
             "é X É x " * 900 + passage, *(" ".join(rng.choices("abcd", k=150)) for _ in range(20))]
    return texts + texts[-3:], items


def test_hits_are_those_of_a_plain_comparison(spark):
    check(spark, *made_up(random.Random(1)))
    texts, items = made_up(random.Random(2))
    check(spark, texts, [i for i in items if len(words(i[1])) > 9])


def test_blocks_of_test_texts_add_up(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 150)
    check(spark, *made_up(random.Random(3)))


def test_empty_tables(spark):
    check(spark, ["a b c"], [])
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert contamination.contaminated(docs, docs.withColumnRenamed("doc_id", "item_id")).count() == 0
