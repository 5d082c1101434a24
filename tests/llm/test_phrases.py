"""Mined phrases against plain counting of all word windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from campusflow.llm import phrases


def plain(rows, least, longest, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, *words[k:k + size]) for k in range(len(words) - size + 1))
    often = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = {(p[0], *p[i:j]) for p, a in often.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and a >= counts[(p[0], *p[i:j])]}
    found = []
    for p, a in often.items():
        if p in inside:
            continue
        n, cuts = totals[p[0]], []
        for k in range(2, len(p)):
            left, right = counts[p[:k]], counts[(p[0], *p[k:])]
            cuts.append((1000 * a * n // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.append((p[0], -score, -a, " ".join(p[1:]), left, right, n))
    result, rank = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(found, key=lambda x: (*x[:3], x[3].encode())):
        rank[lang] += 1
        if rank[lang] <= top:
            result.append((lang, rank[lang], phrase, -a, left, right, n, -score))
    return result


def made_up(seed):
    rng = random.Random(seed)
    rows = [(None, None), ("en", ""), ("en", " \n\t"), ("fr", "Été"), (None, "a b. a b " * 20), ("en", "x " * 3000)]
    for lang in ("en", "de", None):
        for _ in range(30):
            text = "".join(rng.choice(["New York", "a", "É", "in fact of", "b\tc", "a\x1cb"]) + rng.choice([" ", " ", "  ", ", ", "\r\n"])
                           for _ in range(rng.choice([1, 5, 200])))
            rows.append((lang, text))
    return rows + rows[-3:]


def found(spark, rows, **limits):
    df = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as key", "'x' as code", "2 as count")
    return sorted(tuple(r) for r in phrases.collocations(df, **limits).collect())


def test_phrases_are_those_of_plain_counting(spark):
    for limits in ({"least": 10, "longest": 5, "top": 2000}, {"least": 3, "longest": 3, "top": 7}):
        rows = made_up(1)
        assert found(spark, rows, **limits) == sorted(plain(rows, **limits))


def test_units_without_a_number_are_counted(spark, monkeypatch):
    monkeypatch.setattr(phrases, "HEAD", 5)
    rows, limits = made_up(2), {"least": 5, "longest": 4, "top": 50}
    assert found(spark, rows, **limits) == sorted(plain(rows, **limits))


def test_dense_and_sparse_tiles_agree():
    rng = np.random.default_rng(1)
    left, right = (np.minimum(rng.exponential(400, 2_000_000).astype(np.int64), 1 << 20) for _ in range(2))
    pairs, counts = np.unique(left << 32 | right, return_counts=True)
    a, b, n = phrases.count_tiles(left, right)
    order = np.argsort(a << 32 | b)
    assert ((a << 32 | b)[order] == pairs).all() and (n[order] == counts).all()


def test_no_phrases(spark):
    assert found(spark, [], least=1) == []
    assert found(spark, [("en", "one"), ("en", None)], least=1) == []
