"""Similar courses at other universities against a comparison of all courses."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from campusflow.functions.text import alnum_words, name_key
from campusflow.operators.similar import course_alternatives
from campusflow.sources.tables import catalog_scan


def true_best(courses, k):
    """code -> similarities of the k best matches, and a function for that of any pair."""
    rows = [r for r in courses.select("degree_course_code", "university_id", F.array_distinct(
        alnum_words(name_key(F.col("degree_course_name")))).alias("words")).collect() if r.university_id and r.words]
    numbers = {w: i for i, w in enumerate({w for r in rows for w in r.words})}
    held = np.zeros((len(rows), len(numbers)))
    for row, r in zip(held, rows):
        row[[numbers[w] for w in r.words]] = 1
    shared, size = held @ held.T, held.sum(axis=1)
    similarity = shared / (size[:, None] + size - shared)
    university = np.array([r.university_id for r in rows])
    similarity[university[:, None] == university] = 0
    at = {r.degree_course_code: i for i, r in enumerate(rows)}
    best = {code: [x for x in sorted(similarity[i], reverse=True)[:k] if x > 0] for code, i in at.items()}
    return {code: x for code, x in best.items() if x}, lambda a, b: similarity[at[a], at[b]]


def check(courses, k, least):
    expected, similarity = true_best(courses, k)
    found = defaultdict(list)
    for code, other, value in course_alternatives(courses, k).collect():
        assert value == pytest.approx(similarity(code, other)) and value > 0
        found[code].append(value)
    right = sum(sorted(found[c], reverse=True) == pytest.approx(best) for c, best in expected.items())
    assert set(found) == set(expected) and right >= least * len(expected)


def test_best_matches_of_stored_courses(spark, odd):
    check(catalog_scan(spark, odd, "degree_courses"), 5, 0.95)


def test_ties_copies_and_long_names(spark):
    long = " ".join(f"w{i}" for i in range(90))
    names = ["Law", "LAW ", "Law", "Art in Law", "Art", "", None, "Music", long, long + " x", " ".join(long.split()[:60]), "w1 in Art"]
    rows = [(f"{u}{i}", name, u) for u in ("a", "b", "c", None) for i, name in enumerate(names[:6] if u == "b" else names)]
    rows += [(f"d{i}", "Law", "d") for i in range(200)]
    check(spark.createDataFrame(rows, "degree_course_code string, degree_course_name string, university_id string"), 3, 1)


def test_no_courses(spark):
    none = spark.createDataFrame([], "degree_course_code string, degree_course_name string, university_id string")
    assert course_alternatives(none).count() == 0
