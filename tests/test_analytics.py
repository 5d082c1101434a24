"""Sketches, similarity, clusters, samples and learned fills against exact or held-out checks."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from campusflow.functions.text import clean_text
from campusflow.operators import learn, sample, similar
from campusflow.sources.tables import catalog_scan

from sqlcheck import data_dir


@pytest.fixture(scope="module")
def courses(spark):
    return catalog_scan(spark, data_dir("sf0.01"), "degree_courses")


@pytest.fixture(scope="module")
def rows(courses):
    return courses.select("degree_course_code", "degree_course_name", "university_id",
                          "website_course", "course_area").collect()


def key(name):
    return " ".join((name or "").split()).lower()


def _words(k):
    return set(re.findall(r"[^\W_]+", k))


def test_near_duplicates_recall_against_all_pairs(courses, rows):
    names = defaultdict(set)
    for r in rows:
        if r.university_id is not None:
            names[r.university_id].add(key(r.degree_course_name))
    truth = set()
    for uid, ks in names.items():
        ks = sorted(k for k in ks if _words(k))
        for i, a in enumerate(ks):
            for b in ks[i + 1:]:
                wa, wb = _words(a), _words(b)
                if len(wa & wb) / len(wa | wb) >= 0.8:
                    truth.add((uid, a, b))
    got = {(r.university_id, r.name_a, r.name_b): r.similarity
           for r in similar.near_duplicate_titles(courses).collect()}
    for (uid, a, b), s in got.items():
        wa, wb = _words(a), _words(b)
        assert s == pytest.approx(len(wa & wb) / len(wa | wb))
        assert s >= 0.7
    if truth:
        assert len(truth & set(got)) >= 0.95 * len(truth)


def test_clusters_equal_union_find(courses, rows):
    parent = {r.degree_course_code: r.degree_course_code for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for r in rows:
        if r.university_id is None:
            continue
        if r.website_course is not None:
            groups[("w", r.university_id, r.website_course)].append(r.degree_course_code)
        groups[("n", r.university_id, key(r.degree_course_name))].append(r.degree_course_code)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for code in parent:
        comp[find(code)].append(code)
    want = {c: (min(ms), len(ms)) for ms in comp.values() for c in ms}
    got = {r.degree_course_code: (r.cluster_id, r.cluster_size)
           for r in similar.course_duplicate_clusters(courses).collect()}
    assert got == want


def test_stratified_sample(courses, rows):
    sizes = defaultdict(int)
    area_of = {}
    for r in rows:
        sizes[r.course_area] += 1
        area_of[r.degree_course_code] = r.course_area
    picked = sample.stratified_course_sample(courses, k=5, seed=7).collect()
    per = defaultdict(int)
    for r in picked:
        assert area_of[r.degree_course_code] == r.course_area
        per[r.course_area] += 1
    assert dict(per) == {a: min(5, n) for a, n in sizes.items()}
    again = sample.stratified_course_sample(courses, k=5, seed=7).collect()
    assert sorted(r.degree_course_code for r in again) == sorted(r.degree_course_code for r in picked)


def test_area_classifier_meets_the_bar(courses):
    model = learn.train_area_classifier(courses)
    assert learn.area_classifier_accuracy(courses, model) >= 0.9
    out = learn.learn_area_classifier(courses)
    todo = courses.where(F.col("course_area").isNull() | (F.col("course_area") == "Other"))
    assert out.count() == todo.count()
    assert out.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0


def test_degree_type_classifier_beats_the_majority(courses):
    model = learn.train_degree_type_classifier(courses)
    acc, base = learn.degree_type_accuracy(courses, model)
    assert acc >= base + 0.05


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab ß\t\n\r\x0b\x0c\x1c\x1f\x85\xa0  "
                                             "     　​é")),
               max_size=30))
def test_clean_text_agrees_with_python_split(spark_for_props, s):
    got = spark_for_props.range(1).select(clean_text(F.lit(s)).alias("c")).first().c
    assert got == " ".join(s.split())


@pytest.fixture(scope="module")
def spark_for_props(spark):
    return spark
