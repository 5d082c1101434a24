"""The course search index and the undoing of a run, against plain computations."""

from __future__ import annotations

from collections import Counter

import regex
from pyspark.sql import functions as F

from campusflow.plans import ingest, jobs
from campusflow.sources.tables import catalog_scan, read_table


def test_index_counts_every_word(spark, odd):
    courses, universities, requirements = (
        catalog_scan(spark, odd, t).collect() for t in ("degree_courses", "universities", "admission_requirements"))
    texts = [("name", c.degree_course_code, c.degree_course_name) for c in courses]
    texts += [("university", c.degree_course_code, u.university_name)
              for c in courses for u in universities if u.university_id == c.university_id]
    codes = {c.degree_course_code for c in courses}
    texts += [("requirements", r.degree_course_code, r.requirement_description)
              for r in requirements if r.degree_course_code in codes]
    found = Counter((word, field, code) for field, code, text in texts
                    for word in regex.findall(r"[\p{L}\p{Nd}]+", (text or "").lower()))
    in_field, with_word = Counter(), Counter()
    for (word, field, code), n in found.items():
        in_field[field, code] += n
        with_word[word, field] += 1
    assert {tuple(r) for r in jobs.course_search_index(spark, odd).collect()} == {
        (word, field, code, n, in_field[field, code], with_word[word, field]) for (word, field, code), n in found.items()}


def test_undoing_a_run_gives_the_catalog_without_it(spark, odd):
    stored, incoming, profiles = catalog_scan(spark, odd, "degree_courses"), \
        read_table(spark, odd, "incoming_courses"), read_table(spark, odd, "site_profiles")
    run = jobs.latest_run_id(spark, odd)
    rows = {r.degree_course_code: r for r in jobs.undo_run(spark, odd).collect()}
    merged, without = ({r.degree_course_code: r for r in ingest.merge_incoming(stored, x, profiles).collect()}
                       for x in (incoming, incoming.where(F.col("run_id") != run)))
    held = {r.degree_course_code for r in stored.select("degree_course_code").collect()}
    assert rows and {c for c in merged if merged[c] != without.get(c)} <= set(rows) <= set(merged)
    for code, r in rows.items():
        after = without.get(code)
        assert r.last_updated == (after and after.last_updated)
        assert (r.outcome == "removed") == (after is None) and (r.record_id is not None) == (r.outcome == "other_run")
        assert r.outcome != "stored" or code in held
    assert jobs.undo_run(spark, odd, run_id=-1).count() == 0
