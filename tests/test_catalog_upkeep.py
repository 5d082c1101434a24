"""Crawl frontier, retired courses and new codes on hand-written tables."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from test_extraction import profile

from campusflow import schemas
from campusflow.plans import jobs
from campusflow.sources.tables import catalog_scan, work_root, write_table

SITE = "https://l.example"
LIST = f"{SITE}/list"


def item(name, number):
    return f'<div class="course-item"><a href="/c/{number}#top">{name}</a></div>'


def day(n):
    return datetime(2025, 1, n)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("catalog"))
    write_table(spark.createDataFrame([
        profile("linky", 1, "LNK", SITE, "anchor", max_items=1),
        profile("twin", 2, "TWN", SITE, "anchor"),
        profile("deep", 3, "DPX", f"{SITE}/deep", "anchor"),
    ], schemas.SITE_PROFILES), root, "site_profiles")
    write_table(spark.createDataFrame([(1, "linky", 0, "/list", "first_cycle", day(1))], schemas.LISTING_SEEDS),
                root, "listing_seeds")
    # Made-up pages: links in comments and scripts do not count, others do whatever they hold.
    links = '<a href="/new">n</a><a href="/new#x">n</a><a>no link</a><!-- <a href="/no">c</a> -->' \
        '<script>"<a href=\'/no\'>"</script><a href="//l.example/too">t</a><a href="http://[bad">b</a>' \
        '<a href="https://other.example/x">o</a><a href="mailto:x@l.example">m</a><a href="/gone">g</a><a href="">self</a>'
    write_table(spark.createDataFrame([
        (1, LIST, day(1), 200, "text/html", item("Law", 1) + item("Art", 2)),
        (2, LIST, day(2), 200, "text/html", item("Music", 3) + item("Law", 1)),
        (2, LIST, day(2), 200, "text/html", item("Music", 3) + item("Law", 1)),
        (3, LIST, day(3), 200, "text/html", "<p>no items</p>"),
        (4, LIST, day(4), 500, "text/html", None),
        (5, f"{SITE}/a", day(1), 200, "text/html", links),
        (6, f"{SITE}/b", day(1), 200, "text/html", links),
        (7, f"{SITE}/b", day(2), 200, "text/html", links),
        (8, f"{SITE}/gone", day(1), 404, "text/html", '<a href="/never">n</a>'),
        (9, f"{SITE}/deep/a", day(1), 200, "text/html", '<a href="b">n</a><a href="/new">n</a>'),
        (10, "https://l.example.org/", day(1), 200, "text/html", '<a href="/never">n</a>'),
    ], schemas.CRAWLED_PAGES), root, "crawled_pages")
    return root


def test_frontier_has_unread_pages_of_the_same_site(spark, root):
    found = {(r.source_name, r.url): r.linking_pages for r in jobs.crawl_frontier(spark, root).collect()}
    assert found == {
        ("linky", f"{SITE}/new"): 2, ("linky", f"{SITE}/too"): 2, ("linky", SITE): 2,
        ("linky", f"{SITE}/c/1"): 1, ("linky", f"{SITE}/c/2"): 1, ("linky", f"{SITE}/c/3"): 1}


def test_only_courses_that_left_their_page_retire(spark, root):
    codes = {r.degree_course_name: r.degree_course_code for r in jobs.fetch_course_records(spark, root).collect()}
    stored = spark.createDataFrame([
        (code, name, *[None] * 10, "LNK", day(1)) for name, code in [*codes.items(), ("Old", "LNK_OLD_1")]],
        schemas.DEGREE_COURSES)
    write_table(stored, root, "degree_courses")
    write_table(spark.createDataFrame([], schemas.LEARNING_MODULES), root, "learning_modules")
    # The cap of one item hides Art from the course records, but it was listed on the first day.
    assert set(codes) == {"Law", "Music"}
    assert jobs.retire_delisted_courses(spark, root).count() == 0


def test_retired_courses_are_archived(spark, odd):
    before = catalog_scan(spark, odd, "degree_courses")
    retired = {r.degree_course_code for r in jobs.retire_delisted_courses(spark, odd).collect()}
    folder = Path(urlparse(work_root(spark)).path) / "retire_delisted_courses"
    out = str(max(folder.iterdir(), key=lambda f: f.stat().st_mtime))
    kept = catalog_scan(spark, out, "degree_courses")
    assert retired and kept.count() == before.count() - len(retired)
    assert {r.degree_course_code for r in spark.read.parquet(f"{out}/archived_courses.parquet").collect()} == retired


def test_references_follow_their_course_to_its_new_code(spark, odd):
    stored = {r.degree_course_code for r in catalog_scan(spark, odd, "degree_courses").collect()}
    found = jobs.rekey_catalog(spark, odd)
    rekeyed = {r.degree_course_code for r in jobs.rekey_legacy_courses(spark, odd).collect()}
    rows = found.collect()
    assert len(rows) == sum(catalog_scan(spark, odd, t).count() for t in ("learning_modules", "admission_requirements"))
    assert any(r.old_code != r.new_code for r in rows)
    for r in rows:
        assert (r.new_code in rekeyed) if r.old_code in stored else (r.new_code == r.old_code)
