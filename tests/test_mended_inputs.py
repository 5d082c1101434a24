"""Odd markup, late fetches, and numbers, fees and languages in course texts."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from campusflow.functions.html_items import ElementIndex, match_selector
from campusflow.functions.text import extract_number
from campusflow.operators.learn import detect_course_language
from campusflow.operators.stats import tuition_fee_ranges
from campusflow.plans import ingest
from campusflow.sources.tables import read_table, write_table
from sqlcheck import data_dir


@pytest.mark.parametrize("odd", [
    "<![foo bar]>", "<![if IE]>", "<![endif]-->", "<![CDATA[ x > y ]]>", "<!DOCTYPE>", "<!-- -->", "<!>", "<?php x ?>",
])
def test_items_after_an_unknown_declaration_are_kept(odd):
    page = ElementIndex(f'<div class="c">one</div>{odd}<div class="c">two</div>')
    found = match_selector(page, {"tag": "div", "class_token": "c"})
    assert [page.text(i) for i in found] == ["one", "two"]


@pytest.mark.parametrize("end", ["<![", "<![foo", "<!", "<", "</", "<a href='", "&#", "<!--", "<script>"])
def test_a_cut_off_page_keeps_its_items(end):
    assert ElementIndex(f"<b>one</b>{end}").tags[0] == "b"


def test_fetches_that_arrive_during_a_run_are_left_to_the_next(spark, tmp_path, monkeypatch):
    source, run = data_dir("sf0.001"), datetime(2026, 1, 2, tzinfo=timezone.utc)
    root = str(tmp_path / "inputs")
    for name in ("site_profiles", "listing_seeds", "universities", "degree_courses"):
        write_table(read_table(spark, source, name), root, name)
    pages = read_table(spark, source, "crawled_pages")
    middle = pages.approxQuantile("fetch_id", [0.5], 0.0)[0]
    write_table(pages.where(F.col("fetch_id") <= middle), root, "crawled_pages")
    stored = ingest.catalog_scan

    def late(*args):  # more fetches land once the run has begun
        if args[2] == "degree_courses" and not late.done:
            late.done = True
            write_table(pages.where(F.col("fetch_id") > middle), root, "crawled_pages", mode="append")
        return stored(*args)

    late.done = False
    monkeypatch.setattr(ingest, "catalog_scan", late)
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    ingest.ingest_catalog(spark, root, root, first, run, last_fetch_id=-1)
    checkpoint = ingest.read_checkpoint(spark, first)
    assert checkpoint <= middle
    codes = {r[0] for r in ingest.ingest_catalog(spark, root, first, second, run, last_fetch_id=checkpoint)
             .select("degree_course_code").collect()}
    fetched = ingest.extract(spark, root, last_fetch_id=checkpoint).records.select("degree_course_code")
    assert {r[0] for r in fetched.collect()} <= codes
    assert ingest.read_checkpoint(spark, second) == pages.agg(F.max("fetch_id")).first()[0]


@pytest.mark.parametrize(("text", "pattern", "number"), [
    ("https://u.example/degree/7?year=2025", "[0-9]{2,}", 2025), ("https://u.example/7", "[0-9]{2,}", None),
    ("a-12b", "-?([0-9])+", -12), ("1,840", "[0-9,]+", None), (None, "x", None), ("x", "y*", None),
])
def test_number_by_pattern(spark, text, pattern, number):
    column = extract_number(F.lit(text).cast("string"), pattern)
    assert spark.range(1).select(column.alias("v")).first().v == number


def test_fee_ranges(spark):
    rows = [("A", "1", "€1,840 - €3,410"), ("A", "2", "EUR free"), ("A", "3", "€ 1840,000 Per Term"),
            (None, "4", "CHF 730 per semester"), ("A", "5", None), ("A", "6", "£12 or €5")]
    df = spark.createDataFrame(rows, "university_id string, degree_course_code string, tuition_fees string")
    assert {tuple(r) for r in tuition_fee_ranges(df).collect()} == {
        ("A", "EUR", None, 2, 5, 3410), ("A", "EUR", "term", 1, 1840, 1840),
        (None, "CHF", "semester", 1, 730, 730), ("A", "GBP", None, 1, 12, 12)}


def test_language_from_title_and_modules(spark):
    courses = spark.createDataFrame(
        [("1", "BSc Life Sciences", "Italian"), ("2", "Licence Géographie humaine", "English"),
         ("3", "Scienze della vita", "English"), ("4", "Xyz", "German")],
        "degree_course_code string, degree_course_name string, degree_course_language string")
    modules = spark.createDataFrame([("3", " EN ")], "degree_course_code string, learning_language string")
    found = detect_course_language(spark, courses, modules).collect()
    assert {r.degree_course_code: r.detected_language for r in found} == {
        "1": "English", "2": "French", "3": "English", "4": "German"}
