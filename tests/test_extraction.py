"""Extraction from hand-written listing pages: selectors, fields, links, cap and rejects.

The pages, sites and titles below are made up for the tests.
"""

from __future__ import annotations

import html as html_lib
import os
import re

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from campusflow import schemas
from campusflow.functions.html_items import ElementIndex, item_fields, match_selector
from campusflow.functions.links import resolve_link
from campusflow.operators import items as it
from campusflow.operators import listing

LINK_RULES = [
    {"area": "Engineering", "keywords": ["Engineering", "Computer", "Electronic", "Mechanical"]},
    {"area": "Medicine", "keywords": ["Medicine", "Medical", "Health", "Pharmaceutical"]},
    {"area": "Economics", "keywords": ["Economics", "Business", "Finance", "Management"]},
    {"area": "Sciences", "keywords": ["Physics", "Chemistry", "Biology", "Mathematics"]},
    {"area": "Humanities", "keywords": ["History", "Philosophy", "Literature", "Languages"]},
    {"area": "Law", "keywords": ["Law", "Legal", "Juridical"]},
]
HEADING_RULES = [
    {"area": "Economics", "keywords": ["Economics", "Econometrics", "Economic"]},
    {"area": "Finance", "keywords": ["Finance", "Accounting", "Actuarial"]},
    {"area": "Politics", "keywords": ["Politics", "Government", "International Relations"]},
    {"area": "Social Sciences", "keywords": ["Sociology", "Anthropology", "Social"]},
    {"area": "Management", "keywords": ["Management", "Business"]},
    {"area": "Data Science", "keywords": ["Data", "Statistics"]},
    {"area": "Law", "keywords": ["Law", "Legal"]},
]


def profile(name, order, uid, base, kind, max_items=10, university_name="Uni"):
    link = kind == "anchor"
    return Row(
        source_name=name, source_order=order, university_id=uid, university_name=university_name,
        university_city="C", university_region="R", university_website=base,
        university_email=None, university_phone=None, university_ranking_national=1,
        university_ranking_world=None, base_url=base,
        selectors=[{"tag": "div", "class_token": "course-item", "href_regex": None},
                   {"tag": "a", "class_token": None, "href_regex": "/en/study/.*degree"}]
        if link else
        [{"tag": "div", "class_token": "programme-item", "href_regex": None},
         {"tag": "article", "class_token": "course", "href_regex": None}],
        max_items=max_items, title_from=kind, heading_tags=[] if link else ["h2", "h3", "h4"],
        code_prefix_len=3 if link else 4, degree_from="level" if link else "title",
        area_rules=LINK_RULES if link else HEADING_RULES,
        defaults={"language": "English", "access": "Open", "academic_year": "2025/2026",
                  "mode": "In-person", "fees": "€1"},
        enabled=True)


# --- the per-page helper --------------------------------------------------------------------

def test_class_token_is_whole_and_case_sensitive():
    doc = ElementIndex('<div class="x course-item">a</div><div class="course-items">b</div>'
                       '<div class="Course-Item">c</div><DIV CLASS="course-item">d</DIV>')
    hits = match_selector(doc, {"tag": "div", "class_token": "course-item", "href_regex": None})
    assert [doc.text(i) for i in hits] == ["a", "d"]


def test_nested_matches_each_count_in_document_order():
    doc = ElementIndex('<div class="c"><div class="c">inner</div>outer</div>')
    hits = match_selector(doc, {"tag": "div", "class_token": "c", "href_regex": None})
    assert [doc.text(i) for i in hits] == ["innerouter", "inner"]


def test_text_joins_descendants_and_skips_comments_scripts_styles():
    doc = ElementIndex('<a href="/x">Data<br>Science &amp; <b>AI</b><!-- no -->'
                       '<script>var s = "</p>";</script><style>.a{}</style></a>')
    a = match_selector(doc, {"tag": "a", "class_token": None, "href_regex": None})[0]
    assert doc.text(a) == "DataScience & AI"


def test_unclosed_elements_end_with_their_parent_and_stray_end_tags_are_ignored():
    doc = ElementIndex('<div class="c"><p>one<b>two</div></span><div class="c">three</div>')
    hits = match_selector(doc, {"tag": "div", "class_token": "c", "href_regex": None})
    assert [doc.text(i) for i in hits] == ["onetwo", "three"]


def test_href_pattern_is_an_unanchored_search_on_the_raw_href():
    doc = ElementIndex('<a href="/en/study/first-degree">nav</a><a href="https://x/en/study/a-degree?q=1&amp;r=2">b</a>'
                       '<a>no href</a><a href="/en/other">c</a>')
    hits = match_selector(doc, {"tag": "a", "class_token": None, "href_regex": "/en/study/.*degree"})
    assert [doc.attrs[i]["href"] for i in hits] == ["/en/study/first-degree",
                                                   "https://x/en/study/a-degree?q=1&r=2"]


def test_first_heading_by_document_order_not_level():
    doc = ElementIndex('<div class="p"><h4>Small</h4><h2>Big</h2><a href="/m">More</a></div>')
    i = match_selector(doc, {"tag": "div", "class_token": "p", "href_regex": None})[0]
    f = item_fields(doc, i, frozenset({"h2", "h3", "h4"}))
    assert f[6] == "Small" and f[7] is True and f[8] == "/m"


LINKS = {
    None: "https://u.example", "": "https://u.example",
    "/a/b": "https://u.example/a/b", "a/b": "https://u.example/a/b",
    "../a": "https://u.example/a", "./a/../b": "https://u.example/b", "/a/b/..": "https://u.example/a/",
    "//cdn.example/x": "https://cdn.example/x", "?q=1": "https://u.example?q=1",
    "#top": "https://u.example#top", "/è": "https://u.example/è", "a?x=/../y": "https://u.example/a?x=/../y",
    "https://o.example/a/../b": "https://o.example/a/../b",
    "https://o.example/a?": "https://o.example/a?", "https://o.example/a#": "https://o.example/a#",
    "HTTPS://O.example/A": "HTTPS://O.example/A", "https://o.example/a\tb\n": "https://o.example/a\tb\n",
    "mailto:x@u.example": "mailto:x@u.example", "http://[::1]:80/x": "http://[::1]:80/x",
    "http://[bad": None, "//bad]/x": None,
}


def test_links_resolve_against_the_site_root(spark):
    hrefs = spark.createDataFrame([(href,) for href in LINKS], "href string")
    rows = hrefs.select("href", resolve_link(F.lit("https://u.example"), F.col("href")).alias("r")).collect()
    assert {r.href: r.r.url for r in rows} == LINKS
    assert all(r.r.ok == (r.r.url is not None) for r in rows)


def test_links_resolve_against_a_folder(spark):
    row = spark.range(1).select(*[
        resolve_link(F.lit("https://u.example/en/x?z=1#f"), F.lit(href))["url"] for href in ("a", "../b", "?q", "#t")])
    assert list(row.first()) == ["https://u.example/en/a", "https://u.example/b", "https://u.example/en/x?q",
                                 "https://u.example/en/x?z=1#t"]


# --- the Spark pipeline on made-up pages -------------------------------------------------------

LINK_PAGE = """<html><body><nav><a href="/en/study/first-and-single-cycle-degree">Nav</a></nav>
<div class="card course-item"><a href="/en/study/degree/1">BSc Computer Engineering</a></div>
<div class="card course-item"><a href="/en/study/degree/2">
   MSc&nbsp;Health Economics </a></div>
<div class="card course-item"><span>No anchor here</span></div>
<div class="card course-item"><a href="http://[bad">Bad Link</a></div>
<div class="card course-item"><a></a></div>
</body></html>"""

FALLBACK_PAGE = """<html><body>
<a href="/en/study/first-and-single-cycle-degree">First cycle</a>
<a href="/en/study/degree/9">BA Economic History</a>
</body></html>"""

HEADING_PAGE = """<html><body>
<div class="programme-item"><h4>MBA Business Law</h4><h2>ignored</h2><a href="/p/1">More</a></div>
<div class="programme-item"><h3>MA Social Data Science</h3></div>
<div class="programme-item"><h1>Only an h1</h1><a href="/p/3">More</a></div>
<article class="course"><h2>Not chosen: first selector matched</h2></article>
</body></html>"""

MANY_PAGE = "<html><body>" + "".join(
    f'<div class="course-item"><a href="/d/{i}">Course {i}</a></div>' if i != 2 else
    '<div class="course-item"><span>broken</span></div>' for i in range(12)) + "</body></html>"


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    profiles = spark.createDataFrame([
        profile("linky", 0, "LNK", "https://l.example", "anchor"),
        profile("heady", 1, "HED", "https://h.example", "heading"),
        profile("capped", 2, "CAP", "https://c.example", "anchor", max_items=10),
        profile("broken", 3, "BRK", "https://b.example", "anchor", university_name=None),
    ], schemas.SITE_PROFILES)
    seeds = spark.createDataFrame([
        (1, "linky", 0, "/list?page=0", "first_cycle", None),
        (2, "linky", 1, "/list?page=1", "second_cycle", None),
        (3, "linky", 2, "/list?page=2", "second_cycle", None),
        (4, "heady", 0, "/p?page=0", None, None),
        (5, "capped", 0, "/many", "first_cycle", None),
        (6, "capped", 0, "/many", "first_cycle", None),
        (7, "broken", 0, "/x", None, None),
        (8, "nobody", 0, "/x", None, None),
    ], schemas.LISTING_SEEDS)
    pages = spark.createDataFrame([
        (10, "https://l.example/list?page=0", None, 200, "text/html", LINK_PAGE),
        (11, "https://l.example/list?page=1", None, 200, "text/html", FALLBACK_PAGE),
        (12, "https://l.example/list?page=2", None, 503, "text/html", None),
        (13, "https://h.example/p?page=0", None, 200, "text/html", HEADING_PAGE),
        (14, "https://c.example/many", None, 200, "text/html", MANY_PAGE),
        (15, "https://b.example/x", None, 200, "text/html", LINK_PAGE),
    ], schemas.CRAWLED_PAGES).withColumn("fetched_at", F.current_timestamp())
    path = str(tmp_path_factory.mktemp("pages") / "crawled_pages.parquet")
    pages.union(pages).write.parquet(path)
    pages = spark.read.parquet(path)
    sources = listing.select_sources(profiles)
    seed_list = listing.seed_urls(sources, seeds)
    scan = listing.page_scan(seed_list, pages)
    items = it.listing_items(scan, sources)
    checked = it.checked_items(items)
    records = it.course_records(it.valid_items(checked))
    return sources, scan, items, checked, records


def test_page_status(run):
    _, scan, *_ = run
    got = {(r.source_name, r.seed_pos): r.status for r in scan.collect()}
    assert got == {("linky", 0): "ok", ("linky", 1): "ok", ("linky", 2): "error",
                   ("heady", 0): "ok", ("capped", 0): "ok", ("broken", 0): "ok"}


def test_link_records_and_rejects(run):
    _, _, _, checked, records = run
    recs = {(r.seed_pos, r.item_pos): r for r in records.where("source_name = 'linky'").collect()}
    assert recs[(0, 0)].degree_course_name == "BSc Computer Engineering"
    assert recs[(0, 0)].website_course == "https://l.example/en/study/degree/1"
    assert recs[(0, 0)].course_area == "Engineering"
    assert recs[(0, 0)].degree_course_type == "Bachelor's Degree"
    assert recs[(0, 0)].degree_course_code.startswith("LNK_BSC_")
    assert recs[(0, 1)].degree_course_name == "MSc Health Economics"
    assert recs[(0, 1)].course_area == "Medicine"
    assert recs[(0, 4)].degree_course_name == ""
    assert recs[(0, 4)].website_course == "https://l.example"
    # The fallback page: both anchors match the href pattern, navigation included.
    assert [recs[(1, i)].degree_course_name for i in (0, 1)] == ["First cycle", "BA Economic History"]
    assert recs[(1, 1)].degree_course_type == "Master's Degree"
    reasons = {(r.seed_pos, r.item_pos): r.reject_reason
               for r in checked.where("source_name = 'linky' and reject_reason is not null").collect()}
    assert reasons == {(0, 2): "no_title_element", (0, 3): "bad_link"}


def test_heading_records(run):
    *_, records = run
    recs = {r.item_pos: r for r in records.where("source_name = 'heady'").collect()}
    assert set(recs) == {0, 1}
    assert recs[0].degree_course_name == "MBA Business Law"
    assert recs[0].degree_course_type == "Bachelor's Degree"
    assert recs[0].course_area == "Management"
    assert recs[1].website_course == ""
    assert recs[1].course_area == "Social Sciences"
    assert recs[1].degree_course_code.startswith("HED_MA S_")


def test_cap_counts_rejected_items(run):
    _, _, items, checked, records = run
    capped = checked.where("source_name = 'capped'")
    assert capped.count() == 10
    assert records.where("source_name = 'capped'").count() == 9
    page = it.page_rows(items).where("source_name = 'capped'").collect()
    assert len(page) == 1 and page[0].chosen_matches == 12


# --- the stored pages against an independent tag scan --------------------------------------------

_HIDDEN = re.compile(r"<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>", re.S | re.I)
_START = re.compile(r"<([a-zA-Z][a-zA-Z0-9]*)((?:\s+[^>]*?)?)\s*/?>")
_ATTR = re.compile(r"""([a-zA-Z_:][-a-zA-Z0-9_:.]*)\s*=\s*("([^"]*)"|'([^']*)'|([^\s>]+))""")


def _scan_counts(html_text, selectors):
    """Matches per selector rank by scanning start tags with regular expressions."""
    body = _HIDDEN.sub("", html_text)
    counts = {}
    for m in _START.finditer(body):
        tag = m.group(1).lower()
        attrs = {}
        for a in _ATTR.finditer(m.group(2) or ""):
            name = a.group(1).lower()
            value = a.group(3) if a.group(3) is not None else (
                a.group(4) if a.group(4) is not None else a.group(5))
            attrs.setdefault(name, html_lib.unescape(value))
        for rank, sel in enumerate(selectors):
            if tag != (sel["tag"] or "").lower():
                continue
            if sel["class_token"] is not None and sel["class_token"] not in attrs.get("class", "").split():
                continue
            if sel["href_regex"] is not None and (
                    "href" not in attrs or re.search(sel["href_regex"], attrs["href"]) is None):
                continue
            counts[rank] = counts.get(rank, 0) + 1
    return counts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_selector_matches_agree_with_a_tag_scan(spark, scale):
    from campusflow.plans import jobs
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    by_class = jobs.items_by_class(spark, root).groupBy("source_name", "seed_pos", "selector_rank") \
        .count().collect()
    by_href = jobs.items_by_href(spark, root).groupBy("source_name", "seed_pos", "selector_rank") \
        .count().collect()
    got = {(r.source_name, r.seed_pos, r.selector_rank): r["count"] for r in by_class + by_href}
    pages = jobs.page_scan(spark, root).where("status = 'ok'").select(
        "source_name", "seed_pos", "html").collect()
    selectors = {r.source_name: [s.asDict() for s in r.selectors] for r in
                 listing.select_sources(jobs._t(spark, root, "site_profiles")).collect()}
    want = {}
    for p in pages:
        for rank, n in _scan_counts(p.html, selectors[p.source_name]).items():
            want[(p.source_name, p.seed_pos, rank)] = n
    assert got == want


def _scan_items(html_text, selector, heading_tags, anchor_style):
    """(title, href, has_title) of each match of one selector, by regular expressions."""
    body = _HIDDEN.sub("", html_text)
    tag = selector["tag"].lower()
    element = re.compile(rf"<{tag}\b([^>]*)>(.*?)</{tag}\s*>", re.S | re.I)
    heads = "|".join(heading_tags or [])

    def text(fragment):
        return html_lib.unescape(re.sub(r"<[^>]+>", "", fragment))

    def attr(attrs, name):
        for a in _ATTR.finditer(attrs):
            if a.group(1).lower() == name:
                v = a.group(3) if a.group(3) is not None else (
                    a.group(4) if a.group(4) is not None else a.group(5))
                return html_lib.unescape(v)
        return None

    found = []
    for m in element.finditer(body):
        attrs, inner = m.group(1), m.group(2)
        if selector["class_token"] is not None and \
                selector["class_token"] not in (attr(attrs, "class") or "").split():
            continue
        if selector["href_regex"] is not None:
            h = attr(attrs, "href")
            if h is None or re.search(selector["href_regex"], h) is None:
                continue
        first_a = re.search(r"<a\b([^>]*)>(.*?)</a\s*>", inner, re.S | re.I)
        if anchor_style:
            if tag == "a":
                found.append((text(inner), attr(attrs, "href"), True))
            elif first_a:
                found.append((text(first_a.group(2)), attr(first_a.group(1), "href"), True))
            else:
                found.append((None, None, False))
        else:
            h = re.search(rf"<({heads})\b[^>]*>(.*?)</\1\s*>", inner, re.S | re.I) if heads else None
            href = attr(first_a.group(1), "href") if first_a else None
            found.append((text(h.group(2)) if h else None, href if first_a else "", h is not None))
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_course_records_agree_with_a_regex_extraction(spark, scale):
    from urllib.parse import urljoin

    from campusflow.plans import jobs
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    records = {(r.source_name, r.seed_pos, r.item_pos): (r.degree_course_name, r.website_course)
               for r in jobs.course_records(spark, root).collect()}
    chosen = {(r.source_name, r.seed_pos): r.selector_rank
              for r in jobs.selector_fallback(spark, root).collect()}
    pages = jobs.page_scan(spark, root).where("status = 'ok'").select(
        "source_name", "seed_pos", "html").collect()
    profiles = {r.source_name: r for r in
                listing.select_sources(jobs._t(spark, root, "site_profiles")).collect()}
    want = {}
    for p in pages:
        rank = chosen[(p.source_name, p.seed_pos)]
        if rank is None:
            continue
        prof = profiles[p.source_name]
        items = _scan_items(p.html, prof.selectors[rank].asDict(), prof.heading_tags,
                            prof.title_from == "anchor")
        cap = prof.max_items if prof.max_items is not None else len(items)
        for pos, (title, href, has_title) in enumerate(items[:cap]):
            if not has_title:
                continue
            if prof.title_from != "anchor" and href == "":
                link = ""
            else:
                try:
                    link = urljoin(prof.base_url, href or "")
                except ValueError:
                    continue
            want[(p.source_name, p.seed_pos, pos)] = (" ".join(title.split()), link)
    assert records == want
