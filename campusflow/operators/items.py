"""From stored listing pages to course records.

``listing_items`` runs the extraction pass over the usable pages of a scan and
attaches each item's profile; the other functions here are plain column work
on its output: item fields, link resolution, the per-page cap, rejection
reasons and the 13-field course record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.classify import classify_area, course_code, degree_of
from campusflow.functions.links import resolve_link
from campusflow.functions.text import clean_text
from campusflow.operators.extract import extract_items

# Profile columns an item needs after extraction.
PROFILE_FIELDS = [
    "source_name", "university_id", "university_name", "base_url", "title_from",
    "code_prefix_len", "degree_from", "area_rules", "defaults",
]

NO_TITLE = "no_title_element"
BAD_LINK = "bad_link"
FAILED_SOURCE = "failed_source"


def listing_items(scan: DataFrame, sources: DataFrame, capped: bool = True,
                  chosen_only: bool = True) -> DataFrame:
    """Items of the 'ok' pages of a scan, with each item's profile fields.

    Page keys are every scan column except status and html. ``capped`` keeps
    the first ``max_items`` items of each page (NULL keeps all); the cap is
    applied inside the pass, before items are checked. Pages with no emitted
    item keep one row with NULL item_pos.
    """
    ok = scan.where(F.col("status") == "ok") if "status" in scan.columns else scan
    keys = [c for c in ok.columns if c not in ("status", "html")]
    rule_cols = ["selectors", "heading_tags"] + (["max_items"] if capped else [])
    pages = ok.join(sources.select("source_name", *rule_cols), "source_name") \
        .select(*keys, "html", *rule_cols)
    # Spread pages evenly over a fixed number of tasks before the Python pass:
    # hashing every key column splits a large source across tasks, and a fixed
    # count keeps adaptive execution from merging the pass into a few tasks.
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = extract_items(pages.repartition(parts, *keys), chosen_only=chosen_only)
    return found.join(sources.select(*PROFILE_FIELDS), "source_name")


def page_rows(items: DataFrame) -> DataFrame:
    """One row per page of ``listing_items`` output, carrying its selector choice."""
    return items.where(F.col("item_pos").isNull() | (F.col("item_pos") == 0))


def item_rows(items: DataFrame) -> DataFrame:
    return items.where(F.col("item_pos").isNotNull())


def _anchor_style() -> Column:
    return F.coalesce(F.col("title_from") == F.lit("anchor"), F.lit(False))


def with_item_fields(items: DataFrame) -> DataFrame:
    """Title element, title text and raw link of each item, by the profile's style.

    Anchor style: the item itself if it is an ``a``, else its first ``a``.
    Heading style: the first listed heading for the title and the first ``a``
    for the link.
    """
    anchor = _anchor_style()
    return items.select(
        "*",
        F.when(anchor, F.col("anchor_present")).otherwise(F.col("heading_text").isNotNull())
        .alias("has_title"),
        F.when(anchor, F.col("anchor_text")).otherwise(F.col("heading_text")).alias("raw_title"),
        F.when(anchor, F.col("anchor_present")).otherwise(F.col("first_a_present"))
        .alias("has_link"),
        F.when(anchor, F.col("anchor_href")).otherwise(F.col("first_a_href")).alias("href"),
    )


def with_resolved_links(items: DataFrame) -> DataFrame:
    """Absolute course URL of each item, against the site root of its source.

    A NULL or empty href gives the site root; a heading-style item without any
    anchor gives ''; a malformed href cannot be resolved (ok false).
    """
    resolved = resolve_link(F.col("base_url"), F.col("href"))
    no_anchor = (~_anchor_style()) & (~F.coalesce(F.col("first_a_present"), F.lit(False)))
    return items.select(
        "*",
        F.when(no_anchor, F.lit("")).otherwise(resolved["url"]).alias("website_course"),
        F.when(no_anchor, F.lit(True)).otherwise(resolved["ok"]).alias("link_ok"),
    )


def with_reject_reason(items: DataFrame) -> DataFrame:
    """Why an item yields no course: no title element first, then a bad link."""
    reason = (
        F.when(~F.col("has_title"), F.lit(NO_TITLE))
        .when(~F.col("link_ok"), F.lit(BAD_LINK))
    )
    return items.withColumn("reject_reason", reason)


def checked_items(items: DataFrame) -> DataFrame:
    """Item rows of ``listing_items`` with fields, links and reject reasons."""
    return with_reject_reason(with_resolved_links(with_item_fields(item_rows(items))))


def valid_items(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reject_reason").isNull()) \
        .withColumn("title", clean_text(F.col("raw_title")))


RECORD_SELECT = [
    "degree_course_code", "degree_course_name", "degree_course_language",
    "degree_course_period_years", "degree_course_type", "programme_access",
    "academic_year", "course_area", "remote_mode", "tuition_fees",
    "website_university", "website_course", "university_id",
]


def tagged_records(checked: DataFrame) -> DataFrame:
    """Every checked item as a course record, with `kind` ('record' or 'rejected') and reason."""
    titled = checked.withColumn("title", clean_text(F.col("raw_title")))
    return course_records(titled, "reject_reason") \
        .withColumn("kind", F.when(F.col("reject_reason").isNull(), "record").otherwise("rejected"))


def course_records(valid: DataFrame, *more: str) -> DataFrame:
    """The 13-field course record of every valid item, plus its position and ``more`` columns.

    Name and link come from the page; key, degree and area are derived; the
    rest are the profile's defaults.
    """
    name = F.col("title")
    degree = degree_of(F.col("degree_from"), F.col("level"), name)
    keep = [c for c in valid.columns if c in (
        "source_name", "source_order", "seed_pos", "item_pos", "url", "fetch_id",
        "fetched_at", "university_name", *more)]
    return valid.select(
        *keep,
        course_code(F.col("university_id"), name, F.col("website_course"),
                    F.col("code_prefix_len")).alias("degree_course_code"),
        name.alias("degree_course_name"),
        F.col("defaults.language").alias("degree_course_language"),
        degree["years"].alias("degree_course_period_years"),
        degree["type"].alias("degree_course_type"),
        F.col("defaults.access").alias("programme_access"),
        F.col("defaults.academic_year").alias("academic_year"),
        classify_area(name, F.col("area_rules")).alias("course_area"),
        F.col("defaults.mode").alias("remote_mode"),
        F.col("defaults.fees").alias("tuition_fees"),
        F.col("base_url").alias("website_university"),
        "website_course",
        "university_id",
    )
