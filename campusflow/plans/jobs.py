"""Ready-to-run jobs: each reads the tables under one root and returns a DataFrame.

These are the entry points a scheduler calls, one per report or run. Each takes
``(spark, root)``, where ``root`` holds the inputs and the stored catalog, and
applies the defaults below; the operators they compose take the same
parameters explicitly. Jobs that write go to a fresh folder under the
session's shared work root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions import text
from campusflow.operators import (
    approx, crawl, history, learn, listing, modules, quality, runs, sample, search, similar, stats,
)
from campusflow.operators import items as it
from campusflow.operators.merge import conform_courses, isolate_failed
from campusflow.plans import export, ingest
from campusflow.sources.tables import (
    catalog_scan, delete_output_dir, new_output_dir, read_table, table_path, write_table,
)

# The run time used when none is given, and the reporting date of stale checks.
RUN_TS = datetime(2026, 1, 2, tzinfo=timezone.utc)
AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)
STALE_DAYS = 180
TOP_K = 10


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _c(spark: SparkSession, root: str, name: str) -> DataFrame:
    return catalog_scan(spark, root, name)


def _sources(spark, root, names=None):
    return listing.select_sources(_t(spark, root, "site_profiles"), names)


def _seeds(spark, root, names=None):
    return listing.seed_urls(_sources(spark, root, names), _t(spark, root, "listing_seeds"))


def _scan(spark, root, names=None):
    return listing.page_scan(_seeds(spark, root, names), _t(spark, root, "crawled_pages"))


# --- catalog statistics ----------------------------------------------------------

def count_universities(spark, root):
    return stats.count_universities(_c(spark, root, "universities"))


def count_courses(spark, root):
    return stats.count_courses(_c(spark, root, "degree_courses"))


def university_course_join(spark, root):
    return stats.university_course_join(_c(spark, root, "universities"),
                                        _c(spark, root, "degree_courses"))


def courses_by_university(spark, root):
    return stats.courses_by_university(_c(spark, root, "universities"),
                                       _c(spark, root, "degree_courses"))


def courses_by_area(spark, root):
    return stats.courses_by_area(_c(spark, root, "degree_courses"))


def courses_by_degree_type(spark, root):
    return stats.courses_by_degree_type(_c(spark, root, "degree_courses"))


def courses_by_university_and_area(spark, root):
    return stats.courses_by_university_and_area(_c(spark, root, "degree_courses"))


def catalog_statistics(spark, root):
    return stats.catalog_statistics(_c(spark, root, "universities"),
                                    _c(spark, root, "degree_courses"))


def top_universities_by_courses(spark, root, k: int = TOP_K):
    return stats.top_universities_by_courses(_c(spark, root, "universities"),
                                             _c(spark, root, "degree_courses"), k)


# --- per-row derivations -----------------------------------------------------------

def clean_text_names(spark, root):
    return quality.clean_names(_t(spark, root, "incoming_courses"))


def extract_number(spark, root):
    return quality.fee_amounts(_c(spark, root, "degree_courses"))


def extract_number_by_pattern(spark, root, column: str = "website_course",
                              pattern: str = "[0-9]{2,}"):
    """The number that a site gives a course in its link, or another pattern's first match."""
    return _c(spark, root, "degree_courses").select(
        "degree_course_code", column,
        text.extract_number(F.col(column), pattern).alias("amount"))


def tuition_fee_ranges(spark, root):
    """Lowest and highest fee that each university states, per currency and period."""
    return stats.tuition_fee_ranges(_c(spark, root, "degree_courses"))


def course_code(spark, root):
    return quality.stored_course_codes(_c(spark, root, "degree_courses"),
                                       _t(spark, root, "site_profiles"))


def degree_from_level(spark, root):
    return quality.seed_degrees(_t(spark, root, "listing_seeds"))


def degree_from_title(spark, root):
    return quality.title_degrees(_c(spark, root, "degree_courses"))


def classify_area(spark, root):
    return quality.course_areas(_c(spark, root, "degree_courses"),
                                _t(spark, root, "site_profiles"))


def reclassify_catalog(spark, root):
    return quality.reclassify_catalog(_c(spark, root, "degree_courses"),
                                      _t(spark, root, "site_profiles"))


def ambiguous_area_titles(spark, root):
    return quality.ambiguous_area_titles(_c(spark, root, "degree_courses"),
                                         _t(spark, root, "site_profiles"))


def area_keyword_coverage(spark, root):
    return quality.area_keyword_coverage(_c(spark, root, "degree_courses"),
                                         _t(spark, root, "site_profiles"))


# --- integrity and housekeeping ---------------------------------------------------------

def _catalog(spark, root):
    return [_c(spark, root, n) for n in
            ("universities", "degree_courses", "learning_modules", "admission_requirements")]


def validate_catalog(spark, root):
    return quality.validate_catalog(*_catalog(spark, root))


def orphan_references(spark, root):
    return quality.orphan_references(*_catalog(spark, root))


def legacy_duplicate_courses(spark, root):
    return quality.legacy_duplicate_courses(_c(spark, root, "degree_courses"),
                                            _t(spark, root, "site_profiles"))


def rekey_legacy_courses(spark, root):
    """Rekey the stored course table and write it to a new folder."""
    out = new_output_dir(spark, "rekey_legacy_courses")
    rekeyed = quality.rekey_legacy_courses(_c(spark, root, "degree_courses"),
                                           _t(spark, root, "site_profiles"))
    rekeyed.write.parquet(f"{out}/degree_courses.parquet")
    return read_table(spark, out, "degree_courses")


def rekey_catalog(spark, root):
    """Move the whole catalog to stable course codes and write it to a new folder.

    Modules and admission requirements get the new code of the course they refer to, also where
    that course was merged into another. Returns the old and new code of each of their rows.
    """
    courses, profiles = _c(spark, root, "degree_courses"), _t(spark, root, "site_profiles")
    out = new_output_dir(spark, "rekey_catalog")
    write_table(quality.rekey_legacy_courses(courses, profiles), out, "degree_courses")
    write_table(quality.stable_codes(courses, profiles).where("new_code <> degree_course_code")
                .select("degree_course_code", "new_code"), out, "new_codes")
    codes = spark.read.parquet(table_path(out, "new_codes"))
    changes = []
    for table, key in (("learning_modules", "learning_code"), ("admission_requirements", "requirement_id")):
        write_table(quality.with_new_codes(_c(spark, root, table), codes), out, table)
        changes.append(spark.read.parquet(table_path(out, table)).select(
            F.lit(table).alias("table_name"), F.col(key).alias("row_key"), "old_code",
            F.col("degree_course_code").alias("new_code")))
    return changes[0].unionByName(changes[1])


def stale_courses(spark, root, as_of: datetime = AS_OF, days: int = STALE_DAYS):
    return quality.stale_courses(_c(spark, root, "degree_courses"),
                                 _t(spark, root, "incoming_courses"), as_of, days)


def shared_titles_across_universities(spark, root):
    return quality.shared_titles_across_universities(_c(spark, root, "degree_courses"))


def module_credit_totals(spark, root):
    return quality.module_credit_totals(_c(spark, root, "learning_modules"),
                                        _c(spark, root, "degree_courses"))


def mandatory_requirements_per_course(spark, root):
    return quality.mandatory_requirements_per_course(_c(spark, root, "admission_requirements"))


# --- sources, seeds and pages -------------------------------------------------------------

def select_sources(spark, root, names=None):
    return _sources(spark, root, names).select("source_name", "source_order", "university_id")


def institution_records(spark, root, names=None):
    return listing.institution_records(_sources(spark, root, names))


def seed_urls(spark, root, names=None):
    return _seeds(spark, root, names)


def page_scan(spark, root, names=None):
    return _scan(spark, root, names).select(
        "source_name", "seed_pos", "url", "level", "status", "fetch_id", "html")


def missing_listing_pages(spark, root):
    seeds = listing.seed_urls(_t(spark, root, "site_profiles"), _t(spark, root, "listing_seeds"))
    pages = _t(spark, root, "crawled_pages")
    return crawl.missing_listing_pages(listing.page_status(seeds, pages), pages)


def page_fetch_health(spark, root):
    return crawl.page_fetch_health(_t(spark, root, "site_profiles"),
                                   _t(spark, root, "crawled_pages"))


def crawl_frontier(spark, root):
    """Pages that the crawled ones link to and a crawler should fetch next."""
    profiles = _t(spark, root, "site_profiles")
    return crawl.crawl_frontier(profiles, listing.seed_urls(profiles, _t(spark, root, "listing_seeds")),
                                _t(spark, root, "crawled_pages"))


# --- extraction -------------------------------------------------------------------------

def _uncapped_items(spark, root, names=None, style: str | None = None):
    """Items of the chosen selectors; with a style, only pages of sources of that style are read."""
    sources = _sources(spark, root, names)
    if style:
        sources = sources.where(F.col("title_from") == style)
        seeds = listing.seed_urls(sources, _t(spark, root, "listing_seeds"))
        return it.listing_items(listing.page_scan(seeds, _t(spark, root, "crawled_pages")), sources, capped=False)
    return it.listing_items(_scan(spark, root, names), sources, capped=False)


def items_by_class(spark, root, names=None):
    sources = _sources(spark, root, names)
    found = it.listing_items(_scan(spark, root, names), sources, capped=False, chosen_only=False)
    with_rank = found.join(
        sources.select("source_name", F.posexplode("selectors").alias("selector_rank", "sel")),
        ["source_name", "selector_rank"])
    return it.item_rows(with_rank).where(F.col("sel.class_token").isNotNull()).select(
        "source_name", "seed_pos", "selector_rank", "item_pos", "tag", "item_text")


def items_by_href(spark, root, names=None):
    sources = _sources(spark, root, names)
    found = it.listing_items(_scan(spark, root, names), sources, capped=False, chosen_only=False)
    with_rank = found.join(
        sources.select("source_name", F.posexplode("selectors").alias("selector_rank", "sel")),
        ["source_name", "selector_rank"])
    return it.item_rows(with_rank).where(F.col("sel.href_regex").isNotNull()).select(
        "source_name", "seed_pos", "selector_rank", "item_pos",
        F.col("own_href").alias("href"), "item_text")


def selector_fallback(spark, root, names=None):
    pages = it.page_rows(_uncapped_items(spark, root, names))
    return pages.select("source_name", "seed_pos", F.col("chosen_rank").alias("selector_rank"),
                        F.col("chosen_matches").cast("bigint").alias("matched_items"))


def link_item_fields(spark, root, names=None):
    rows = it.with_item_fields(it.item_rows(_uncapped_items(spark, root, names, "anchor")))
    return rows.select(
        "source_name", "seed_pos", "item_pos", "has_link",
        F.col("anchor_text").alias("link_text"), "href")


def heading_item_fields(spark, root, names=None):
    rows = it.with_item_fields(it.item_rows(_uncapped_items(spark, root, names, "heading")))
    return rows.select(
        "source_name", "seed_pos", "item_pos", "heading_text", "has_link", "href")


def resolve_links(spark, root, names=None):
    rows = it.with_resolved_links(it.with_item_fields(it.item_rows(
        _uncapped_items(spark, root, names))))
    return rows.select("source_name", "seed_pos", "item_pos", "href",
                       F.when(F.col("link_ok"), F.col("website_course")).alias("website_course"),
                       F.col("link_ok").alias("ok"))


def first_n_per_page(spark, root, names=None):
    ex = ingest.extract(spark, root, names)
    return it.item_rows(ex.items).select("source_name", "seed_pos", "item_pos")


def drop_invalid_items(spark, root, names=None):
    ex = ingest.extract(spark, root, names)
    return it.valid_items(ex.checked).select("source_name", "seed_pos", "item_pos", "title",
                                             "website_course")


def course_records(spark, root, names=None):
    ex = ingest.extract(spark, root, names)
    return ex.records.select("source_name", "seed_pos", "item_pos", *it.RECORD_SELECT)


def union_course_batches(spark, root, names=None):
    return runs.union_course_batches(ingest.extract(spark, root, names).records)


def source_run_summary(spark, root, names=None):
    ex = ingest.extract(spark, root, names)
    return runs.source_run_summary(ex.sources, ex.records)


def extraction_funnel(spark, root, names=None):
    ex = ingest.extract(spark, root, names)
    return runs.extraction_funnel(ex.sources, ex.scan, ex.items)


def quarantine_rejected_items(spark, root, names=None):
    """Rejected items of a run, written next to the run's output."""
    ex = ingest.extract(spark, root, names)
    out = new_output_dir(spark, "quarantine_rejected_items")
    records, rejected = ingest.write_extracted(ex, out)
    runs.quarantine_rejected_items(ex.sources, rejected, records).write.parquet(f"{out}/rejected_items.parquet")
    return spark.read.parquet(f"{out}/rejected_items.parquet")


def _all_fetch_items(spark, root, capped: bool = True):
    sources = _t(spark, root, "site_profiles")
    seeds = listing.seed_urls(sources, _t(spark, root, "listing_seeds"))
    fetched = listing.fetches_of_seeds(seeds, _t(spark, root, "crawled_pages"))
    return sources, it.listing_items(fetched, sources, capped=capped)


def selector_drift_report(spark, root):
    _, found = _all_fetch_items(spark, root)
    return crawl.selector_drift_report(found)


def fetch_course_records(spark, root):
    _, found = _all_fetch_items(spark, root)
    records = it.course_records(it.valid_items(it.checked_items(found)))
    return records.select("fetch_id", "fetched_at", "source_name", "seed_pos", "item_pos",
                          "degree_course_code", "degree_course_name", "course_area",
                          "degree_course_type", "website_course")


def retire_delisted_courses(spark, root):
    """Move courses that universities no longer list from the stored catalog into an archive.

    Writes what each fetch listed, the archived rows, and the catalog without them to a new folder.
    A page's cap on items is ignored: a course pushed down its page is still listed.
    """
    _, found = _all_fetch_items(spark, root, capped=False)
    records = it.course_records(it.valid_items(it.checked_items(found)))
    out = new_output_dir(spark, "retire_delisted_courses")
    records.select("source_name", "seed_pos", "fetch_id", "fetched_at", "degree_course_code") \
        .write.parquet(f"{out}/listings.parquet")
    courses = _c(spark, root, "degree_courses")
    crawl.delisted_courses(spark.read.parquet(f"{out}/listings.parquet"), courses) \
        .write.parquet(f"{out}/archived_courses.parquet")
    archived = spark.read.parquet(f"{out}/archived_courses.parquet")
    courses.join(archived.select("degree_course_code"), "degree_course_code", "left_anti") \
        .select(courses.columns).write.parquet(f"{out}/degree_courses.parquet")
    return archived.select("degree_course_code", "university_id", "last_listed_at")


# --- merges and runs ----------------------------------------------------------------------

def catalog_scan_courses(spark, root):
    return _c(spark, root, "degree_courses")


def conform_batch(spark, root):
    return conform_courses(_t(spark, root, "incoming_courses"))


def isolate_failed_sources(spark, root):
    one = _t(spark, root, "incoming_courses").dropDuplicates(["record_id"])
    return isolate_failed(one, ["run_id", "source_name"]).select("record_id", "run_id",
                                                                "source_name")


def upsert_universities(spark, root, run_ts: datetime = RUN_TS):
    """Merge the institution records of every profile into the stored universities."""
    records = listing.institution_records(_t(spark, root, "site_profiles"))
    return ingest.merge_institutions(_c(spark, root, "universities"), records, run_ts)


def latest_run_id(spark, root) -> int:
    """The run ordered last by (run_ts, run_id)."""
    row = _t(spark, root, "incoming_courses").agg(
        F.max_by("run_id", F.struct("run_ts", "run_id"))).first()
    return row[0]


def upsert_courses(spark, root, run_id: int | None = None, run_ts: datetime = RUN_TS):
    """Merge one run's incoming batch (default: the latest run) into the stored courses."""
    rid = latest_run_id(spark, root) if run_id is None else run_id
    return ingest.merge_one_run(_c(spark, root, "degree_courses"),
                                _t(spark, root, "incoming_courses"),
                                _t(spark, root, "site_profiles"), rid, run_ts)


def upsert_incoming_courses(spark, root):
    return ingest.upsert_incoming_courses(spark, root, new_output_dir(spark, "upsert_incoming"))


def undo_run(spark, root, run_id: int | None = None):
    """Take back one run, by default the latest, and write the catalog without it to a new folder.

    Returns the courses that change, and what becomes of each.
    """
    incoming, profiles = _t(spark, root, "incoming_courses"), _t(spark, root, "site_profiles")
    stored = _c(spark, root, "degree_courses")
    run_id = latest_run_id(spark, root) if run_id is None else run_id
    write_table(ingest.merge_incoming(stored, incoming.where(F.col("run_id") != F.lit(run_id)), profiles),
                new_output_dir(spark, "undo_run"), "degree_courses")
    return ingest.undone_courses(stored, incoming, profiles, run_id)


def ingest_universities(spark, root, run_ts: datetime = RUN_TS, names=None):
    return ingest.ingest_universities(spark, root, root, new_output_dir(spark, "ingest"),
                                      run_ts, names)


def ingest_catalog(spark, root, run_ts: datetime = RUN_TS, names=None):
    return ingest.ingest_catalog(spark, root, root, new_output_dir(spark, "ingest"), run_ts,
                                 names)


def ingest_new_fetches(spark, root, run_ts: datetime = RUN_TS, names=None,
                       last_fetch_id: int | None = None):
    return ingest.ingest_catalog(spark, root, root, new_output_dir(spark, "ingest"), run_ts,
                                 names, last_fetch_id=last_fetch_id)


def restart_ingest(spark, root, run_ts: datetime = RUN_TS, names=None, run_dir: str | None = None):
    """Resume the ingest that stopped in ``run_dir``, or start a resumable one in a new folder."""
    return ingest.resume_ingest(spark, root, root, run_dir or new_output_dir(spark, "ingest"), run_ts, names)



# --- history --------------------------------------------------------------------------------

def catalog_diff(spark, root):
    stored = _c(spark, root, "degree_courses")
    merged = ingest.merge_incoming(stored, _t(spark, root, "incoming_courses"),
                                   _t(spark, root, "site_profiles"))
    return history.catalog_diff(stored, merged)


def course_history_scd2(spark, root):
    return history.course_history_scd2(ingest.incoming_with_order(
        _t(spark, root, "incoming_courses").dropDuplicates(["record_id"]), _t(spark, root, "site_profiles")))


def new_courses_per_run(spark, root):
    return history.new_courses_per_run(_t(spark, root, "incoming_courses"),
                                       _c(spark, root, "degree_courses"))


# --- exports and housekeeping ----------------------------------------------------------------

def export_json(spark, root, run_ts: datetime = RUN_TS):
    return export.export_json(spark, export.catalog_tables(spark, root),
                              new_output_dir(spark, "exports"), run_ts)


def export_csv(spark, root, run_ts: datetime = RUN_TS):
    tables = export.catalog_tables(spark, root, ["universities", "courses"])
    return export.export_csv(spark, tables, new_output_dir(spark, "exports"), run_ts)


def export_all_tables_csv(spark, root, run_ts: datetime = RUN_TS):
    return export.export_csv(spark, export.catalog_tables(spark, root),
                             new_output_dir(spark, "exports"), run_ts, fmt="excel")


def reset_catalog(spark, root, run_ts: datetime = RUN_TS):
    return export.reset_catalog(spark, root, new_output_dir(spark, "reset_catalog"), run_ts)


def ingest_export_report(spark, root, run_ts: datetime = RUN_TS, names=None):
    run = new_output_dir(spark, "cli_run")
    return export.ingest_export_report(spark, root, f"{run}/catalog", f"{run}/exports", run_ts,
                                       names)


# --- sketches, similarity, learning and samples ----------------------------------------------

def approx_distinct_titles_by_university(spark, root):
    return approx.approx_distinct_titles_by_university(_c(spark, root, "degree_courses"))


def approx_title_length_quantiles(spark, root):
    return approx.approx_title_length_quantiles(_c(spark, root, "degree_courses"))


def approx_top_title_words(spark, root):
    return approx.approx_top_title_words(_c(spark, root, "degree_courses"))


def near_duplicate_titles(spark, root):
    return similar.near_duplicate_titles(_c(spark, root, "degree_courses"))


def course_alternatives(spark, root, k: int = 5):
    """Similar courses at other universities, for applicants who compare offers."""
    return similar.course_alternatives(_c(spark, root, "degree_courses"), k)


def course_search_index(spark, root):
    """Write the index of a course search and return it.

    Its files are sorted by word, so a search for one word reads only the few parts that hold it.
    """
    parts = new_output_dir(spark, "course_words")
    search.course_words(_c(spark, root, "degree_courses"), _c(spark, root, "universities"),
                        _c(spark, root, "admission_requirements")).write.parquet(f"{parts}/words")
    words = spark.read.parquet(f"{parts}/words")
    # The vocabulary is stored, so that its size is known when the join is planned.
    search.course_counts(words).write.parquet(f"{parts}/counts")
    index = search.with_course_counts(words, spark.read.parquet(f"{parts}/counts"))
    path = f"{new_output_dir(spark, 'course_search_index')}/words.parquet"
    order = ["word", "field", "degree_course_code"]
    index.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    delete_output_dir(spark, parts)
    return spark.read.parquet(path)


def course_duplicate_clusters(spark, root):
    return similar.course_duplicate_clusters(_c(spark, root, "degree_courses"))


def learn_area_classifier(spark, root):
    return learn.learn_area_classifier(_c(spark, root, "degree_courses"))


def learn_degree_type_classifier(spark, root):
    return learn.learn_degree_type_classifier(_c(spark, root, "degree_courses"),
                                              _t(spark, root, "incoming_courses"))


def detect_course_language(spark, root):
    return learn.detect_course_language(spark, _c(spark, root, "degree_courses"),
                                        _c(spark, root, "learning_modules"))


def stratified_course_sample(spark, root, k: int = 5, seed: int = 42):
    return sample.stratified_course_sample(_c(spark, root, "degree_courses"), k, seed)


# --- module and requirement tidying ----------------------------------------------------------

def module_language_mix(spark, root):
    return modules.module_language_mix(spark, _c(spark, root, "learning_modules"))


def semester_normalisation(spark, root):
    return modules.semester_normalisation(spark, _c(spark, root, "learning_modules"))


def requirement_text_dedup(spark, root):
    return modules.requirement_text_dedup(_c(spark, root, "admission_requirements"))


def requirement_sentence_languages(spark, root):
    return modules.requirement_sentence_languages(spark, _c(spark, root, "admission_requirements"))


def audit_timestamps(spark, root):
    return stats.audit_timestamps(_c(spark, root, "universities"),
                                  _c(spark, root, "degree_courses"))
