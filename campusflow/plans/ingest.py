"""Ingest runs: listing pages in, an updated course catalog out.

A run reads the selected sources' profiles, seeds and stored pages, extracts
and classifies course records, and merges them into the stored catalog as of
one run time. Every output goes to a new folder; nothing a run reads is ever
overwritten, so a failed run leaves the stored catalog as it was.

Layout: an *inputs root* holds ``site_profiles``, ``listing_seeds`` and
``crawled_pages``; a *catalog root* holds the four catalog tables; a *run
folder* receives the run's outputs. The same folder may serve as inputs and
catalog root.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow import schemas
from campusflow.operators import items as it
from campusflow.operators import listing, runs, stats
from campusflow.operators.merge import isolate_failed, run_time, upsert
from campusflow.sources.tables import (
    catalog_scan, publish_pointer, read_pointer, read_table, read_text_file, write_table,
    write_text_file,
)


@dataclass
class Extraction:
    """The stages of one run's extraction, each a lazy DataFrame."""

    sources: DataFrame
    seeds: DataFrame
    scan: DataFrame
    items: DataFrame
    checked: DataFrame
    records: DataFrame


def extract(spark: SparkSession, inputs_root: str, names=None,
            last_fetch_id: int | None = None, up_to: int | None = None) -> Extraction:
    """Selected sources -> seeds -> stored pages -> capped items -> course records.

    With ``last_fetch_id`` only fetches with a greater id are considered, and with
    ``up_to`` none with an id above it.
    """
    profiles = read_table(spark, inputs_root, "site_profiles")
    sources = listing.select_sources(profiles, names)
    seeds = listing.seed_urls(sources, read_table(spark, inputs_root, "listing_seeds"))
    pages = read_table(spark, inputs_root, "crawled_pages")
    if last_fetch_id is not None:
        pages = pages.where(F.col("fetch_id") > F.lit(last_fetch_id))
    if up_to is not None:
        pages = pages.where(F.col("fetch_id") <= F.lit(up_to))
    scan = listing.page_scan(seeds, pages)
    items = it.listing_items(scan, sources, capped=True)
    checked = it.checked_items(items)
    records = it.course_records(it.valid_items(checked))
    return Extraction(sources, seeds, scan, items, checked, records)


def write_extracted(ex: Extraction, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write every item once, as a course record or a rejected item, and read both back.

    The table is partitioned by ``kind``, so whoever needs one kind reads only its files,
    and no page is parsed again.
    """
    path = f"{folder}/extracted_items.parquet"
    it.tagged_records(ex.checked).write.partitionBy("kind").parquet(path)
    kinds = T.StructType([*it.tagged_records(ex.checked).drop("kind").schema.fields, T.StructField("kind", T.StringType())])
    items = ex.checked.sparkSession.read.schema(kinds).parquet(path)
    return items.where("kind = 'record'"), items.where("kind = 'rejected'")


# --- merges -------------------------------------------------------------------

def merge_run_courses(stored: DataFrame, sources: DataFrame, records: DataFrame,
                      run_ts) -> DataFrame:
    """Merge one run's records: failed sources contribute nothing, last row wins."""
    batch = runs.saved_records(sources, records).withColumn("last_updated", run_time(run_ts))
    return upsert(stored, batch, "degree_course_code", runs.BATCH_ORDER, schemas.DEGREE_COURSES)


def merge_institutions(stored: DataFrame, records: DataFrame, run_ts) -> DataFrame:
    """Merge institution records: NULL ids or names are not written, larger source_order wins."""
    batch = records.where(F.col("university_id").isNotNull()
                          & F.col("university_name").isNotNull())
    return upsert(stored, batch.withColumn("last_updated", run_time(run_ts)), "university_id",
                  ["source_order"], schemas.UNIVERSITIES)


def incoming_with_order(incoming: DataFrame, profiles: DataFrame) -> DataFrame:
    """Incoming records with their source's source_order."""
    return incoming.join(profiles.select("source_name", "source_order"), "source_name", "left")


INCOMING_ORDER = ["run_ts", "run_id", "source_order", "seed_pos", "item_pos", "record_id"]


def merge_incoming(stored: DataFrame, incoming: DataFrame, profiles: DataFrame) -> DataFrame:
    """Merge all incoming records: failed (run, source) batches drop out, newest run wins.

    Each winner's 13 fields replace the stored row, with last_updated its own
    run_ts truncated to the second. Records delivered twice change nothing.
    """
    records = isolate_failed(incoming_with_order(incoming, profiles), ["run_id", "source_name"])
    return upsert(stored, records.withColumn("last_updated", run_time(F.col("run_ts"))),
                  "degree_course_code", INCOMING_ORDER, schemas.DEGREE_COURSES)


def undone_courses(stored: DataFrame, incoming: DataFrame, profiles: DataFrame, run_id: int) -> DataFrame:
    """What taking back one run changes in the merged catalog: one row per code that the run won.

    ``outcome`` is 'other_run' if a record of another run wins then, 'stored' if the stored row
    returns, else 'removed'; ``record_id`` is the record that wins. Both winners of a code, with
    and without the run, come from one aggregation.
    """
    records = isolate_failed(incoming_with_order(incoming, profiles), ["run_id", "source_name"])
    place = F.struct(*INCOMING_ORDER)
    won = records.groupBy("degree_course_code").agg(
        F.max(place).alias("now"), F.max(F.when(F.col("run_id") != run_id, place)).alias("then")) \
        .where(F.col("now.run_id") == run_id)
    before = stored.select("degree_course_code", F.col("last_updated").alias("stored_at"))
    other = F.col("then").isNotNull()
    return won.join(before, "degree_course_code", "left").select(
        "degree_course_code",
        F.when(other, "other_run").when(F.col("stored_at").isNotNull(), "stored").otherwise("removed").alias("outcome"),
        F.col("then.record_id").alias("record_id"),
        F.when(other, run_time(F.col("then.run_ts"))).otherwise(F.col("stored_at")).alias("last_updated"))


def merge_one_run(stored: DataFrame, incoming: DataFrame, profiles: DataFrame, run_id: int,
                  run_ts) -> DataFrame:
    """Merge one run's incoming batch; records without a code are left out."""
    batch = incoming_with_order(incoming.where(F.col("run_id") == F.lit(run_id)), profiles) \
        .where(F.col("degree_course_code").isNotNull()).withColumn("last_updated", run_time(run_ts))
    return upsert(stored, batch, "degree_course_code", INCOMING_ORDER[2:], schemas.DEGREE_COURSES)


# --- runs -----------------------------------------------------------------------

def ingest_universities(spark: SparkSession, inputs_root: str, catalog_root: str,
                        run_dir: str, run_ts: datetime, names=None) -> DataFrame:
    """Institution half of a run; writes the updated universities table to ``run_dir``."""
    profiles = read_table(spark, inputs_root, "site_profiles")
    records = listing.institution_records(listing.select_sources(profiles, names))
    merged = merge_institutions(catalog_scan(spark, catalog_root, "universities"), records, run_ts)
    write_table(merged, run_dir, "universities")
    return read_table(spark, run_dir, "universities")


def ingest_catalog(spark: SparkSession, inputs_root: str, catalog_root: str, run_dir: str,
                   run_ts: datetime, names=None, last_fetch_id: int | None = None) -> DataFrame:
    """The default run. Writes to ``run_dir``: extracted_items, universities, degree_courses,
    rejected_items, run_summary and catalog_statistics; returns degree_courses.

    With ``last_fetch_id`` it is the incremental run over newer fetches only,
    and ``ingest_checkpoint`` records the largest fetch_id read. That bound is taken
    before anything is read, so fetches that arrive during the run are left to the next.
    """
    newest = newest_fetch(spark, inputs_root, last_fetch_id)
    ex = extract(spark, inputs_root, names, last_fetch_id=last_fetch_id, up_to=newest)
    records, rejected = write_extracted(ex, run_dir)
    unis = ingest_universities(spark, inputs_root, catalog_root, run_dir, run_ts, names)
    stored = catalog_scan(spark, catalog_root, "degree_courses")
    write_table(merge_run_courses(stored, ex.sources, records, run_ts), run_dir, "degree_courses")
    write_table(runs.quarantine_rejected_items(ex.sources, rejected, records), run_dir, "rejected_items")
    write_table(runs.source_run_summary(ex.sources, records), run_dir, "run_summary")
    courses = read_table(spark, run_dir, "degree_courses")
    write_table(stats.catalog_statistics(unis, courses), run_dir, "catalog_statistics")
    write_text_file(spark, f"{run_dir}/ingest_checkpoint.json",
                    json.dumps({"last_fetch_id": newest}))
    return courses


def newest_fetch(spark: SparkSession, inputs_root: str, last_fetch_id: int | None) -> int | None:
    """The largest stored fetch_id, or the given one if no fetch is newer."""
    top = read_table(spark, inputs_root, "crawled_pages").agg(F.max("fetch_id")).first()[0]
    return max((x for x in (top, last_fetch_id) if x is not None), default=None)


def read_checkpoint(spark: SparkSession, run_dir: str) -> int | None:
    text = read_text_file(spark, f"{run_dir}/ingest_checkpoint.json")
    return None if text is None else json.loads(text)["last_fetch_id"]


# --- resumable runs ---------------------------------------------------------------

def _manifest_dir(run_dir: str) -> str:
    return f"{run_dir}/committed"


def committed_sources(spark: SparkSession, run_dir: str) -> set[str]:
    """Sources whose batches a stopped run already committed."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(_manifest_dir(run_dir))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return set()
    done: set[str] = set()
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.endswith(".json"):
            text = read_text_file(spark, status.getPath().toString())
            done.update(json.loads(text)["sources"])
    return done


def commit_source_batches(spark: SparkSession, inputs_root: str, run_dir: str,
                          names) -> list[str]:
    """Extract and commit the record batches of some sources of a run.

    The batches are written to a fresh attempt folder; only after that write has
    committed is a manifest naming the sources written (an atomic rename). An
    attempt without a manifest is never read, so a stop during the write leaves
    nothing visible.
    """
    ex = extract(spark, inputs_root, names)
    # One row per source site, so the names of a group are a short list.
    chosen = [r["source_name"] for r in ex.sources.select("source_name").collect()]
    attempt = uuid.uuid4().hex
    out = f"{run_dir}/batches/{attempt}"
    saved = runs.saved_records(ex.sources, ex.records)
    runs.batch_records(saved).write.parquet(out)
    write_text_file(spark, f"{_manifest_dir(run_dir)}/{attempt}.json",
                    json.dumps({"sources": chosen, "batch": out}))
    return chosen


def _committed_batches(spark: SparkSession, run_dir: str) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(_manifest_dir(run_dir))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    batches = []
    for status in fs.listStatus(path):
        if status.getPath().getName().endswith(".json"):
            batches.append(json.loads(read_text_file(spark, status.getPath().toString()))["batch"])
    if not batches:
        return None
    return spark.read.parquet(*batches)


def resume_ingest(spark: SparkSession, inputs_root: str, catalog_root: str, run_dir: str,
                  run_ts: datetime, names=None, group_size: int | None = None) -> DataFrame:
    """Run, or resume, an ingest so the catalog ends as if it had never stopped.

    Sources already committed in ``run_dir`` are skipped; the rest are
    extracted and committed together, or in groups of ``group_size`` sources in
    run order, so a stop loses at most one group's work. Each group scans the
    stored pages again, so groups trade scans for finer progress. Then all
    committed batches are merged at once into the stored catalog and published
    by writing a pointer to the complete table. Re-running after any stop
    converges on the same table.
    """
    profiles = read_table(spark, inputs_root, "site_profiles")
    # One row per source site, so the names of a run are a short list.
    wanted = [r["source_name"] for r in listing.select_sources(profiles, names)
              .orderBy("source_order", "source_name").select("source_name").collect()]
    done = committed_sources(spark, run_dir)
    todo = [n for n in wanted if n not in done]
    step = max(1, group_size or len(todo) or 1)
    for start in range(0, len(todo), step):
        commit_source_batches(spark, inputs_root, run_dir, todo[start:start + step])
    batch = _committed_batches(spark, run_dir)
    stored = catalog_scan(spark, catalog_root, "degree_courses")
    if batch is None:
        merged = stored
    else:
        batch = batch.where(F.col("source_name").isin(wanted)).withColumn("last_updated", run_time(run_ts))
        merged = upsert(stored, batch, "degree_course_code", runs.BATCH_ORDER, schemas.DEGREE_COURSES)
    published = f"{run_dir}/published/{uuid.uuid4().hex}"
    write_table(merged, published, "degree_courses")
    publish_pointer(spark, f"{run_dir}/current", f"{time.time_ns():020d}", published)
    return read_table(spark, published, "degree_courses")


def published_catalog(spark: SparkSession, run_dir: str) -> str | None:
    """The folder of the last complete catalog a resumable run published."""
    return read_pointer(spark, f"{run_dir}/current")


def upsert_incoming_courses(spark: SparkSession, root: str, run_dir: str) -> DataFrame:
    """Merge every incoming record into the stored catalog; writes degree_courses."""
    merged = merge_incoming(catalog_scan(spark, root, "degree_courses"),
                            read_table(spark, root, "incoming_courses"),
                            read_table(spark, root, "site_profiles"))
    write_table(merged, run_dir, "degree_courses")
    return read_table(spark, run_dir, "degree_courses")



# --- SQL stating the merges' results, used to test them --------------------------------------

_UNI_COLS = ", ".join(schemas.INSTITUTION_COLUMNS)
_REC_COLS = ", ".join(schemas.RECORD_COLUMNS)


def _ts(run_ts: datetime) -> str:
    return f"TIMESTAMPTZ '{run_ts.strftime('%Y-%m-%d %H:%M:%S')}+00'"


def upsert_universities_sql(run_ts: datetime, enabled_only: bool = False) -> str:
    """Stored universities with every profile's institution record merged in."""
    where = " AND enabled" if enabled_only else ""
    return f"""
WITH won AS (
  SELECT * FROM site_profiles
  WHERE university_id IS NOT NULL AND university_name IS NOT NULL{where}
  QUALIFY row_number() OVER (PARTITION BY university_id ORDER BY source_order DESC) = 1
)
SELECT {_UNI_COLS}, last_updated FROM universities
WHERE university_id NOT IN (SELECT university_id FROM won)
UNION ALL
SELECT {_UNI_COLS}, {_ts(run_ts)} AS last_updated FROM won
"""


def upsert_courses_sql(run_ts: datetime) -> str:
    """Stored courses with the latest run's batch merged in."""
    return f"""
WITH one AS (SELECT DISTINCT * FROM incoming_courses),
run AS (SELECT arg_max(run_id, (run_ts, run_id)) AS rid FROM one),
b AS (
  SELECT o.*, p.source_order FROM one o LEFT JOIN site_profiles p USING (source_name)
  WHERE o.run_id = (SELECT rid FROM run) AND o.degree_course_code IS NOT NULL
),
won AS (
  SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY degree_course_code
    ORDER BY source_order DESC NULLS LAST, seed_pos DESC, item_pos DESC, record_id DESC) = 1
)
SELECT {_REC_COLS}, last_updated FROM degree_courses
WHERE degree_course_code NOT IN (SELECT degree_course_code FROM won)
UNION ALL
SELECT {_REC_COLS}, {_ts(run_ts)} AS last_updated FROM won
"""


UPSERT_INCOMING_COURSES_SQL = f"""
WITH one AS (SELECT DISTINCT * FROM incoming_courses),
failed AS (
  SELECT DISTINCT run_id, source_name FROM one
  WHERE degree_course_code IS NULL OR degree_course_name IS NULL
),
ok AS (
  SELECT o.*, p.source_order FROM one o LEFT JOIN site_profiles p USING (source_name)
  WHERE NOT EXISTS (SELECT 1 FROM failed f WHERE f.run_id = o.run_id
                                             AND f.source_name = o.source_name)
),
won AS (
  SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY degree_course_code
    ORDER BY run_ts DESC, run_id DESC, source_order DESC NULLS LAST, seed_pos DESC,
             item_pos DESC, record_id DESC) = 1
)
SELECT {_REC_COLS}, last_updated FROM degree_courses
WHERE degree_course_code NOT IN (SELECT degree_course_code FROM won)
UNION ALL
SELECT {_REC_COLS}, date_trunc('second', run_ts) AS last_updated FROM won
"""
