"""Change history of the catalog: what a merge changes, versions, first sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow import schemas
from campusflow.operators.merge import isolate_failed
from campusflow.operators.ordered import mark_changes

VALUE_COLUMNS = [c for c in schemas.RECORD_COLUMNS if c != "degree_course_code"]


def catalog_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Codes a merge added, and codes whose record columns it changed, with those columns.

    Columns compare null-safely; last_updated is ignored. The result is one row
    per added or updated code; unchanged codes give no row.
    """
    b = before.select("degree_course_code",
                      *[F.col(c).alias(f"b_{c}") for c in VALUE_COLUMNS]) \
        .withColumn("_stored", F.lit(True))
    j = after.select(*schemas.RECORD_COLUMNS).join(b, "degree_course_code", "left")
    differing = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"b_{c}")), F.lit(c)) for c in VALUE_COLUMNS]),
        lambda x: x.isNotNull())
    added = F.col("_stored").isNull()
    all_cols = F.array(*[F.lit(c) for c in schemas.RECORD_COLUMNS])
    out = j.select(
        "degree_course_code",
        F.when(added, F.lit("added")).otherwise(F.lit("updated")).alias("change_type"),
        F.when(added, all_cols).otherwise(differing).alias("changed_columns"))
    return out.where((F.col("change_type") == "added") | (F.size("changed_columns") > 0))


HISTORY_ORDER = ["run_ts", "run_id", "source_order", "seed_pos", "item_pos", "record_id"]


def course_history_scd2(incoming_ordered: DataFrame) -> DataFrame:
    """Version history per course code from the records of batches that did not fail.

    ``incoming_ordered`` holds incoming records once per record_id with their
    source_order. A record starts a new version when any non-key record column
    differs (null-safely, through a digest of the values) from the code's
    previous record. Changes are found by an ordered scan over range partitions,
    so a code repeated very often is split over many tasks; only version starts
    are then numbered and linked per code.
    """
    ok = isolate_failed(incoming_ordered, ["run_id", "source_name"]) \
        .where(F.col("degree_course_code").isNotNull())
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in VALUE_COLUMNS])), 256)
    rows = ok.select("degree_course_code", *HISTORY_ORDER, *VALUE_COLUMNS,
                     digest.alias("_digest"))
    starts = mark_changes(rows, "degree_course_code", HISTORY_ORDER, "_digest") \
        .where(F.col("is_start"))
    wv = Window.partitionBy("degree_course_code").orderBy(*HISTORY_ORDER)
    versions = starts.select(
        "degree_course_code",
        F.row_number().over(wv).cast("bigint").alias("version"),
        *VALUE_COLUMNS,
        F.col("run_ts").alias("valid_from"),
        F.lead("run_ts").over(wv).alias("valid_to"))
    return versions.withColumn("is_current", F.col("valid_to").isNull())


def new_courses_per_run(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Per run: records, distinct codes, and codes it was the first to bring.

    A code's first run is found with one partial aggregation per code, so no
    code's records are gathered together; runs then count their first codes.
    """
    one = incoming.dropDuplicates(["record_id"])
    runs = one.groupBy("run_id").agg(
        F.first("run_ts").alias("run_ts"),
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("degree_course_code").alias("codes"))
    first = one.where(F.col("degree_course_code").isNotNull()).groupBy("degree_course_code") \
        .agg(F.min_by("run_id", F.struct("run_ts", "run_id")).alias("run_id"))
    fresh = first.join(stored.select("degree_course_code"), "degree_course_code", "left_anti") \
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("new_codes"))
    return runs.join(fresh, "run_id", "left").select(
        "run_id", "run_ts", "records", "codes",
        F.coalesce("new_codes", F.lit(0)).cast("bigint").alias("new_codes"))


NEW_COURSES_PER_RUN_SQL = """
WITH one AS (SELECT DISTINCT * FROM incoming_courses),
firsts AS (
  SELECT degree_course_code, arg_min(run_id, (run_ts, run_id)) AS run_id
  FROM one WHERE degree_course_code IS NOT NULL GROUP BY degree_course_code
),
fresh AS (
  SELECT run_id, count(*) AS new_codes FROM firsts
  WHERE degree_course_code NOT IN (SELECT degree_course_code FROM degree_courses)
  GROUP BY run_id
)
SELECT r.run_id, r.run_ts, r.records, r.codes, coalesce(f.new_codes, 0) AS new_codes
FROM (SELECT run_id, any_value(run_ts) AS run_ts, count(DISTINCT record_id) AS records,
             count(DISTINCT degree_course_code) AS codes
      FROM one GROUP BY run_id) r
LEFT JOIN fresh f USING (run_id)
"""


# --- SQL stating the results, used to test them ----------------------------------------------

def _catalog_diff_sql() -> str:
    from campusflow.plans.ingest import UPSERT_INCOMING_COURSES_SQL
    flags = ", ".join(
        f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in VALUE_COLUMNS)
    all_cols = ", ".join(f"'{c}'" for c in schemas.RECORD_COLUMNS)
    return f"""
WITH after AS ({UPSERT_INCOMING_COURSES_SQL}),
j AS (
  SELECT a.degree_course_code, b.degree_course_code IS NULL AS added,
         list_filter([{flags}], lambda v: v IS NOT NULL) AS changed
  FROM after a LEFT JOIN degree_courses b ON b.degree_course_code = a.degree_course_code
)
SELECT degree_course_code, CASE WHEN added THEN 'added' ELSE 'updated' END AS change_type,
       CASE WHEN added THEN [{all_cols}] ELSE changed END AS changed_columns
FROM j WHERE added OR len(changed) > 0
"""


CATALOG_DIFF_SQL = _catalog_diff_sql()

_ORDER = ("run_ts, run_id, source_order NULLS FIRST, seed_pos, item_pos, record_id")
_VALS = ", ".join(VALUE_COLUMNS)
_CHANGED = " OR ".join(f"lag({c}) OVER w IS DISTINCT FROM {c}" for c in VALUE_COLUMNS)

COURSE_HISTORY_SCD2_SQL = f"""
WITH one AS (SELECT DISTINCT * FROM incoming_courses),
failed AS (
  SELECT DISTINCT run_id, source_name FROM one
  WHERE degree_course_code IS NULL OR degree_course_name IS NULL
),
ok AS (
  SELECT o.*, p.source_order FROM one o LEFT JOIN site_profiles p USING (source_name)
  WHERE o.degree_course_code IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM failed f WHERE f.run_id = o.run_id AND f.source_name = o.source_name)
),
marked AS (
  SELECT *, (lag(record_id) OVER w IS NULL) OR {_CHANGED} AS is_start
  FROM ok WINDOW w AS (PARTITION BY degree_course_code ORDER BY {_ORDER})
),
starts AS (SELECT * FROM marked WHERE is_start)
SELECT degree_course_code, row_number() OVER v AS version, {_VALS},
       run_ts AS valid_from, lead(run_ts) OVER v AS valid_to,
       lead(run_ts) OVER v IS NULL AS is_current
FROM starts WINDOW v AS (PARTITION BY degree_course_code ORDER BY {_ORDER})
"""
