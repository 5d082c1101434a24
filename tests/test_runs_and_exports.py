"""Laws of the runs, resumable and incremental ingest, exports and catalog reset."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from campusflow import schemas
from campusflow.operators import listing
from campusflow.operators.merge import conform_courses
from campusflow.plans import export, ingest
from campusflow.sources.tables import catalog_scan, read_table

from sqlcheck import data_dir
from sqlcheck import rows_of

RUN_TS = datetime(2026, 1, 2, tzinfo=timezone.utc)


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def small() -> str:
    return data_dir("sf0.001")


def same(a, b) -> bool:
    return rows_of(a.toPandas()) == rows_of(b.toPandas())


@pytest.fixture(scope="module")
def first_run(spark, small):
    run = fresh()
    return run, ingest.ingest_catalog(spark, small, small, run, RUN_TS)


def test_ingest_is_repeatable_and_never_loses_rows(spark, small, first_run):
    run, out = first_run
    again = ingest.ingest_catalog(spark, small, small, fresh(), RUN_TS)
    assert same(out, again)
    stored = catalog_scan(spark, small, "degree_courses").count()
    assert out.count() >= stored
    assert out.select("degree_course_code").distinct().count() == out.count()
    for name in ("universities", "rejected_items", "run_summary", "catalog_statistics"):
        assert os.path.isdir(os.path.join(run, f"{name}.parquet"))


def test_ingest_replaces_batch_codes_and_keeps_the_rest(spark, small, first_run):
    _, out = first_run
    stored = catalog_scan(spark, small, "degree_courses")
    ex = ingest.extract(spark, small)
    batch_codes = ex.records.select("degree_course_code").distinct()
    untouched = stored.join(batch_codes, "degree_course_code", "left_anti")
    assert same(untouched, out.join(batch_codes, "degree_course_code", "left_anti"))
    saved = ex.records.join(
        ex.sources.where(F.col("university_name").isNull()).select("source_name"),
        "source_name", "left_anti").select("degree_course_code").distinct()
    assert out.join(saved, "degree_course_code", "left_semi") \
        .where(F.col("last_updated") != F.lit(RUN_TS)).count() == 0


def test_resumed_run_equals_an_unstopped_run(spark, small, first_run):
    _, out = first_run
    run = fresh()
    names = [r.source_name for r in listing.select_sources(
        read_table(spark, small, "site_profiles")).orderBy("source_order").collect()]
    # A stop after some sources were committed, and a half-written attempt that never
    # published its manifest.
    ingest.commit_source_batches(spark, small, run, names[: len(names) // 2])
    spark.range(3).write.parquet(os.path.join(run, "batches", "half-written"))
    resumed = ingest.resume_ingest(spark, small, small, run, RUN_TS)
    assert same(out, resumed)
    assert ingest.published_catalog(spark, run) is not None
    # Resuming again after completion changes nothing.
    assert same(out, ingest.resume_ingest(spark, small, small, run, RUN_TS))


def test_resume_in_groups_equals_one_pass(spark, small, first_run):
    _, out = first_run
    assert same(out, ingest.resume_ingest(spark, small, small, fresh(), RUN_TS, group_size=5))


def test_incremental_run_with_its_checkpoint_changes_nothing(spark, small):
    run = fresh()
    first = ingest.ingest_catalog(spark, small, small, run, RUN_TS, last_fetch_id=-1)
    checkpoint = ingest.read_checkpoint(spark, run)
    assert checkpoint == read_table(spark, small, "crawled_pages").agg(F.max("fetch_id")).first()[0]
    second_dir = fresh()
    second = ingest.ingest_catalog(spark, small, run, second_dir, RUN_TS,
                                   last_fetch_id=checkpoint)
    assert same(first, second)


def test_conform_batch_names_missing_fields(spark, small):
    incoming = read_table(spark, small, "incoming_courses").drop("tuition_fees")
    with pytest.raises(ValueError, match="tuition_fees"):
        conform_courses(incoming)


def test_unwritten_table_reads_empty_and_missing_column_fails(spark, small):
    empty = catalog_scan(spark, fresh(), "learning_modules")
    assert empty.count() == 0 and empty.schema == schemas.LEARNING_MODULES
    broken = fresh()
    read_table(spark, small, "degree_courses").drop("course_area") \
        .write.parquet(os.path.join(broken, "degree_courses.parquet"))
    with pytest.raises(ValueError, match="course_area"):
        catalog_scan(spark, broken, "degree_courses")


def test_select_sources_list_semantics(spark, small):
    profiles = read_table(spark, small, "site_profiles")
    disabled = profiles.where(~F.col("enabled")).first().source_name
    picked = listing.select_sources(profiles, [disabled, disabled, "no-such-site"])
    assert [r.source_name for r in picked.collect()] == [disabled]
    assert listing.select_sources(profiles, []).count() == 0
    assert listing.select_sources(profiles, "all").count() == \
        profiles.where(F.col("enabled")).count()


# --- exports ----------------------------------------------------------------------------

def _with_nulls_for_empty(df):
    return df.select([F.when(F.col(f.name) == "", None).otherwise(F.col(f.name)).alias(f.name)
                      if f.dataType.typeName() == "string" else F.col(f.name)
                      for f in df.schema.fields])


def test_exports_round_trip(spark, small):
    root = fresh()
    tables = export.catalog_tables(spark, small)
    # A made-up row with a comma, a quote, a line break, spaces and a euro sign.
    odd = spark.createDataFrame([(
        "ZZ_ODD_1", ' "Odd", course\nname ', "English", 3, "Other", "Open", "2025/2026", None,
        "In-person", "€1,000", "https://z.example", "https://z.example/c", "ZZ",
        RUN_TS)], schemas.DEGREE_COURSES)
    tables["courses"] = tables["courses"].unionByName(odd)
    j = export.export_json(spark, tables, root, RUN_TS)
    c = export.export_csv(spark, {k: tables[k] for k in ("universities", "courses")}, root, RUN_TS)
    x = export.export_csv(spark, tables, root, RUN_TS, fmt="excel")
    stamp = export.stamp(RUN_TS)
    for name, df in tables.items():
        schema = df.schema
        back = export.read_json(spark, os.path.join(root, "json", stamp, name), schema)
        assert same(df, back), name
        back = export.read_csv(spark, os.path.join(root, "excel", stamp, name), schema)
        assert same(_with_nulls_for_empty(df), back), name
    assert os.path.exists(os.path.join(root, "json", stamp, "manifest.json"))
    counts = {r.dataset: r.rows for r in j.collect()}
    assert counts == {k: v.count() for k, v in tables.items()}
    assert {r.dataset for r in c.collect()} == {"universities", "courses"}
    assert {r.dataset for r in x.collect()} == set(tables)


def test_reset_keeps_a_backup_and_starts_empty(spark, small):
    out = fresh()
    rows = {r.table_name: (r.backup_rows, r.current_rows)
            for r in export.reset_catalog(spark, small, out, RUN_TS).collect()}
    for name in schemas.CATALOG:
        assert rows[name] == (catalog_scan(spark, small, name).count(), 0)
        backup = read_table(spark, os.path.join(out, f"backup_{export.stamp(RUN_TS)}"), name)
        assert same(backup, catalog_scan(spark, small, name))
        assert catalog_scan(spark, os.path.join(out, "catalog"), name).count() == 0
