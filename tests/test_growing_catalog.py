"""Jobs on a growing catalog: what they shuffle, write and commit stays in proportion to their input."""

from __future__ import annotations

from pyspark.sql import functions as F

from campusflow import schemas
from campusflow.operators import learn, search
from campusflow.plans import export, jobs
from campusflow.sources.tables import catalog_scan, new_output_dir, read_table
from campusflow.streaming import catalog_streams as cs


def test_words_are_counted_where_their_texts_were_brought_together(spark, odd):
    words = search.course_words(*(catalog_scan(spark, odd, t) for t in (
        "degree_courses", "universities", "admission_requirements")))
    plan = words._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Generate")]


def test_a_micro_batch_commits_only_its_own_records(spark, odd):
    run = new_output_dir(spark, "own_records")
    incoming = read_table(spark, odd, "incoming_courses").where("degree_course_code is not null")
    middle = incoming.approxQuantile("record_id", [0.5], 0.0)[0]
    parts = [incoming.where(F.col("record_id") <= middle), incoming.where(F.col("record_id") > middle)]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{run}/in")
        stream = spark.readStream.schema(schemas.INCOMING_COURSES).parquet(f"{run}/in")
        cs.run_to_end(cs.upsert_incoming_stream(
            spark, stream, catalog_scan(spark, odd, "degree_courses"), read_table(spark, odd, "site_profiles"),
            f"{run}/checkpoint", f"{run}/out"))
    attempts = [path for _, path in cs.committed_attempts(spark, f"{run}/out")]
    assert len(attempts) == 2
    for part, path in zip(parts, attempts, strict=True):
        own = {r[0] for r in part.select("degree_course_code").collect()}
        held = {r[0] for r in spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true")
                .parquet(path).select("degree_course_code").collect()} - {None}
        assert held == own


def test_a_run_exports_compressed_text_that_reads_back(spark, odd):
    run = new_output_dir(spark, "compressed_exports")
    tables = export.catalog_tables(spark, odd)
    export.export_all(spark, tables, run, jobs.RUN_TS)
    stamp = export.stamp(jobs.RUN_TS)
    for name, table in export.DATASETS.items():
        path = f"{run}/json/{stamp}/{name}"
        assert all(f.endswith(".gz") for f in spark.read.text(path).inputFiles())
        back = export.read_json(spark, path, schemas.CATALOG[table][0])
        assert back.exceptAll(tables[name]).isEmpty() and tables[name].exceptAll(back).isEmpty()
        assert export.read_csv(spark, f"{run}/excel/{stamp}/{name}", schemas.CATALOG[table][0]).count() == tables[name].count()


def test_training_reads_a_one_file_catalog_on_all_cores(spark, odd):
    rows = learn._spread(catalog_scan(spark, odd, "degree_courses").coalesce(1))
    assert rows.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
