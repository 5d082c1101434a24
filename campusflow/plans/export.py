"""Exports, catalog reset, and the whole command-line run.

Exports are written by the executors, one folder of part files per dataset,
under ``<root>/<format>/<yyyyMMdd_HHmmss>``; one export time is shared by all
formats of a run. Rows are counted as they are written.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow import schemas
from campusflow.operators import stats
from campusflow.plans import ingest
from campusflow.sources.tables import catalog_scan, read_table, write_table, write_text_file

# Export dataset names and the catalog tables they hold.
DATASETS = {
    "universities": "universities",
    "courses": "degree_courses",
    "modules": "learning_modules",
    "requirements": "admission_requirements",
}

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def stamp(run_ts: datetime) -> str:
    """Folder name of a run's exports: its run time as yyyyMMdd_HHmmss."""
    return run_ts.strftime("%Y%m%d_%H%M%S")


def _write(tables: dict[str, DataFrame], folder: str, run_ts: datetime,
           save: Callable[[DataFrameWriter, str], None]) -> DataFrame:
    """Write each dataset to its folder; returns their row counts, taken as the rows are written."""
    rows = []
    for name, df in tables.items():
        counted = Observation(name)
        save(df.observe(counted, F.count(F.lit(1)).alias("rows")).write, f"{folder}/{name}")
        rows.append((name, counted.get["rows"]))
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(rows, "dataset string, rows long") \
        .withColumn("export_date", F.lit(run_ts).cast("timestamp"))


def export_json(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                run_ts: datetime, compression: str = "none") -> DataFrame:
    """JSON Lines per dataset, NULL fields written as null, plus a manifest."""
    folder = f"{root.rstrip('/')}/json/{stamp(run_ts)}"
    counts = _write(tables, folder, run_ts, lambda writer, path: writer.options(**JSON_OPTIONS).json(path, compression=compression))
    write_text_file(spark, f"{folder}/manifest.json",
                    json.dumps({"export_date": run_ts.isoformat(),
                                "datasets": sorted(tables)}))
    return counts


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def export_csv(spark: SparkSession, tables: dict[str, DataFrame], root: str, run_ts: datetime,
               fmt: str = "csv", compression: str = "none") -> DataFrame:
    """CSV with a header per dataset; quoting as spreadsheets expect, NULL as an empty field."""
    folder = f"{root.rstrip('/')}/{fmt}/{stamp(run_ts)}"
    return _write(tables, folder, run_ts, lambda writer, path: writer.options(**CSV_OPTIONS).csv(path, compression=compression))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true") \
        .option("enforceSchema", "false").csv(path)


def catalog_tables(spark: SparkSession, root: str, names=DATASETS) -> dict[str, DataFrame]:
    return {n: catalog_scan(spark, root, DATASETS[n]) for n in names}


def export_all(spark: SparkSession, tables: dict[str, DataFrame], root: str,
               run_ts: datetime) -> DataFrame:
    """Every format of a run: JSON, the two-table CSV and the all-table CSV.

    The files are compressed with gzip, since a run writes the whole catalog three times as text.
    ``read_json`` and ``read_csv`` read them as they are.
    """
    j = export_json(spark, tables, root, run_ts, "gzip")
    c = export_csv(spark, {k: tables[k] for k in ("universities", "courses")}, root, run_ts, compression="gzip")
    x = export_csv(spark, tables, root, run_ts, fmt="excel", compression="gzip")
    return j.withColumn("format", F.lit("json")) \
        .unionByName(c.withColumn("format", F.lit("csv"))) \
        .unionByName(x.withColumn("format", F.lit("excel")))


def reset_catalog(spark: SparkSession, catalog_root: str, out_root: str,
                  run_ts: datetime) -> DataFrame:
    """Back up the four tables under ``backup_<stamp>`` and start an empty catalog.

    The stored tables are copied, never moved, so the catalog that was read
    stays intact; the new, empty catalog is written under ``catalog``.
    """
    backup = f"{out_root.rstrip('/')}/backup_{stamp(run_ts)}"
    fresh = f"{out_root.rstrip('/')}/catalog"
    result = None
    for name, (schema, _) in schemas.CATALOG.items():
        write_table(catalog_scan(spark, catalog_root, name), backup, name)
        write_table(spark.createDataFrame([], schema), fresh, name)
        backed = read_table(spark, backup, name).agg(F.count(F.lit(1)).alias("backup_rows")) \
            .withColumn("table_name", F.lit(name))
        now = read_table(spark, fresh, name).agg(F.count(F.lit(1)).alias("current_rows")) \
            .withColumn("table_name", F.lit(name))
        row = backed.join(now, "table_name").select("table_name", "backup_rows", "current_rows")
        result = row if result is None else result.unionByName(row)
    return result


def ingest_export_report(spark: SparkSession, root: str, run_dir: str, export_root: str,
                         run_ts: datetime, names=None) -> DataFrame:
    """Ingest, export the updated catalog in every format, then report statistics."""
    ingest.ingest_catalog(spark, root, root, run_dir, run_ts, names)
    tables = {
        "universities": read_table(spark, run_dir, "universities"),
        "courses": read_table(spark, run_dir, "degree_courses"),
        "modules": catalog_scan(spark, root, "learning_modules"),
        "requirements": catalog_scan(spark, root, "admission_requirements"),
    }
    export_all(spark, tables, export_root, run_ts)
    return stats.catalog_statistics(tables["universities"], tables["courses"])
