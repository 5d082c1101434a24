"""Fitting batches to tables and merging them into keyed Parquet tables.

Plain Parquet has no MERGE, so an upsert aggregates the stored rows and the
batch by key. Winners are picked with ``max_by`` over an explicit order, which
aggregates partially on the map side, so a key repeated very often never gathers
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow import schemas
from campusflow.session import ship_package
from campusflow.sources.tables import ensure_checkpoint_dir


def run_time(run_ts: datetime | str | Column) -> Column:
    """The run's write time: ``run_ts`` truncated to the whole second."""
    c = run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast("timestamp")
    return F.date_trunc("second", c)


def conform_batch(batch: DataFrame, schema: T.StructType,
                  required: Sequence[str] | None = None) -> DataFrame:
    """Fit a batch to a table's columns and types.

    Required columns must exist (an error names the missing ones); optional
    columns that are absent become NULL; extra columns are dropped. Values are
    only cast, never changed.
    """
    names = [f.name for f in schema.fields]
    required = names if required is None else list(required)
    missing = [c for c in required if c not in batch.columns]
    if missing:
        raise ValueError(f"batch lacks required field(s): {', '.join(missing)}")
    return batch.select([
        (F.col(f.name) if f.name in batch.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def conform_courses(batch: DataFrame) -> DataFrame:
    """A course batch as the 13 record columns of degree_courses."""
    record = T.StructType([f for f in schemas.DEGREE_COURSES.fields if f.name != "last_updated"])
    return conform_batch(batch, record)


def conform_universities(batch: DataFrame) -> DataFrame:
    """A university batch as the nine institution columns; contact and rankings optional."""
    record = T.StructType([f for f in schemas.UNIVERSITIES.fields if f.name != "last_updated"])
    return conform_batch(batch, record, schemas.UNIVERSITY_REQUIRED)


def failed_batches(records: DataFrame, batch_cols: Sequence[str],
                   not_null: Sequence[str]) -> DataFrame:
    """Batch keys with at least one record breaking a not-null rule."""
    broken = F.lit(False)
    for c in not_null:
        broken = broken | F.col(c).isNull()
    return records.where(broken).select(*batch_cols).distinct()


def isolate_failed(records: DataFrame, batch_cols: Sequence[str],
                   not_null: Sequence[str] = ("degree_course_code", "degree_course_name")
                   ) -> DataFrame:
    """Drop every record of a batch that has any record breaking the not-null rules."""
    bad = failed_batches(records, batch_cols, not_null)
    return records.join(bad, list(batch_cols), "left_anti")


def upsert(stored: DataFrame, batch: DataFrame, key: str, order: Sequence[str],
           schema: T.StructType) -> DataFrame:
    """Insert or wholly replace rows by key; stored rows absent from the batch stay.

    Of the batch's rows for a key the greatest in ``order`` wins (NULLs sort lowest). Both tables
    are read once and meet in one aggregation by key, where any batch row beats the stored one.
    """
    names = [f.name for f in schema.fields if f.name != key]
    rows = stored.select(key, F.struct(*names).alias("row"), F.lit(False).alias("_new")).unionByName(
        batch.select(key, F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name != key])
                     .alias("row"), F.lit(True).alias("_new"), *[F.col(c).alias(f"_by_{c}") for c in order]),
        allowMissingColumns=True)
    won = rows.groupBy(key).agg(F.max_by("row", F.struct("_new", *[f"_by_{c}" for c in order])).alias("row"))
    return won.select(*[key if f.name == key else F.col(f"row.{f.name}") for f in schema.fields])


def dense_sequence(df: DataFrame, order: Sequence[str], name: str = "seq") -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` without gaps, without a single-task window.

    Rows are range-partitioned on the order and sorted within partitions; each
    partition numbers its rows locally, and a tiny table of partition sizes gives
    each partition its offset. ``order`` must be unique per row. The partition
    count is fixed so adaptive execution keeps the range partitions as they are.
    """
    ship_package(df.sparkSession)
    ensure_checkpoint_dir(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    local_schema = T.StructType(ordered.schema.fields + [
        T.StructField("_part", T.IntegerType(), False),
        T.StructField("_local", T.LongType(), False),
    ])

    def number(batches):
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        seen = 0
        for b in batches:
            n = b.num_rows
            yield pa.RecordBatch.from_arrays(
                list(b.columns) + [pa.array([part] * n, pa.int32()),
                                   pa.array(range(seen, seen + n), pa.int64())],
                names=list(b.schema.names) + ["_part", "_local"],
            )
            seen += n

    # Range bounds are sampled from the input, so two evaluations could split it
    # differently; checkpointing fixes one split for the sizes and the rows.
    local = ordered.mapInArrow(number, local_schema).checkpoint()
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(_all_parts_window()) - F.col("_n")).alias("_offset"),
    )
    return local.join(F.broadcast(offsets), "_part") \
        .withColumn(name, F.col("_offset") + F.col("_local")) \
        .drop("_part", "_local", "_offset")


def _all_parts_window():
    from pyspark.sql import Window
    # One row per partition of the job, so a single ordered window is small.
    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)


ISOLATE_FAILED_SOURCES_SQL = """
WITH one AS (SELECT DISTINCT * FROM incoming_courses),
failed AS (
  SELECT DISTINCT run_id, source_name FROM one
  WHERE degree_course_code IS NULL OR degree_course_name IS NULL
)
SELECT record_id, run_id, source_name FROM one o
WHERE NOT EXISTS (SELECT 1 FROM failed f WHERE f.run_id = o.run_id
                                           AND f.source_name = o.source_name)
"""

CONFORM_BATCH_SQL = "SELECT " + ", ".join(schemas.RECORD_COLUMNS) + " FROM incoming_courses"
