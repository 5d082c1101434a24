"""Ordered scans that split hot keys: change detection along a sort order.

A window partitioned by key orders each key's rows in one task, so a key
holding a large share of the rows becomes one long task. Here rows are
range-partitioned on (key, order) instead, which splits a hot key over many
partitions; each partition is scanned in order, and the first row of each
partition is compared with the last row of the nearest earlier partition,
taken from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.session import ship_package
from campusflow.sources.tables import ensure_checkpoint_dir


def mark_changes(df: DataFrame, key: str, order: Sequence[str], value: str,
                 flag: str = "is_start") -> DataFrame:
    """Add ``flag``: true on a key's first row and wherever ``value`` differs from
    the previous row of the same key in ``order``. ``value`` must be non-NULL."""
    ship_package(df.sparkSession)
    ensure_checkpoint_dir(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, key, *order).sortWithinPartitions(key, *order)
    schema = T.StructType(ordered.schema.fields + [
        T.StructField("_part", T.IntegerType()),
        T.StructField("_idx", T.LongType()),
        T.StructField("_local", T.BooleanType()),
    ])

    def scan(batches):
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        seen = 0
        last = None
        for b in batches:
            n = b.num_rows
            if n == 0:
                continue
            k = b.column(key)
            v = b.column(value)
            if n > 1:
                moved = pc.or_(pc.not_equal(k.slice(1), k.slice(0, n - 1)),
                               pc.not_equal(v.slice(1), v.slice(0, n - 1)))
                rest = moved.to_pylist()
            else:
                rest = []
            if last is None:
                first = False
            else:
                first = last[0] != k[0].as_py() or last[1] != v[0].as_py()
            local = pa.array([first] + rest, pa.bool_())
            yield pa.RecordBatch.from_arrays(
                list(b.columns) + [pa.array([part] * n, pa.int32()),
                                   pa.array(range(seen, seen + n), pa.int64()), local],
                names=list(b.schema.names) + ["_part", "_idx", "_local"])
            last = (k[n - 1].as_py(), v[n - 1].as_py())
            seen += n

    # Range bounds are sampled from the input, so two evaluations could split it
    # differently; checkpointing fixes one split for the tail table and the rows.
    local = ordered.mapInArrow(scan, schema).checkpoint()
    tails = local.groupBy("_part").agg(
        F.max_by(F.struct(F.col(key).alias("k"), F.col(value).alias("v")), F.col("_idx"))
        .alias("tail"))
    # One row per partition of the job, so one ordered window over it is small.
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = tails.select("_part", F.last("tail", ignorenulls=True).over(w).alias("prev"))
    joined = local.join(F.broadcast(before), "_part", "left")
    first_row = F.col("_idx") == 0
    starts_here = F.col("prev").isNull() | (F.col("prev.k") != F.col(key)) \
        | (F.col("prev.v") != F.col(value))
    return joined.withColumn(flag, F.when(first_row, starts_here).otherwise(F.col("_local"))) \
        .drop("_part", "_idx", "_local", "prev")
