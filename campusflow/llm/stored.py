"""Writing an intermediate table to the cluster's shared folder and reading it back."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from campusflow.sources.tables import delete_output_dir, new_output_dir

_open: list[list[str]] = []


def stored(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write `df` under the shared work folder and return the written table.

    Later steps read the files, so a lost executor costs only its own tasks and the
    plan before this point never runs twice. With `keep`, the table outlives
    `intermediate_tables`. It has at most four files for each core, however many
    partitions `df` has: every file costs time and, on some stores, a process.
    """
    path = new_output_dir(df.sparkSession, name)
    if _open and not keep:
        _open[-1].append(path)
    df.coalesce(4 * df.sparkSession.sparkContext.defaultParallelism).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that `stored` writes within the block when it ends."""
    _open.append([])
    try:
        yield
    finally:
        for path in _open.pop():
            delete_output_dir(spark, path)
