"""Reading and writing tables with their fixed schemas.

A *table root* is a folder holding one Parquet dataset per table, named
``<table>.parquet``. Inputs and catalog tables share this layout, so a catalog
written by one run is the stored catalog of the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file atomically: write a private file, then rename it.

    An existing file is never replaced; writing to a taken path is an error.
    """
    fs, jpath = _fs_and_path(spark, path)
    if fs.exists(jpath):
        raise FileExistsError(path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, jpath):
        raise FileExistsError(path)


def publish_pointer(spark: SparkSession, folder: str, key: str, text: str) -> None:
    """Publish a new value under an ordered key; the largest key is the current value.

    Pointers are append-only, so publishing never deletes anything; publishing
    the same key again (a replayed attempt) keeps the value already there.
    """
    fs, jpath = _fs_and_path(spark, f"{folder}/{key}")
    if fs.exists(jpath):
        return
    write_text_file(spark, f"{folder}/{key}", text)


def read_pointer(spark: SparkSession, folder: str) -> str | None:
    """The value published under the largest key in ``folder``, if any."""
    fs, jpath = _fs_and_path(spark, folder)
    if not fs.exists(jpath):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(jpath)]
    names = sorted(n for n in names if ".tmp-" not in n)
    return read_text_file(spark, f"{folder}/{names[-1]}") if names else None


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def conform_to_schema(df: DataFrame, schema: T.StructType, what: str = "table") -> DataFrame:
    """Select the schema's columns in order with its types; a missing column is an error."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its fixed schema.

    Columns are checked against the stored schema (a missing column raises) and
    then selected and cast, so Catalyst still prunes columns and pushes filters
    into the scan.
    """
    schema = schema or schemas.ALL_TABLES[name]
    df = spark.read.parquet(table_path(root, name))
    return conform_to_schema(df, schema, what=name)


def catalog_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a catalog table; a table that was never written reads as empty."""
    schema, _ = schemas.CATALOG[name]
    if not path_exists(spark, table_path(root, name)):
        return spark.createDataFrame([], schema)
    return read_table(spark, root, name, schema)


def write_table(df: DataFrame, root: str, name: str, mode: str = "errorifexists") -> str:
    """Write a DataFrame as ``<root>/<name>.parquet``; returns the path.

    The default refuses to overwrite, so a plan never replaces a path it reads.
    """
    path = table_path(root, name)
    df.write.mode(mode).parquet(path)
    return path


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their output"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint()`` write to the session's shared checkpoint folder.

    The folder is the one the session names in ``spark.checkpoint.dir``; it is
    applied to the Spark context when the context has none yet.
    """
    if spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        return
    spark.sparkContext.setCheckpointDir(work_root(spark))


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared work root for one run of a job."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def delete_output_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run got from ``new_output_dir``."""
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)


CATALOG_SCAN_SQL = "SELECT * FROM degree_courses"
