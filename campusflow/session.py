"""A SparkSession configured the way the jobs expect.

On a cluster the session comes from the platform; these settings are what the
jobs rely on: UTC session time, ANSI mode, adaptive execution with skew
handling, and the Python package shipped to the executors.
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def ship_package(spark: SparkSession) -> None:
    """Make the campusflow package importable in Python workers on other hosts."""
    here = os.path.dirname(os.path.abspath(__file__))
    marker = "spark.campusflow.shipped"
    if spark.conf.get(marker, "false") == "true":
        return
    staging = tempfile.mkdtemp(prefix="campusflow-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "campusflow"), "zip",
                                  root_dir=os.path.dirname(here), base_dir="campusflow")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(marker, "true")


def local_session(cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app: str = "campusflow") -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in JOB_SETTINGS.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions)) \
        .config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    # spark.checkpoint.dir is fixed when the session starts; a folder given here
    # is used only when the session names none.
    has_dir = spark.conf.get("spark.checkpoint.dir", None) \
        or spark.sparkContext._jsc.sc().getCheckpointDir().isDefined()
    if checkpoint_dir and not has_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
