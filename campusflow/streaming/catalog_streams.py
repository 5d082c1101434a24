"""Structured Streaming jobs over the fetch log and the incoming record feed.

Each job takes a streaming DataFrame (any source: files, a message bus) plus a
checkpoint folder and an output folder on shared storage. The checkpoint makes
a restart resume where the last committed micro-batch ended. Every
micro-batch writes into a fresh attempt folder and then commits it by
publishing a pointer under its batch id; a replayed batch that was already
committed is skipped, and an attempt that never committed is never read. No
output is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from campusflow import schemas
from campusflow.operators import items as it
from campusflow.operators import listing
from campusflow.operators.merge import failed_batches, run_time, upsert
from campusflow.plans import ingest
from campusflow.sources.tables import path_exists, publish_pointer, read_text_file

LATE_LIMIT = "72 hours"


# --- commits of micro-batch outputs -------------------------------------------------------------

def _key(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _is_committed(spark: SparkSession, out: str, batch_id: int) -> bool:
    return path_exists(spark, f"{out}/committed/{_key(batch_id)}")


def _new_attempt(out: str, batch_id: int) -> str:
    return f"{out}/attempts/{_key(batch_id)}-{uuid.uuid4().hex}"


def _commit(spark: SparkSession, out: str, batch_id: int, attempt: str) -> None:
    publish_pointer(spark, f"{out}/committed", _key(batch_id), attempt)


def committed_attempts(spark: SparkSession, out: str) -> list[tuple[int, str]]:
    """(batch id, attempt folder) of every committed micro-batch, in batch order."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{out}/committed")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if ".tmp-" in name:
            continue
        found.append((int(name), read_text_file(spark, st.getPath().toString())))
    return sorted(found)


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])


def _write_part(df: DataFrame, attempt: str, part: str, batch_id: int) -> None:
    """Write one dataset of an attempt, each row tagged with the attempt's batch id."""
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(f"{attempt}/{part}")


def _read_committed(spark: SparkSession, out: str, part: str,
                    schema: T.StructType) -> DataFrame | None:
    """One dataset of every committed attempt, read in one scan, with its batch_id column."""
    paths = [f"{attempt}/{part}" for _, attempt in committed_attempts(spark, out)]
    if not paths:
        return None
    return spark.read.schema(_with_batch(schema)).parquet(*paths)


def _start(records: DataFrame, checkpoint: str, write, available_now: bool,
           mode: str = "append") -> StreamingQuery:
    writer = records.writeStream.outputMode(mode).option("checkpointLocation", checkpoint) \
        .foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to consume its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- fetch counts per hour ------------------------------------------------------------

HOURLY = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetches", T.LongType()),
])


def fetch_status_by_hour(fetches: DataFrame, checkpoint: str, out: str,
                         available_now: bool = True) -> StreamingQuery:
    """Count distinct fetches per UTC hour of fetched_at and status.

    Redelivered rows are dropped by fetch_id within the watermark; fetches up
    to 72 hours behind the latest seen still count in their own hour. Each
    micro-batch commits the windows it changed; a window's last committed row
    is its count, and windows behind the watermark are final and leave the state.
    """
    spark = fetches.sparkSession
    counts = (
        fetches.select("fetch_id", "fetched_at", "http_status")
        .withWatermark("fetched_at", LATE_LIMIT)
        .dropDuplicatesWithinWatermark(["fetch_id"])
        .groupBy(F.window("fetched_at", "1 hour"), "http_status")
        .agg(F.count(F.lit(1)).alias("fetches"))
        .select(F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"), "http_status", "fetches")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        if _is_committed(spark, out, batch_id):
            return
        attempt = _new_attempt(out, batch_id)
        _write_part(batch, attempt, "windows", batch_id)
        _commit(spark, out, batch_id, attempt)

    return _start(counts, checkpoint, write, available_now, mode="update")


def read_fetch_status_by_hour(spark: SparkSession, out: str) -> DataFrame:
    rows = _read_committed(spark, out, "windows", HOURLY)
    if rows is None:
        return spark.createDataFrame([], HOURLY)
    won = rows.groupBy("window_start", "http_status").agg(
        F.max_by(F.struct("window_end", "fetches"), F.col("batch_id")).alias("w"))
    return won.select("window_start", "w.window_end", "http_status", "w.fetches")


# --- incoming records merged into the catalog ------------------------------------------------

BEST = T.StructType(schemas.INCOMING_COURSES.fields + [T.StructField("source_order", T.IntegerType())])
FAILED = T.StructType([f for f in schemas.INCOMING_COURSES.fields if f.name in ("run_id", "source_name")])


def upsert_incoming_stream(spark: SparkSession, records: DataFrame, stored: DataFrame,
                           profiles: DataFrame, checkpoint: str, out: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the course catalog merged with a stream of incoming records.

    A late NULL record can fail a whole (run, source) batch whose other records came long before.
    So each micro-batch commits its winning record per code and (run, source) batch, and the
    batches that it saw fail. The order of records is total: whatever order they arrive in, the
    winner of a code is the greatest committed record of the batches that did not fail, and a
    redelivered record changes nothing. A micro-batch reads and writes only its own records; the
    ``stored`` catalog stays as it is, and ``catalog_of`` lays the winners over it.
    """
    orders = profiles.select("source_name", "source_order")

    def write(batch: DataFrame, batch_id: int) -> None:
        if _is_committed(spark, out, batch_id):
            return
        attempt = _new_attempt(out, batch_id)
        keys = ["degree_course_code", "run_id", "source_name"]
        best = batch.where(F.col("degree_course_code").isNotNull()).join(orders, "source_name", "left") \
            .groupBy(*keys).agg(F.max_by(F.struct(*[c for c in BEST.names if c not in keys]),
                                         F.struct(*ingest.INCOMING_ORDER)).alias("w"))
        _write_part(best.select(*keys, "w.*").select(*BEST.names), attempt, "best", batch_id)
        _write_part(failed_batches(batch, FAILED.names, ["degree_course_code", "degree_course_name"]),
                    attempt, "failed", batch_id)
        _commit(spark, out, batch_id, attempt)

    return _start(records, checkpoint, write, available_now)


def catalog_of(spark: SparkSession, stored: DataFrame, out: str,
               schema: T.StructType = schemas.DEGREE_COURSES) -> DataFrame:
    """The catalog as merged so far: stored rows, replaced by the winning record of their code.

    A ``schema`` with fewer columns, the code among them, spares merging the others.
    """
    best = _read_committed(spark, out, "best", BEST)
    if best is None:
        return stored
    failed = _read_committed(spark, out, "failed", FAILED).select(*FAILED.names).distinct()
    records = best.join(failed, FAILED.names, "left_anti")
    return upsert(stored, records.withColumn("last_updated", run_time(F.col("run_ts"))),
                  "degree_course_code", ingest.INCOMING_ORDER, schema)


def courses_by_area_of(spark: SparkSession, stored: DataFrame, out: str) -> DataFrame:
    """Per-area counts of the catalog as of the last committed micro-batch."""
    schema = T.StructType([f for f in schemas.DEGREE_COURSES.fields if f.name in ("degree_course_code", "course_area")])
    return catalog_of(spark, stored, out, schema).groupBy("course_area") \
        .agg(F.count(F.lit(1)).alias("course_count"))


# --- listing fetches merged into the catalog ------------------------------------------------

PAGE_ORDER = ["fetched_at", "fetch_id", "item_pos"]
BEST_COLUMNS = schemas.RECORD_COLUMNS + ["fetched_at", "fetch_id", "item_pos"]


def ingest_pages_stream(spark: SparkSession, fetches: DataFrame, sources: DataFrame,
                        seeds: DataFrame, checkpoint: str, out: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the catalog merged with every usable listing fetch as it arrives.

    Each fetch is extracted as its seed's page. Per code the record of the
    greatest (fetched_at, fetch_id, item_pos) wins; that order is total, so each
    micro-batch commits only its own winners, and the winner over all committed
    batches is a max, whatever order fetches arrive in: a late fetch never
    displaces a later one, and a redelivered fetch changes nothing. A fetch with
    any record missing its name or code contributes nothing.
    """
    seed_list = listing.seed_urls(sources, seeds)

    def write(batch: DataFrame, batch_id: int) -> None:
        if _is_committed(spark, out, batch_id):
            return
        fetched = listing.fetches_of_seeds(seed_list, batch)
        records = it.course_records(it.valid_items(it.checked_items(
            it.listing_items(fetched, sources, capped=True))))
        broken = records.where(F.col("degree_course_code").isNull()
                               | F.col("degree_course_name").isNull()).select("fetch_id").distinct()
        ok = records.join(broken, "fetch_id", "left_anti").select(*BEST_COLUMNS)
        best = ok.groupBy("degree_course_code").agg(
            F.max_by(F.struct(*[c for c in BEST_COLUMNS if c != "degree_course_code"]),
                     F.struct(*PAGE_ORDER)).alias("w")
        ).select("degree_course_code", "w.*")
        attempt = _new_attempt(out, batch_id)
        _write_part(best, attempt, "best", batch_id)
        _commit(spark, out, batch_id, attempt)

    return _start(fetches, checkpoint, write, available_now)


def catalog_from_pages(spark: SparkSession, stored: DataFrame, out: str) -> DataFrame:
    """The stored catalog with the stream's best record per code applied."""
    paths = [f"{attempt}/best" for _, attempt in committed_attempts(spark, out)]
    if not paths:
        return stored
    best = spark.read.parquet(*paths).withColumn("last_updated", run_time(F.col("fetched_at")))
    return upsert(stored, best, "degree_course_code", PAGE_ORDER, schemas.DEGREE_COURSES)
