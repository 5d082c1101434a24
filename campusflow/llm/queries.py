"""One entry per corpus job: each takes a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm import (
    backoff_lm,
    byte_bpe,
    contamination,
    jaccard_join,
    kd_shards,
    nearest,
    ordinal_quality,
    packing,
    phrases,
    quality_rules,
    warc,
)
from campusflow.sources.tables import table_path


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def document_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Labels as grades: 0 for toxic texts, 1 for others of low quality, 2 for good ones."""
    return spark.read.parquet(table_path(root, "labels")).select(
        "doc_id", F.expr("CASE WHEN toxic = 1 THEN 0 WHEN quality = 0 THEN 1 WHEN quality = 1 THEN 2 END").alias("grade"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.similar_documents(_documents(spark, root), words_each=3, percent=90)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, close in metadata."""
    text = F.coalesce("text", F.lit(""))
    rows = _documents(spark, root).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), "source", "lang", "n_chars")
    placed = kd_shards.kd_shards(rows, "size", ["source", "lang", "n_chars"], shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"),
                         F.col("shard").cast("int"), F.col("slot").cast("long"),
                         F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The measures of every document, and whether it passes the base test and the rules together."""
    judged = quality_rules.judged(_documents(spark, root), keep=["doc_id"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", (~F.col("base_failed") & F.col("kept")).alias("kept"),
                         "quality_probability")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids, and of the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = byte_bpe.decoded(byte_bpe.encoded(_documents(spark, root), ranks), ranks)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(ids, 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    return nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to seekable archives and read back: its record and payload digest."""
    pages = spark.read.parquet(table_path(root, "pages")) \
        .select(F.col("page_id").alias("record_id"), "url", F.col("html").alias("payload"))
    read = warc.read_archives(warc.write_archives(pages))
    return read.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                       "record_type", "refers_to")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 2048 tokens."""
    words = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed(packing.cut_documents(_documents(spark, root), words))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log-probability of every document under a model trained on four fifths of them."""
    found = backoff_lm.scored(_documents(spark, root), "crc32(cast(doc_id as string)) % 5 <> 1")
    return found.select("doc_id", (~F.col("in_training")).alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score")


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """The expected grade of every document, and whether it is likely of the top grade."""
    docs = _documents(spark, root)
    model = ordinal_quality.train(docs, document_ratings(spark, root))
    return ordinal_quality.graded(docs.select("doc_id", "text"), model) \
        .select("doc_id", "expected_grade", "top_probability", (F.col("top_probability") >= 0.5).alias("selected"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in a benchmark item, in windows of ten words, and in which items."""
    found = contamination.contaminated(_documents(spark, root), spark.read.parquet(table_path(root, "benchmark")))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    items = F.concat_ws(",", F.array_sort(F.col("items").cast("array<string>")))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def collocated_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return phrases.collocations(_documents(spark, root), least=100, longest=5, top=2000)
