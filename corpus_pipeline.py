"""From raw documents to training sequences, in four stages.

Each stage takes what its predecessor kept, as a stored table. The first three return documents
with their original columns; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm import jaccard_join, ordinal_quality, packing, quality_rules
from campusflow.llm.queries import document_ratings
from campusflow.llm.stored import intermediate_tables, stored
from campusflow.sources.tables import table_path


def keep_clean(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject; repeated rows go together."""
    known = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    rejected = quality_rules.judged(known, keep=["_row"]).where("not kept").select("_row").distinct()
    return jaccard_join.without(known, stored(rejected, "rejected-documents"), "_row").select(docs.columns)


def keep_top_grade(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are more likely toxic or of low quality than good."""
    model = ordinal_quality.train(spark.read.parquet(table_path(root, "documents")), document_ratings(spark, root))
    return ordinal_quality.graded(docs, model).where("top_probability >= 0.5").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    found = jaccard_join.similar_documents(docs, words_each=5, percent=80)
    return jaccard_join.one_of_each(docs, found)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return packing.packed(packing.cut_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality rules", keep_clean),
    ("quality classifier", keep_top_grade),
    ("near duplicates", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in the folder `root`."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        with intermediate_tables(spark):
            docs = stored(stage(spark, docs, root), name.replace(" ", "-"), keep=True)
    return docs
