"""The corpus pipeline and its parts on odd inputs, and operators in a session started elsewhere."""

from __future__ import annotations

import os
import subprocess
import sys
import tracemalloc

import corpus_pipeline
import numpy as np
import pyarrow as pa

from campusflow.llm import ordinal_quality
from campusflow.llm.stored import intermediate_tables, stored
from campusflow.sources.tables import path_exists

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Made-up words that tell texts of good and of bad quality apart.
GOOD = ["river", "mill", "town", "quiet"]
BAD = ["pills", "cheap", "click", "win"]


def text(kind, k):
    """Words of its own for each k, mixed with some of the given kind."""
    return " ".join(f"w{k}x{j} {kind[j % 4]}" for j in range(40))


def write(spark, root, docs, labels):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")


def test_empty_tables_give_no_rows(spark, tmp_path):
    write(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_stages_keep_one_of_each_clean_document(spark, tmp_path):
    docs = [(k, text(GOOD, k), None, None, None) for k in range(60)] + [(k, text(BAD, k), "en", "s", 1) for k in range(60, 120)]
    docs += [(500, text(GOOD, 3), "en", "s", 1), (501, None, None, None, None), (502, "", None, None, None)]
    write(spark, tmp_path, docs, [(k, int(k < 60), 0) for k in range(0, 120, 2)] + [(1, None, None), (999, 1, 0)])
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == set(range(60))


def test_grades_are_learned_from_held_in_texts(spark):
    docs = spark.createDataFrame([(k, text(GOOD if k % 3 else BAD, k)) for k in range(300)], "doc_id long, text string")
    ratings = docs.where("doc_id < 200").selectExpr("doc_id", "if(doc_id % 3 = 0, 0, 2) as grade")
    graded = ordinal_quality.graded(docs, ordinal_quality.train(docs, ratings)).where("doc_id >= 200").collect()
    assert all((r.top_probability >= 0.5) == (r.doc_id % 3 > 0) for r in graded)


def test_ratings_of_one_grade_or_none():
    for grades in ([], [0, 0, 0]):
        owner, number, _ = ordinal_quality.features(pa.array(["a b"] * len(grades), pa.string()))
        chance = ordinal_quality.fit(owner, number, np.array(grades, np.int32)).above(pa.array(["a b", None, ""]))
        assert chance.shape == (3, 1) and (chance <= 0.5).all()


def test_features_of_much_text_take_little_memory():
    texts = pa.array(["Quiet river, quiet mill. " * 2000] * 100)
    tracemalloc.start()
    owner, number, _ = ordinal_quality.features(texts)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 8 * texts.nbytes
    alone = ordinal_quality.features(texts[:1])[1]
    assert owner.tolist() == [k for k in range(100) for _ in alone] and number.tolist() == alone.tolist() * 100


def test_intermediate_tables_are_deleted(spark):
    with intermediate_tables(spark):
        inner, outer = stored(spark.range(3), "test"), stored(spark.range(3), "test", keep=True)
    assert not path_exists(spark, os.path.dirname(inner.inputFiles()[0])) and outer.count() == 3


def test_workers_find_the_package_when_started_elsewhere(tmp_path):
    root = os.path.dirname(os.path.dirname(corpus_pipeline.__file__ + "/"))
    code = f"""
import os, sys
sys.path.insert(0, {root!r})
from campusflow.llm import backoff_lm, byte_bpe, contamination, jaccard_join, nearest, ordinal_quality, packing, phrases, warc
from campusflow.session import local_session
spark = local_session(2, 2, {str(tmp_path)!r})
docs = spark.createDataFrame([(k, "a b c d e f " * k) for k in range(4)], "doc_id long, text string")
folder = os.environ["TOKENIZER_DIR"]
ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
vectors = docs.selectExpr("doc_id as vec_id", "array(float(doc_id + 1)) as embedding")
for df in (
    jaccard_join.similar_documents(docs), backoff_lm.scored(docs, "true"), byte_bpe.decoded(byte_bpe.encoded(docs, ranks), ranks),
    packing.packed(packing.cut_documents(docs, os.path.join(folder, "word_bpe_49k.json"))),
    contamination.contaminated(docs, docs.withColumnRenamed("doc_id", "item_id")), nearest.nearest(vectors, vectors, 2),
    phrases.collocations(docs.selectExpr("*", "'en' as lang"), least=2),
    warc.read_archives(warc.write_archives(docs.selectExpr("doc_id as record_id", "'' as url", "text as payload"))),
    ordinal_quality.graded(docs, ordinal_quality.train(docs, docs.selectExpr("doc_id", "1 as grade"))),
):
    assert df.count() > 0
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, check=True, timeout=300)


def test_stored_tables_have_few_files(spark):
    with intermediate_tables(spark):
        table = stored(spark.range(0, 1000, 1, 200), "many-partitions")
        assert len(table.inputFiles()) <= 4 * spark.sparkContext.defaultParallelism
        assert table.count() == 1000
