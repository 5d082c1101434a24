"""Corpus operators against plain computations, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from datetime import date, datetime

import corpus_pipeline
import numpy as np
import pyarrow as pa
import zstandard

from campusflow.llm import backoff_lm, byte_bpe, kd_shards, nearest, packing, quality_rules, token_counts, warc

TEXTS = [None, "", " \n", "one", "É ß idiot's 12,5", "a b c a b c\na b c\na b c", "word " * 3000, "x" * 900, "x" * 900]


def documents(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_bpe_round_trip(spark):
    rows = byte_bpe.decoded(byte_bpe.encoded(documents(spark), ranks()), ranks()).collect()
    assert {r.doc_id: bytes(r.bytes).decode() for r in rows} == {k: t or "" for k, t in enumerate(TEXTS)}


def test_token_counts_follow_edits():
    with open(ranks(), "rb") as file:
        codec = byte_bpe.encoding(file.read())
    rng = random.Random(1)
    for size in (0, 5, 900, 5000):
        text = "".join(rng.choices("ab  \n é1'.s", k=size))
        tree = token_counts.TokenTree(codec, text)
        for _ in range(20):
            start, removed = rng.randint(0, len(text) + 3), rng.choice([0, 1, 7, 900])
            new = "".join(rng.choices("ab  \n é1'.s", k=rng.choice([0, 1, 5, 4000])))
            tree.edit(start, removed, new)
            text = text[:start] + new + text[start + removed:]
            assert (tree.text, tree.n_tokens) == (text, len(codec.encode_ordinary(text)))


def test_packing_is_gapless_and_within_bounds(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.packed(packing.cut_documents(documents(spark), path)).collect()
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        ends = np.cumsum([0, *[n for _, n in sorted(places)]])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 2048
    assert len(by_sequence) == -(-sum(r.length for r in rows) // 2048)
    assert {r.doc_id for r in rows} == set(range(len(TEXTS)))


def test_archives_round_trip(spark, tmp_path):
    pages = documents(spark).selectExpr("doc_id as record_id", "cast(null as string) as url", "text as payload")
    rows = {r.record_id: r for r in warc.read_archives(warc.write_archives(pages, str(tmp_path))).collect()}
    for k, text in enumerate(TEXTS):
        first = next(i for i, t in enumerate(TEXTS) if (t or "") == (text or ""))
        assert rows[k].refers_to == (None if first == k else first)
        assert bytes(rows[first].payload).decode() == (text or "")


def test_digests_are_of_the_payload_that_is_read(spark, tmp_path):
    # Made-up damage: one payload is changed and one is cut, while their headers stay as they were.
    whole = warc.record(1, None, b"payload", warc.payload_digest(b"payload"), None, datetime(2026, 1, 2, 3, 4, 5))
    assert b"WARC-Date: 2026-01-02T03:04:05Z\r\nWARC-Target-URI: urn:record:1\r\n" in whole
    records = [whole, whole.replace(b"\r\n\r\npayload", b"\r\n\r\npayl0ad"), whole[:-len("oad\r\n\r\n")]]
    frames = [zstandard.compress(r) for r in records]
    path = tmp_path / "damaged.warc.zst"
    path.write_bytes(b"".join(frames) + warc.seek_table([(len(f), len(r)) for f, r in zip(frames, records, strict=True)]))
    index = spark.createDataFrame([(k, str(path), k, 0, len(r)) for k, r in enumerate(records)],
                                  "record_id long, file string, frame long, place long, length long")
    found = {r.record_id: (r.payload_digest, r.payload_bytes) for r in warc.read_archives(index).collect()}
    assert found == {k: (warc.payload_digest(p), len(p)) for k, p in enumerate([b"payload", b"payl0ad", b"payl"])}


def test_measures_of_repetition(spark):
    row = quality_rules.judged(documents(spark)).where("doc_id = 5").first()
    assert (row.n_words, row.n_dup_lines, row.n_repeat_words, row.kept) == (12, 1, 12, False)
    assert len(re.findall(r"\S", TEXTS[5])) == row.word_chars


def test_rules_are_weighed_on_short_texts_too(spark):
    long = " ".join(f"word{k}" for k in range(60))
    rows = [(k, long) for k in range(200)] + [(k, "cost$ of it") for k in range(200, 300)]
    df = spark.createDataFrame([*rows, (300, "a few plain words")], "doc_id long, text string")
    rules = [r for r in quality_rules.RULES if r.name in ("length", "symbols", "capitals", "exclamations")]
    found = {r.doc_id: r.quality_probability for r in quality_rules.judged(df, rules=rules).collect()}
    assert found[300] < 0.5 < found[0]


def test_clean_short_texts_stay_in_the_corpus(spark):
    long = " ".join(f"word{k}" for k in range(60))
    texts = [long] * 50 + ["a few plain words of a short note", "$$ ## %% !!", "", " \n", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.keep_clean(spark, df, "").where("doc_id >= 50").collect()
    assert [r.doc_id for r in kept] == [50]


def test_nearest_of_ties_and_unusable_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0]), (4, [0.0, 0.0]), (5, None), (6, [None, 1.0]), (7, [0.5, 9.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.nearest(df, df.where("vec_id in (1, 4, 5)"), k=2).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 2, 1.0), (1, 2, 3, 1.0)]


def test_shards_cut_equal_rows(spark):
    rows = spark.range(1000).selectExpr("1 as size", "'same' as source", "cast(null as long) as n")
    found = kd_shards.kd_shards(rows, "size", ["source", "n"], shards=5).collect()
    assert sorted((r.shard, r.slot) for r in found) == [(s, k) for s in range(5) for k in range(200)]


def test_known_words_score_higher(spark):
    df = spark.createDataFrame([(k, "the cat sat") for k in range(20)] + [(20, "the cat sat"), (21, "sat cat the")],
                               "doc_id long, text string")
    score = {r.doc_id: r.score for r in backoff_lm.scored(df, "doc_id < 20").collect()}
    assert score[20] > score[21]


def test_shards_of_dates_fractions_and_clashing_columns(spark):
    rows = [(k, float("nan") if k % 7 == 0 else k / 1000, date(2025, 1, 1 + k % 28), 5, 6, 7) for k in range(200)]
    df = spark.createDataFrame(rows, "id long, share double, day date, shard long, slot long, _group long").selectExpr("*", "1 as size")
    found = kd_shards.kd_shards(df, "size", ["share"], shards=2).collect()
    assert sorted(r.slot for r in found if r.shard == 0) == list(range(100))
    low, high = ([r.share for r in found if r.shard == s and r.share == r.share] for s in (0, 1))
    assert max(low) < min(high)
    assert kd_shards.kd_shards(df, "size", ["day", "share"], shards=3).count() == 200


def test_packing_keeps_columns_of_any_name(spark):
    df = spark.createDataFrame([(k, 700 + k, f"g{k}") for k in range(10)], "id long, length long, group string")
    assert {(r.id, r.group) for r in packing.packed(df).collect()} == {(k, f"g{k}") for k in range(10)}


def test_texts_are_tokenised_in_slices_of_bounded_size():
    # Made-up texts of equal length, 32 MB in all.
    batch = pa.RecordBatch.from_arrays([pa.array(range(320)), pa.array(["ab cd " * 17_000] * 320)], ["doc_id", "text"])
    parts = list(packing.text_parts(batch))
    assert max(part.nbytes for part in parts) <= packing.TEXT_BYTES
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
