"""Finding the same course twice: near-duplicate names and duplicate clusters."""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.functions.text import alnum_words, name_key
from campusflow.session import ship_package
from campusflow.sources.tables import ensure_checkpoint_dir

# MinHash banding: 20 bands of 5 hashes. A pair with Jaccard similarity 0.8 is
# a candidate with probability 1 - (1 - 0.8^5)^20 > 0.999; at 0.5 it is 0.47,
# and candidates are then checked exactly.
BANDS = 20
ROWS_PER_BAND = 5
MIN_SIMILARITY = 0.8
SIGNATURE_SEED = 20240901


def _hash_family(n: int) -> tuple[np.ndarray, np.ndarray]:
    """n permutations x -> a*x + b of 64-bit words (a odd, so each is a bijection)."""
    rng = np.random.default_rng(SIGNATURE_SEED)
    a = rng.integers(1, 2**63, size=n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    b = rng.integers(0, 2**63, size=n, dtype=np.uint64)
    return a, b


@F.pandas_udf(T.ArrayType(T.LongType()))
def _signature(words: pd.Series) -> pd.Series:
    """MinHash signature of each word set: per permutation, the smallest permuted word hash."""
    import xxhash
    a, b = _hash_family(BANDS * ROWS_PER_BAND)
    out = []
    with np.errstate(over="ignore"):
        for ws in words:
            h = np.fromiter((xxhash.xxh64_intdigest(w) for w in ws), dtype=np.uint64,
                            count=len(ws))
            sig = (np.multiply.outer(h, a) + b).min(axis=0)
            out.append(sig.view(np.int64))
    return pd.Series(out)


def _word_sets(courses: DataFrame) -> DataFrame:
    keyed = courses.where(F.col("university_id").isNotNull()).select(
        "university_id", name_key(F.col("degree_course_name")).alias("name_key")).distinct()
    return keyed.withColumn("words", F.array_distinct(alnum_words(F.col("name_key")))) \
        .where(F.size("words") > 0)


def near_duplicate_titles(courses: DataFrame, threshold: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs of distinct names within a university whose word sets are nearly equal.

    Each name's word set gets a MinHash signature (an Arrow-batched numpy step);
    names sharing any band of the signature within a university become
    candidates, and only candidates get their exact Jaccard similarity. No
    university's names are compared all against all.
    """
    ship_package(courses.sparkSession)
    sets = _word_sets(courses)
    signed = sets.select("university_id", "name_key", _signature(F.col("words")).alias("sig"))
    bands = signed.select(
        "university_id", "name_key",
        F.posexplode(F.transform(
            F.sequence(F.lit(0), F.lit(BANDS - 1)),
            lambda b: F.xxhash64(F.slice(F.col("sig"), b * ROWS_PER_BAND + 1, ROWS_PER_BAND))
        )).alias("band", "bucket"))
    a = bands.select("university_id", "band", "bucket", F.col("name_key").alias("name_a"))
    b = bands.select("university_id", "band", "bucket", F.col("name_key").alias("name_b"))
    pairs = a.join(b, ["university_id", "band", "bucket"]) \
        .where(F.col("name_a") < F.col("name_b")) \
        .select("university_id", "name_a", "name_b").distinct()
    wa = sets.select("university_id", F.col("name_key").alias("name_a"),
                     F.col("words").alias("wa"))
    wb = sets.select("university_id", F.col("name_key").alias("name_b"),
                     F.col("words").alias("wb"))
    scored = pairs.join(wa, ["university_id", "name_a"]).join(wb, ["university_id", "name_b"])
    sim = F.size(F.array_intersect("wa", "wb")) / F.size(F.array_union("wa", "wb"))
    return scored.select("university_id", "name_a", "name_b", sim.cast("double").alias("similarity")) \
        .where(F.col("similarity") >= F.lit(threshold))


def course_duplicate_clusters(courses: DataFrame) -> DataFrame:
    """Connected components of courses linked by a shared link or name within a university.

    Components are found by min-label propagation: each round, every group of
    linked courses (same university and link, or same university and name)
    takes the smallest label among its members, and each course takes the
    smallest label of its groups. Groups are aggregated, never expanded into
    pairs; each round's labels are checkpointed so lineage stays short, and
    rounds continue until no label changes.
    """
    ensure_checkpoint_dir(courses.sparkSession)
    nodes = courses.select(
        "degree_course_code", "university_id", "website_course",
        name_key(F.col("degree_course_name")).alias("nk"))
    labels = nodes.select("degree_course_code", F.col("degree_course_code").alias("label"))
    by_link = nodes.where(F.col("university_id").isNotNull() & F.col("website_course").isNotNull()) \
        .select("degree_course_code", F.concat_ws("\x1f", "university_id", "website_course")
                .alias("g"))
    by_name = nodes.where(F.col("university_id").isNotNull()) \
        .select("degree_course_code", F.concat_ws("\x1f", "university_id", "nk").alias("g"))
    memberships = by_link.withColumn("kind", F.lit(0)).unionByName(
        by_name.withColumn("kind", F.lit(1))).checkpoint()
    labels = labels.checkpoint()
    while True:
        group_min = memberships.join(labels, "degree_course_code") \
            .groupBy("kind", "g").agg(F.min("label").alias("gl"))
        best = memberships.join(group_min, ["kind", "g"]).groupBy("degree_course_code") \
            .agg(F.min("gl").alias("gl"))
        new = labels.join(best, "degree_course_code", "left").select(
            "degree_course_code", F.least("label", F.coalesce("gl", "label")).alias("label"),
            (F.col("gl") < F.col("label")).alias("moved")).checkpoint()
        changed = new.where(F.col("moved")).limit(1).count()
        labels = new.select("degree_course_code", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "degree_course_code", F.col("label").alias("cluster_id"),
        F.col("cluster_size").cast("bigint"))


@cache
def _parts(size: int) -> np.ndarray:
    """Which words belong to each indexed part of a set: one row per part.

    Parts lack few of the set's words, or hold only one or two. Up to six words have all their
    parts; longer sets have the fewer, the longer they are.
    """
    lacking = 3 if size <= 24 else 2 if size <= 64 else 1
    held = {n for n in (1, 2) if n <= size and (n == 1 or size <= 64)} | set(range(max(1, size - lacking), size + 1))
    chosen = [c for n in sorted(held) for c in combinations(range(size), n)]
    rows = np.zeros((len(chosen), size), np.uint64)
    for row, words in zip(rows, chosen):
        row[list(words)] = 1
    return rows


@F.pandas_udf(T.ArrayType(T.LongType()))
def _part_keys(hashes: pd.Series) -> pd.Series:
    """Keys of a set's parts, each the sum of its word hashes."""
    with np.errstate(over="ignore"):
        return hashes.map(lambda h: (_parts(len(h)) @ np.asarray(h).astype(np.int64).view(np.uint64)).view(np.int64))


def _first(rows: DataFrame, per: list[str], k: int, *order: Column) -> DataFrame:
    """The first rows of each group that hold k from other universities, whichever is left out.

    At most k rows come from one university (null stands for several), and 2k in all.
    """
    for group, most in (([*per, "only_university"], k), (per, 2 * k)):
        ranked = Window.partitionBy(*group).orderBy(*order)
        rows = rows.withColumn("_place", F.row_number().over(ranked)).where(F.col("_place") <= most).drop("_place")
    return rows


def course_alternatives(courses: DataFrame, k: int = 5) -> DataFrame:
    """For every course, the k courses of other universities whose names share the most words.

    Similarity is the Jaccard similarity of the names' word sets. Courses with equal sets are
    handled as one. Every set is indexed under its parts. Of the sets that hold a part, the
    shortest are the most similar to any set with exactly this part in common, so a short list
    per part is enough, and neither the courses nor the sets are compared all with all. Names of
    up to six words get their true best; longer ones may miss a match that shares little.
    """
    ship_package(courses.sparkSession)
    ensure_checkpoint_dir(courses.sparkSession)
    named = courses.where(F.col("university_id").isNotNull()).select(
        "degree_course_code", "university_id",
        F.array_sort(F.array_distinct(alnum_words(name_key(F.col("degree_course_name"))))).alias("words")) \
        .where(F.size("words") > 0).withColumn("set", F.xxhash64("words"))
    offers = _first(named.withColumn("only_university", F.col("university_id")), ["set"], k, F.col("degree_course_code"))
    same = F.min("university_id") == F.max("university_id")
    sets = offers.groupBy("set").agg(
        F.first("words").alias("words"), F.when(same, F.min("university_id")).alias("only_university"),
        F.collect_list(F.struct("university_id", "degree_course_code")).alias("offers")).checkpoint()

    hashes = F.transform("words", lambda w: F.xxhash64(w))
    parts = sets.select("set", "only_university", F.size("words").alias("n"), F.explode(_part_keys(hashes)).alias("part")).checkpoint()
    lists = _first(parts, ["part"], k, F.col("n"), F.col("set")).select("part", F.col("set").alias("other"))
    pairs = parts.select("part", "set").join(lists, "part").select("set", "other").distinct()

    both = F.size(F.array_intersect("words", "other_words"))
    near = pairs.join(sets.select("set", "words"), "set") \
        .join(sets.select(F.col("set").alias("other"), F.col("words").alias("other_words"), "only_university", "offers"), "other") \
        .withColumn("similarity", both / (F.size("words") + F.size("other_words") - both))
    near = _first(near, ["set"], k, F.desc("similarity"), F.col("other")).select("set", "similarity", F.explode("offers").alias("offer"))

    best = Window.partitionBy("degree_course_code").orderBy(F.desc("similarity"), "alternative_code")
    return named.select("degree_course_code", "university_id", "set").join(near, "set") \
        .where(F.col("university_id") != F.col("offer.university_id")) \
        .select("degree_course_code", F.col("offer.degree_course_code").alias("alternative_code"), "similarity") \
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")
