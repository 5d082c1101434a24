"""Review samples of the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.operators.approx import top_k_per_group


def stratified_course_sample(courses: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Up to k courses from every subject area (NULL included), chosen uniformly per seed.

    Each course gets a seeded hash as its random key; the k smallest keys of
    each area are kept, ranked in salted stages so one large area is not
    ranked by a single task. The same seed always gives the same sample.
    """
    keyed = courses.select("course_area", "degree_course_code",
                           F.xxhash64(F.lit(seed), F.col("degree_course_code")).alias("_key"))
    return top_k_per_group(keyed, ["course_area"], [F.col("_key"), F.col("degree_course_code")], k) \
        .select("course_area", "degree_course_code")
