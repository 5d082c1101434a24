"""The word index behind a course search."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.text import alnum_words


def course_words(courses: DataFrame, universities: DataFrame, requirements: DataFrame) -> DataFrame:
    """One row per word, field and course: how often the word occurs there, and how many words are there.

    The fields are the course's name, its university's name and its admission requirements. Words
    are runs of letters and digits in lower case; accents count. Texts, which are much shorter than
    the rows of their words, are brought together by course before they are split.
    """
    code = "degree_course_code"
    texts = courses.select(F.lit("name").alias("field"), code, F.col("degree_course_name").alias("text")) \
        .unionByName(courses.join(universities, "university_id")
                     .select(F.lit("university").alias("field"), code, F.col("university_name").alias("text"))) \
        .unionByName(requirements.join(courses.select(code), code)
                     .select(F.lit("requirements").alias("field"), code, F.col("requirement_description").alias("text")))
    return texts.where(F.col("text").isNotNull()).repartition(code) \
        .select("field", code, F.explode(alnum_words(F.lower("text"))).alias("word")) \
        .groupBy("word", "field", code).agg(F.count(F.lit(1)).alias("occurrences")) \
        .withColumn("field_words", F.sum("occurrences").over(Window.partitionBy("field", code)))


def with_course_counts(words: DataFrame, counts: DataFrame) -> DataFrame:
    """The index rows: `words` with the number of courses whose field has the word."""
    return words.join(counts, ["word", "field"]) \
        .select("word", "field", "degree_course_code", "occurrences", "field_words", "courses")


def course_counts(words: DataFrame) -> DataFrame:
    """In how many courses each word occurs, by field."""
    return words.groupBy("word", "field").agg(F.count(F.lit(1)).alias("courses"))
