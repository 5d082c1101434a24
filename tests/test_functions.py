"""Column functions on edge cases: cleaning, numbers, keys, degrees and areas."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.functions.classify import (
    classify_area, course_code, degree_from_level, degree_from_title,
)
from campusflow.functions.text import clean_text, extract_number

from test_extraction import HEADING_RULES, LINK_RULES


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first().v


@pytest.mark.parametrize("text,expected", [
    (None, ""), ("", ""), (" \t\n ", ""),
    ("a \u001f\nb", "a b"), ("  BSc\tLaw  ", "BSc Law"), ("ß　x", "ß x"),
])
def test_clean_text(spark, text, expected):
    assert one(spark, clean_text(F.lit(text).cast("string"))) == expected


@pytest.mark.parametrize("text,expected", [
    ("Room 007b", 7), ("-3.5", 3), ("€2,925 - €3,295", 2), (None, None), ("abc", None),
    ("99999999999999999999", None), ("٣ and 4", 4),
])
def test_extract_number(spark, text, expected):
    assert one(spark, extract_number(F.lit(text).cast("string"))) == expected


def test_course_code_prefix_and_hash(spark):
    code = course_code(F.lit("U1"), F.lit("Law"), F.lit("https://a.example/c"), F.lit(3))
    assert one(spark, code) == "U1_LAW_67a48a39b80b30ba"
    prefix = one(spark, course_code(F.lit("U1"), F.lit("BSc Law"), F.lit("x"), F.lit(4)))
    assert prefix.split("_")[1] == "BSC "
    grown = one(spark, course_code(F.lit("U1"), F.lit("ßab"), F.lit("x"), F.lit(3)))
    assert grown.split("_")[1] == "SSAB"
    assert one(spark, course_code(F.lit("U1"), F.lit("Law"), F.lit(None).cast("string"),
                                  F.lit(3))) is None


def test_degree_from_level(spark):
    for level, want in [("first_cycle", ("Bachelor's Degree", 3)),
                        ("second_cycle", ("Master's Degree", 2)),
                        ("First_cycle", ("Master's Degree", 2)),
                        (None, ("Master's Degree", 2))]:
        got = one(spark, degree_from_level(F.lit(level).cast("string")))
        assert (got.type, got.years) == want


# Titles, the area under each stock rule set, and the degree the title gives.
EDGE_TITLES = [
    ("BSc Computer Engineering", "Engineering", "Other", ("Bachelor's Degree", 3)),
    ("MSc Health Economics", "Medicine", "Economics", ("Master's Degree", 1)),
    ("MBA Business Law", "Economics", "Management", ("Bachelor's Degree", 3)),
    ("BA Economic History", "Humanities", "Economics", ("Bachelor's Degree", 3)),
    ("MSc Accounting and Finance", "Economics", "Finance", ("Master's Degree", 1)),
    ("MA Social Data Science", "Other", "Social Sciences", ("Master's Degree", 1)),
    ("LLB Bachelor of Laws", "Law", "Law", ("Other", 1)),
    ("msc statistics", "Other", "Data Science", ("Other", 1)),
    ("URBAN DESIGN", "Other", "Other", ("Bachelor's Degree", 3)),
    ("MPA Government", "Other", "Politics", ("Other", 1)),
    ("Lawn Care", "Law", "Law", ("Other", 1)),
    ("", "Other", "Other", ("Other", 1)),
]

RULES = T.ArrayType(T.StructType([T.StructField("area", T.StringType()),
                                  T.StructField("keywords", T.ArrayType(T.StringType()))]))


@pytest.mark.parametrize("title,link_area,heading_area,degree", EDGE_TITLES)
def test_areas_and_degrees(spark, title, link_area, heading_area, degree):
    df = spark.createDataFrame([(title, LINK_RULES, HEADING_RULES)],
                               T.StructType([T.StructField("t", T.StringType()),
                                             T.StructField("l", RULES),
                                             T.StructField("h", RULES)]))
    row = df.select(classify_area(F.col("t"), F.col("l")).alias("la"),
                    classify_area(F.col("t"), F.col("h")).alias("ha"),
                    degree_from_title(F.col("t")).alias("d")).first()
    assert (row.la, row.ha, (row.d.type, row.d.years)) == (link_area, heading_area, degree)


def test_area_is_null_without_rules_and_other_for_null_names(spark):
    df = spark.createDataFrame([(None, LINK_RULES), ("Law", None)],
                               T.StructType([T.StructField("t", T.StringType()),
                                             T.StructField("l", RULES)]))
    got = [r.a for r in df.select(classify_area(F.col("t"), F.col("l")).alias("a")).collect()]
    assert got == ["Other", None]
