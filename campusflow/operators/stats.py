"""Catalog statistics: counts, groupings and the long statistics table.

Every count is a partial aggregation; per-university counts are computed on
the courses first and joined to the universities afterwards, so the join
meets one row per university instead of every course. Each query keeps the
SQL that states its result beside it, for tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.text import WHITESPACE_CLASS


def count_rows(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def count_universities(universities: DataFrame) -> DataFrame:
    return count_rows(universities, "universities")


def count_courses(courses: DataFrame) -> DataFrame:
    return count_rows(courses, "courses")


COUNT_UNIVERSITIES_SQL = "SELECT count(*) AS universities FROM universities"
COUNT_COURSES_SQL = "SELECT count(*) AS courses FROM degree_courses"


def university_course_join(universities: DataFrame, courses: DataFrame) -> DataFrame:
    """Left outer join of universities to their courses by exact university_id.

    The matches are an inner join, for which Spark broadcasts the universities while they
    are small, so courses are not shuffled by university; beyond that size, adaptive
    execution can split a university with very many courses. Universities without a course
    are added from the distinct ids alone.
    """
    u = universities.select("university_id", "university_name")
    matches = u.join(courses.select("university_id", "degree_course_code", "degree_course_name", "course_area"),
                     "university_id")
    without = u.join(courses.select("university_id").distinct(), "university_id", "left_anti")
    return matches.unionByName(without, allowMissingColumns=True)


UNIVERSITY_COURSE_JOIN_SQL = """
SELECT u.university_id, u.university_name, c.degree_course_code, c.degree_course_name,
       c.course_area
FROM universities u LEFT JOIN degree_courses c ON c.university_id = u.university_id
"""


def course_counts_by_university(courses: DataFrame) -> DataFrame:
    return courses.where(F.col("university_id").isNotNull()) \
        .groupBy("university_id").agg(F.count(F.lit(1)).alias("course_count"))


def courses_by_university(universities: DataFrame, courses: DataFrame) -> DataFrame:
    """Courses per university row, zeros included; courses of unknown ids count nowhere."""
    counts = course_counts_by_university(courses)
    return universities.select("university_id", "university_name") \
        .join(counts, "university_id", "left") \
        .select("university_id", "university_name",
                F.coalesce("course_count", F.lit(0)).cast("bigint").alias("course_count"))


COURSES_BY_UNIVERSITY_SQL = """
SELECT u.university_id, u.university_name, count(c.degree_course_code) AS course_count
FROM universities u LEFT JOIN degree_courses c ON c.university_id = u.university_id
GROUP BY u.university_id, u.university_name
"""


def courses_by_area(courses: DataFrame) -> DataFrame:
    """Courses per exact course_area value, NULL as its own group."""
    return courses.groupBy("course_area").agg(F.count(F.lit(1)).alias("course_count"))


COURSES_BY_AREA_SQL = """
SELECT course_area, count(*) AS course_count FROM degree_courses GROUP BY course_area
"""


def courses_by_degree_type(courses: DataFrame) -> DataFrame:
    return courses.groupBy("degree_course_type", "degree_course_period_years") \
        .agg(F.count(F.lit(1)).alias("course_count"))


COURSES_BY_DEGREE_TYPE_SQL = """
SELECT degree_course_type, degree_course_period_years, count(*) AS course_count
FROM degree_courses GROUP BY degree_course_type, degree_course_period_years
"""


def courses_by_university_and_area(courses: DataFrame) -> DataFrame:
    return courses.groupBy("university_id", "course_area") \
        .agg(F.count(F.lit(1)).alias("course_count"))


COURSES_BY_UNIVERSITY_AND_AREA_SQL = """
SELECT university_id, course_area, count(*) AS course_count
FROM degree_courses GROUP BY university_id, course_area
"""


def catalog_statistics(universities: DataFrame, courses: DataFrame) -> DataFrame:
    """The four statistics as one long table of (metric, label, value).

    Universities and courses meet in one table of rows to count, which is grouped as a whole, by
    university and by area at once, so each table is read once. One more row that counts nothing
    gives empty tables their totals.
    """
    rows = courses.select("university_id", "course_area", F.lit(1).alias("course"), F.lit(0).alias("university")) \
        .unionByName(universities.selectExpr("university_id", "cast(null as string) as course_area", "0 as course", "1 as university")) \
        .unionByName(courses.sparkSession.range(1).selectExpr(
            "cast(null as string) as university_id", "cast(null as string) as course_area", "0 as course", "0 as university"))
    counted = rows.groupingSets([[], ["university_id"], ["course_area"]], "university_id", "course_area").agg(
        F.grouping_id().alias("kind"), F.sum("course").alias("courses"), F.sum("university").alias("universities"))
    one = "named_struct('metric', '{}', 'label', {}, 'value', {})".format
    return counted.selectExpr(f"""inline(CASE
        WHEN kind = 3 THEN array({one("universities", "cast(null AS string)", "universities")},
                                 {one("courses", "cast(null AS string)", "courses")})
        WHEN kind = 1 AND universities > 0 THEN array({one("by_university", "university_id", "courses")})
        WHEN kind = 2 AND courses > 0 THEN array({one("by_area", "course_area", "courses")}) END)""")


CATALOG_STATISTICS_SQL = """
SELECT 'universities' AS metric, CAST(NULL AS VARCHAR) AS label, count(*) AS value
FROM universities
UNION ALL
SELECT 'courses', NULL, count(*) FROM degree_courses
UNION ALL
SELECT 'by_university', u.university_id, count(c.degree_course_code)
FROM universities u LEFT JOIN degree_courses c ON c.university_id = u.university_id
GROUP BY u.university_id
UNION ALL
SELECT 'by_area', course_area, count(*) FROM degree_courses GROUP BY course_area
"""


def top_universities_by_courses(universities: DataFrame, courses: DataFrame,
                                k: int = 10) -> DataFrame:
    """The k universities with the most courses, ties by id; a top-k report.

    Each partition keeps only its own k best rows before the final ranking, so
    the single ordered step sees at most k rows per partition.
    """
    counted = courses_by_university(universities, courses)
    order = [F.col("course_count").desc(), F.col("university_id").asc()]
    top = counted.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "university_id", "university_name", "course_count")


TOP_UNIVERSITIES_BY_COURSES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY course_count DESC, university_id) AS INTEGER) AS rank,
       university_id, university_name, course_count
FROM (
  SELECT u.university_id, u.university_name, count(c.degree_course_code) AS course_count
  FROM universities u LEFT JOIN degree_courses c ON c.university_id = u.university_id
  GROUP BY u.university_id, u.university_name
)
QUALIFY rank <= 10
"""


def audit_timestamps(universities: DataFrame, courses: DataFrame) -> DataFrame:
    """Rows per table and per write time, with that time's run stamp (yyyyMMdd_HHmmss).

    Every written row carries its run's time truncated to the second, so the
    write times of a table say which runs wrote how many of its rows; the stamp
    is the folder name the same run gives its exports (UTC wall-clock time).
    """
    def per_table(df: DataFrame, name: str) -> DataFrame:
        at = F.date_trunc("second", F.col("last_updated"))
        stamp = F.date_format(F.to_utc_timestamp("written_at", F.current_timezone()),
                              "yyyyMMdd_HHmmss")
        return df.groupBy(at.alias("written_at")).agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("table_name"), "written_at", stamp.alias("run_stamp"),
                    "rows")

    return per_table(universities, "universities").unionByName(
        per_table(courses, "degree_courses"))


AUDIT_TIMESTAMPS_SQL = """
SELECT table_name, written_at, strftime(written_at AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') AS run_stamp,
       count(*) AS rows
FROM (
  SELECT 'universities' AS table_name, date_trunc('second', last_updated) AS written_at
  FROM universities
  UNION ALL
  SELECT 'degree_courses', date_trunc('second', last_updated) FROM degree_courses
)
GROUP BY table_name, written_at
"""


# What stands before an amount, and the currency it means.
CURRENCY_MARKS = {"€": "EUR", "£": "GBP", "CHF": "CHF"}


def tuition_fee_ranges(courses: DataFrame) -> DataFrame:
    """Lowest and highest amount in the fee texts, per university, currency and period.

    An amount follows a currency mark and is made of digits, or of digits in groups of three
    after commas, whichever reads further. Courses that state no amount are left out.
    """
    fees = F.col("tuition_fees")
    number = WHITESPACE_CLASS + r"*([0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)"

    def stated(mark: str, currency: str) -> Column:
        found = F.regexp_extract_all(fees, F.lit(mark + number), 1)
        return F.transform(found, lambda n: F.struct(F.lit(currency).alias("currency"), n.alias("number")))

    period = F.when(F.lower(fees).contains("per term"), "term") \
        .when(F.lower(fees).contains("per semester"), "semester")
    amount = F.regexp_replace("stated.number", ",", "").try_cast("bigint")
    return courses.where(fees.isNotNull()) \
        .select("university_id", "degree_course_code", period.alias("period"),
                F.explode(F.concat(*[stated(*pair) for pair in CURRENCY_MARKS.items()])).alias("stated")) \
        .select("*", "stated.currency", amount.alias("amount")).where("amount is not null") \
        .groupBy("university_id", "currency", "period") \
        .agg(F.count_distinct("degree_course_code").alias("courses"),
             F.min("amount").alias("lowest"), F.max("amount").alias("highest"))
