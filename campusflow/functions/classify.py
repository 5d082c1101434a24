"""Course keys, degree types and subject areas as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of the hashed fields of a course key: the ASCII unit separator.
KEY_SEPARATOR = "\x1f"

# Degree labels and lengths, as the catalog stores them.
BACHELOR = "Bachelor's Degree"
MASTER = "Master's Degree"
OTHER_DEGREE = "Other"
OTHER_AREA = "Other"


def course_code(university_id: Column, name: Column, website_course: Column,
                prefix_len: Column) -> Column:
    """Stable course key: ``<id>_<UPPER(name[:n])>_<16 hex of SHA-256>``.

    The prefix is cut first and upper-cased after (full Unicode rules, so it may
    grow: 'ß' becomes 'SS'). The hash covers university, link and name joined by
    U+001F, so re-runs and task retries give the same key and a course listed
    twice maps to one row. NULL when the university, link or prefix length is
    missing.
    """
    digest = F.substring(
        F.sha2(F.concat_ws(KEY_SEPARATOR, university_id, website_course, name), 256), 1, 16
    )
    prefix = F.upper(F.substring(name, F.lit(1), prefix_len))
    code = F.concat_ws("_", university_id, prefix, digest)
    missing = (university_id.isNull() | website_course.isNull() | prefix_len.isNull()
               | name.isNull())
    return F.when(missing, F.lit(None).cast("string")).otherwise(code)


def degree_from_level(level: Column) -> Column:
    """Degree from the listing level: 'first_cycle' is a 3-year bachelor's, else a 2-year master's."""
    first = F.coalesce(level == F.lit("first_cycle"), F.lit(False))
    return F.when(first, F.struct(F.lit(BACHELOR).alias("type"), F.lit(3).cast("bigint").alias("years"))) \
        .otherwise(F.struct(F.lit(MASTER).alias("type"), F.lit(2).cast("bigint").alias("years")))


def degree_from_title(name: Column) -> Column:
    """Degree from award abbreviations in the name, tested as case-sensitive substrings."""
    n = F.coalesce(name, F.lit(""))

    def degree(label: str, years: int) -> Column:
        return F.struct(F.lit(label).alias("type"), F.lit(years).cast("bigint").alias("years"))

    return (
        F.when(n.contains("BSc") | n.contains("BA"), degree(BACHELOR, 3))
        .when(n.contains("MSc") | n.contains("MA"), degree(MASTER, 1))
        .otherwise(degree(OTHER_DEGREE, 1))
    )


def degree_of(degree_from: Column, level: Column, name: Column) -> Column:
    """The profile picks the rule: 'level' reads the seed level, otherwise the title."""
    return F.when(degree_from == F.lit("level"), degree_from_level(level)) \
        .otherwise(degree_from_title(name))


def matched_areas(name: Column, rules: Column) -> Column:
    """Areas, in rule order, with a keyword contained in the name (both upper-cased)."""
    upper_name = F.upper(F.coalesce(name, F.lit("")))
    hit = F.filter(
        rules,
        lambda r: F.exists(r["keywords"], lambda k: F.contains(upper_name, F.upper(k))),
    )
    return F.transform(hit, lambda r: r["area"])


def classify_area(name: Column, rules: Column) -> Column:
    """First area, in rule order, with a keyword in the name; 'Other' if none; NULL without rules.

    Substring tests with no word boundaries, so rule order decides, not the
    position or number of hits.
    """
    upper_name = F.upper(F.coalesce(name, F.lit("")))
    hit = F.filter(
        rules,
        lambda r: F.exists(r["keywords"], lambda k: F.contains(upper_name, F.upper(k))),
    )
    return F.when(rules.isNull(), F.lit(None).cast("string")) \
        .otherwise(F.coalesce(F.get(hit, 0)["area"], F.lit(OTHER_AREA)))
