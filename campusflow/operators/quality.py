"""Column-level derivations over the stored catalog, and its integrity reports.

The catalog store enforces nothing beyond types, so keys, not-null rules and
references are checked here as jobs. Rules that depend on a source come from
the profile with the course's university_id and the smallest source_order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.classify import (
    classify_area, course_code, degree_from_level, degree_from_title, matched_areas,
)
from campusflow.functions.text import WHITESPACE_CLASS, clean_text, extract_number, name_key


def rules_by_university(profiles: DataFrame) -> DataFrame:
    """Per university_id, the prefix length and area rules of its first profile."""
    return profiles.where(F.col("university_id").isNotNull()).groupBy("university_id").agg(
        F.min_by(F.struct("code_prefix_len", "area_rules", "source_name"),
                 F.col("source_order")).alias("p")
    ).select("university_id", F.col("p.code_prefix_len").alias("code_prefix_len"),
             F.col("p.area_rules").alias("area_rules"),
             F.lit(True).alias("has_profile"))


def with_rules(courses: DataFrame, profiles: DataFrame) -> DataFrame:
    return courses.join(rules_by_university(profiles), "university_id", "left")


# --- per-row derivations ----------------------------------------------------

def clean_names(incoming: DataFrame) -> DataFrame:
    """Cleaned course name per distinct record_id of the incoming records."""
    one = incoming.select("record_id", "degree_course_name").dropDuplicates(["record_id"])
    return one.select("record_id", clean_text(F.col("degree_course_name")).alias("name"))


CLEAN_TEXT_SQL = f"""
SELECT record_id,
       trim(regexp_replace(coalesce(degree_course_name, ''), '{WHITESPACE_CLASS}+', ' ', 'g'))
         AS name
FROM (SELECT DISTINCT record_id, degree_course_name FROM incoming_courses)
"""


def fee_amounts(courses: DataFrame) -> DataFrame:
    return courses.select("degree_course_code", "tuition_fees",
                          extract_number(F.col("tuition_fees")).alias("amount"))


EXTRACT_NUMBER_SQL = """
SELECT degree_course_code, tuition_fees,
       TRY_CAST(nullif(regexp_extract(tuition_fees, '[0-9]+'), '') AS BIGINT) AS amount
FROM degree_courses
"""


def stored_course_codes(courses: DataFrame, profiles: DataFrame) -> DataFrame:
    """The stable key of each stored course, recomputed from its stored values."""
    r = with_rules(courses, profiles)
    return r.select("degree_course_code", course_code(
        F.col("university_id"), F.col("degree_course_name"), F.col("website_course"),
        F.col("code_prefix_len")).alias("code"))


def _duck_code(uid: str, name: str, web: str, n: str) -> str:
    """DuckDB form of the course key; 'ß' is mapped as Unicode full upper-casing does."""
    return (
        f"CASE WHEN {uid} IS NULL OR {web} IS NULL OR {n} IS NULL OR {name} IS NULL THEN NULL "
        f"ELSE {uid} || '_' || upper(replace(substr({name}, 1, {n}), 'ß', 'ss')) || '_' || "
        f"substr(sha256({uid} || chr(31) || {web} || chr(31) || {name}), 1, 16) END"
    )


_DUCK_RULES = """
rules AS (
  SELECT university_id, arg_min(code_prefix_len, source_order) AS code_prefix_len,
         arg_min(area_rules, source_order) AS area_rules
  FROM site_profiles WHERE university_id IS NOT NULL GROUP BY university_id
)"""

COURSE_CODE_SQL = f"""
WITH {_DUCK_RULES}
SELECT c.degree_course_code,
       {_duck_code('c.university_id', 'c.degree_course_name', 'c.website_course', 'r.code_prefix_len')}
         AS code
FROM degree_courses c LEFT JOIN rules r USING (university_id)
"""


def seed_degrees(seeds: DataFrame) -> DataFrame:
    d = degree_from_level(F.col("level"))
    return seeds.select("seed_id", "level", d["type"].alias("degree_course_type"),
                        d["years"].alias("degree_course_period_years"))


DEGREE_FROM_LEVEL_SQL = """
SELECT seed_id, level,
       CASE WHEN level = 'first_cycle' THEN 'Bachelor''s Degree' ELSE 'Master''s Degree' END
         AS degree_course_type,
       CAST(CASE WHEN level = 'first_cycle' THEN 3 ELSE 2 END AS BIGINT)
         AS degree_course_period_years
FROM listing_seeds
"""


def title_degrees(courses: DataFrame) -> DataFrame:
    d = degree_from_title(F.col("degree_course_name"))
    return courses.select("degree_course_code", d["type"].alias("degree_course_type"),
                          d["years"].alias("degree_course_period_years"))


DEGREE_FROM_TITLE_SQL = """
SELECT degree_course_code,
       CASE WHEN contains(n, 'BSc') OR contains(n, 'BA') THEN 'Bachelor''s Degree'
            WHEN contains(n, 'MSc') OR contains(n, 'MA') THEN 'Master''s Degree'
            ELSE 'Other' END AS degree_course_type,
       CAST(CASE WHEN contains(n, 'BSc') OR contains(n, 'BA') THEN 3 ELSE 1 END AS BIGINT)
         AS degree_course_period_years
FROM (SELECT degree_course_code, coalesce(degree_course_name, '') AS n FROM degree_courses)
"""


def course_areas(courses: DataFrame, profiles: DataFrame) -> DataFrame:
    r = with_rules(courses, profiles)
    return r.select("degree_course_code",
                    classify_area(F.col("degree_course_name"), F.col("area_rules")).alias("area"))


def _duck_upper(x: str) -> str:
    return f"upper(replace(coalesce({x}, ''), 'ß', 'ss'))"


def _duck_area(name: str, rules: str) -> str:
    hit = (f"list_filter({rules}, lambda r: len(list_filter(r.keywords, "
           f"lambda k: contains({_duck_upper(name)}, {_duck_upper('k')}))) > 0)")
    return (f"CASE WHEN {rules} IS NULL THEN NULL "
            f"ELSE coalesce(({hit})[1].area, 'Other') END")


CLASSIFY_AREA_SQL = f"""
WITH {_DUCK_RULES}
SELECT c.degree_course_code, {_duck_area('c.degree_course_name', 'r.area_rules')} AS area
FROM degree_courses c LEFT JOIN rules r USING (university_id)
"""


def reclassify_catalog(courses: DataFrame, profiles: DataFrame) -> DataFrame:
    """Stored area against the area the current rules give, for courses with a profile."""
    r = with_rules(courses, profiles).where(F.col("has_profile"))
    current = classify_area(F.col("degree_course_name"), F.col("area_rules"))
    return r.select(
        "degree_course_code", F.col("course_area").alias("stored_area"),
        current.alias("current_area"),
        (~F.col("course_area").eqNullSafe(current)).alias("changed"))


RECLASSIFY_CATALOG_SQL = f"""
WITH {_DUCK_RULES}
SELECT degree_course_code, stored_area, current_area,
       stored_area IS DISTINCT FROM current_area AS changed
FROM (
  SELECT c.degree_course_code, c.course_area AS stored_area,
         {_duck_area('c.degree_course_name', 'r.area_rules')} AS current_area
  FROM degree_courses c JOIN rules r USING (university_id)
)
"""


def ambiguous_area_titles(courses: DataFrame, profiles: DataFrame) -> DataFrame:
    """Courses whose names hit keywords of two or more areas; rule order decides."""
    named = courses.select("degree_course_code", "university_id",
                           F.upper(F.coalesce("degree_course_name", F.lit(""))).alias("upper_name"))
    r = with_rules(named, profiles).where(F.col("has_profile"))
    areas = F.array_distinct(matched_areas(F.col("upper_name"), F.col("area_rules")))
    return r.select("degree_course_code", areas.alias("matched_areas"),
                    F.size(areas).alias("n_areas")) \
        .where(F.col("n_areas") >= 2) \
        .select("degree_course_code", "matched_areas",
                F.get(F.col("matched_areas"), 0).alias("area"))


AMBIGUOUS_AREA_TITLES_SQL = f"""
WITH {_DUCK_RULES},
hits AS (
  SELECT c.degree_course_code,
         list_transform(list_filter(r.area_rules, lambda x: len(list_filter(
           x.keywords, lambda k: contains({_duck_upper('c.degree_course_name')},
                                          {_duck_upper('k')}))) > 0), lambda x: x.area) AS h
  FROM degree_courses c JOIN rules r USING (university_id)
),
areas AS (
  SELECT degree_course_code,
         list_filter(h, lambda a, i: list_position(h, a) = i) AS matched_areas
  FROM hits
)
SELECT degree_course_code, matched_areas, matched_areas[1] AS area
FROM areas WHERE len(matched_areas) >= 2
"""


def area_keyword_coverage(courses: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per profile keyword: course names containing it, and courses it decided.

    Each course is matched against every rule in one row with array functions;
    only the hits are exploded, so the work grows with courses times hits, not
    with courses times keywords.
    """
    keywords = profiles.select(
        "source_name", "university_id", F.posexplode("area_rules").alias("rule_pos", "rule")
    ).select("source_name", "university_id", F.col("rule.area").alias("area"),
             F.explode("rule.keywords").alias("keyword")).distinct()

    named = courses.where(F.col("university_id").isNotNull()) \
        .select("university_id", F.upper(F.coalesce("degree_course_name", F.lit(""))).alias("u"))
    per_course = named.join(profiles.select("source_name", "university_id", "area_rules"),
                            "university_id")
    hits = F.transform(
        F.col("area_rules"),
        lambda r: F.struct(
            r["area"].alias("area"),
            F.filter(r["keywords"], lambda k: F.contains(F.col("u"), F.upper(k))).alias("kws")),
    )
    per_course = per_course.select("source_name", hits.alias("hits"))
    first = F.get(F.filter(F.col("hits"), lambda h: F.size(h["kws"]) > 0), 0)
    decided_pair = F.when(first.isNotNull(),
                          F.struct(first["area"].alias("area"),
                                   F.get(first["kws"], 0).alias("keyword")))
    all_pairs = F.array_distinct(F.flatten(F.transform(
        F.col("hits"), lambda h: F.transform(
            h["kws"], lambda k: F.struct(h["area"].alias("area"), k.alias("keyword"))))))
    exploded = per_course.select("source_name", decided_pair.alias("d"),
                                 F.explode_outer(all_pairs).alias("p"))
    titles = exploded.where(F.col("p").isNotNull()).groupBy(
        "source_name", F.col("p.area").alias("area"), F.col("p.keyword").alias("keyword")
    ).agg(F.count(F.lit(1)).alias("titles"))
    decided = per_course.select("source_name", decided_pair.alias("d")) \
        .where(F.col("d").isNotNull()).groupBy(
            "source_name", F.col("d.area").alias("area"), F.col("d.keyword").alias("keyword")
        ).agg(F.count(F.lit(1)).alias("decided"))
    return keywords.join(titles, ["source_name", "area", "keyword"], "left") \
        .join(decided, ["source_name", "area", "keyword"], "left") \
        .select("source_name", "area", "keyword",
                F.coalesce("titles", F.lit(0)).cast("bigint").alias("titles"),
                F.coalesce("decided", F.lit(0)).cast("bigint").alias("decided"))


# --- integrity ----------------------------------------------------------------

def _violations(table: str, check: str, n: Column | DataFrame) -> DataFrame:
    return n.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                    F.col("violations").cast("bigint"))


def _count_where(df: DataFrame, cond: Column) -> DataFrame:
    return df.agg(F.count_if(cond).alias("violations"))


def _duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))


def _unknown_refs(child: DataFrame, col: str, parent: DataFrame, parent_key: str) -> DataFrame:
    keys = parent.select(F.col(parent_key).alias(col)).where(F.col(col).isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti") \
        .agg(F.count(F.lit(1)).alias("violations"))


def validate_catalog(universities: DataFrame, courses: DataFrame, modules: DataFrame,
                     requirements: DataFrame) -> DataFrame:
    """Key, not-null and reference violations per table; every check always present."""
    parts = [
        _violations("universities", "null_key",
                    _count_where(universities, F.col("university_id").isNull())),
        _violations("universities", "duplicate_key", _duplicate_rows(universities, "university_id")),
        _violations("universities", "null_name",
                    _count_where(universities, F.col("university_name").isNull())),
        _violations("degree_courses", "null_key",
                    _count_where(courses, F.col("degree_course_code").isNull())),
        _violations("degree_courses", "duplicate_key",
                    _duplicate_rows(courses, "degree_course_code")),
        _violations("degree_courses", "null_name",
                    _count_where(courses, F.col("degree_course_name").isNull())),
        _violations("degree_courses", "unknown_university",
                    _unknown_refs(courses, "university_id", universities, "university_id")),
        _violations("learning_modules", "null_key",
                    _count_where(modules, F.col("learning_code").isNull())),
        _violations("learning_modules", "duplicate_key", _duplicate_rows(modules, "learning_code")),
        _violations("learning_modules", "unknown_university",
                    _unknown_refs(modules, "university_id", universities, "university_id")),
        _violations("learning_modules", "unknown_course",
                    _unknown_refs(modules, "degree_course_code", courses, "degree_course_code")),
        _violations("admission_requirements", "null_key",
                    _count_where(requirements, F.col("requirement_id").isNull())),
        _violations("admission_requirements", "duplicate_key",
                    _duplicate_rows(requirements, "requirement_id")),
        _violations("admission_requirements", "unknown_course",
                    _unknown_refs(requirements, "degree_course_code", courses,
                                  "degree_course_code")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _duck_dups(table: str, key: str) -> str:
    return (f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} "
            f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1))")


def _duck_unknown(child: str, col: str, parent: str, key: str) -> str:
    return (f"(SELECT count(*) FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN "
            f"(SELECT {key} FROM {parent} WHERE {key} IS NOT NULL))")


VALIDATE_CATALOG_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS check_name, CAST({q} AS BIGINT) AS violations"
    for t, c, q in [
        ("universities", "null_key",
         "(SELECT count(*) FROM universities WHERE university_id IS NULL)"),
        ("universities", "duplicate_key", _duck_dups("universities", "university_id")),
        ("universities", "null_name",
         "(SELECT count(*) FROM universities WHERE university_name IS NULL)"),
        ("degree_courses", "null_key",
         "(SELECT count(*) FROM degree_courses WHERE degree_course_code IS NULL)"),
        ("degree_courses", "duplicate_key", _duck_dups("degree_courses", "degree_course_code")),
        ("degree_courses", "null_name",
         "(SELECT count(*) FROM degree_courses WHERE degree_course_name IS NULL)"),
        ("degree_courses", "unknown_university",
         _duck_unknown("degree_courses", "university_id", "universities", "university_id")),
        ("learning_modules", "null_key",
         "(SELECT count(*) FROM learning_modules WHERE learning_code IS NULL)"),
        ("learning_modules", "duplicate_key", _duck_dups("learning_modules", "learning_code")),
        ("learning_modules", "unknown_university",
         _duck_unknown("learning_modules", "university_id", "universities", "university_id")),
        ("learning_modules", "unknown_course",
         _duck_unknown("learning_modules", "degree_course_code", "degree_courses",
                       "degree_course_code")),
        ("admission_requirements", "null_key",
         "(SELECT count(*) FROM admission_requirements WHERE requirement_id IS NULL)"),
        ("admission_requirements", "duplicate_key",
         _duck_dups("admission_requirements", "requirement_id")),
        ("admission_requirements", "unknown_course",
         _duck_unknown("admission_requirements", "degree_course_code", "degree_courses",
                       "degree_course_code")),
    ]
)


def orphan_references(universities: DataFrame, courses: DataFrame, modules: DataFrame,
                      requirements: DataFrame) -> DataFrame:
    """Every stored row whose university or course reference is not in the catalog."""
    def orphans(child: DataFrame, table: str, key: str, col: str, parent: DataFrame,
                parent_key: str) -> DataFrame:
        keys = parent.select(F.col(parent_key).alias(col)).where(F.col(col).isNotNull()).distinct()
        return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti").select(
            F.lit(table).alias("child_table"), F.col(key).cast("string").alias("child_key"),
            F.lit(col).alias("ref_column"), F.col(col).alias("ref_value"))

    return orphans(courses, "degree_courses", "degree_course_code", "university_id",
                   universities, "university_id") \
        .unionByName(orphans(modules, "learning_modules", "learning_code", "university_id",
                             universities, "university_id")) \
        .unionByName(orphans(modules, "learning_modules", "learning_code", "degree_course_code",
                             courses, "degree_course_code")) \
        .unionByName(orphans(requirements, "admission_requirements", "requirement_id",
                             "degree_course_code", courses, "degree_course_code"))


ORPHAN_REFERENCES_SQL = """
SELECT 'degree_courses' AS child_table, degree_course_code AS child_key,
       'university_id' AS ref_column, university_id AS ref_value
FROM degree_courses
WHERE university_id IS NOT NULL AND university_id NOT IN (SELECT university_id FROM universities)
UNION ALL
SELECT 'learning_modules', learning_code, 'university_id', university_id FROM learning_modules
WHERE university_id IS NOT NULL AND university_id NOT IN (SELECT university_id FROM universities)
UNION ALL
SELECT 'learning_modules', learning_code, 'degree_course_code', degree_course_code
FROM learning_modules
WHERE degree_course_code IS NOT NULL
  AND degree_course_code NOT IN (SELECT degree_course_code FROM degree_courses)
UNION ALL
SELECT 'admission_requirements', requirement_id, 'degree_course_code', degree_course_code
FROM admission_requirements
WHERE degree_course_code IS NOT NULL
  AND degree_course_code NOT IN (SELECT degree_course_code FROM degree_courses)
"""


# --- duplicates and rekeying --------------------------------------------------

def legacy_duplicate_courses(courses: DataFrame, profiles: DataFrame) -> DataFrame:
    """Courses stored more than once under different codes, and the row to keep.

    Groups are (university_id, website_course, cleaned name). Group sizes and
    the kept code come from a partial aggregation and are joined back to the
    rows, so a very large group of copies is never gathered in one task.
    """
    group = ["university_id", "website_course", "clean_name"]
    rows = with_rules(courses, profiles) \
        .where(F.col("university_id").isNotNull() & F.col("website_course").isNotNull()) \
        .withColumn("clean_name", clean_text(F.col("degree_course_name")))
    groups = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("group_rows"),
        F.max_by(F.col("degree_course_code"),
                 F.struct("last_updated", "degree_course_code")).alias("keep_code"),
    ).where(F.col("group_rows") >= 2)
    return rows.join(groups, group).select(
        "degree_course_code",
        course_code(F.col("university_id"), F.col("clean_name"), F.col("website_course"),
                    F.col("code_prefix_len")).alias("group_code"),
        F.col("group_rows").cast("bigint"),
        (F.col("degree_course_code") == F.col("keep_code")).alias("keep"),
    )


def stable_codes(courses: DataFrame, profiles: DataFrame) -> DataFrame:
    """The courses with `new_code`, their stable code, and `clean_name`.

    A row with a university, a link and a profile gets the code computed from its cleaned name;
    other rows keep their code and name.
    """
    clean = clean_text(F.col("degree_course_name"))
    moves = F.col("university_id").isNotNull() & F.col("website_course").isNotNull() \
        & F.coalesce(F.col("has_profile"), F.lit(False))
    code = course_code(F.col("university_id"), clean, F.col("website_course"), F.col("code_prefix_len"))
    return with_rules(courses, profiles).select(
        *courses.columns, F.when(moves, code).otherwise(F.col("degree_course_code")).alias("new_code"),
        F.when(moves, clean).otherwise(F.col("degree_course_name")).alias("clean_name"), moves.alias("moves"))


def rekey_legacy_courses(courses: DataFrame, profiles: DataFrame) -> DataFrame:
    """The course table under stable hash codes, same-course rows merged into one.

    Among rows that get the same new code the latest (last_updated, then old code) survives.
    Rows that get none stay as they are.
    """
    cols = courses.columns
    coded = stable_codes(courses, profiles)
    others = [c for c in cols if c != "degree_course_code"]
    moved = coded.where("moves").withColumn("degree_course_name", F.col("clean_name"))
    merged = moved.groupBy("new_code").agg(
        F.max_by(F.struct(*others), F.struct("last_updated", "degree_course_code")).alias("w")
    ).select(F.col("new_code").alias("degree_course_code"), *[F.col(f"w.{c}").alias(c) for c in others])
    return coded.where("not moves").select(*cols).unionByName(merged.select(*cols))


def with_new_codes(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Carry new course codes into a table that refers to courses; adds `old_code`.

    `codes` maps each stored `degree_course_code` to its `new_code`. References to no stored
    course stay as they are.
    """
    return rows.withColumnRenamed("degree_course_code", "old_code") \
        .join(codes.withColumnRenamed("degree_course_code", "old_code"), "old_code", "left") \
        .withColumn("degree_course_code", F.coalesce("new_code", "old_code")) \
        .select(*rows.columns, "old_code")


def stale_courses(courses: DataFrame, incoming: DataFrame, as_of: datetime,
                  days: int) -> DataFrame:
    """Stored courses not updated for ``days`` days and listed by no run since then."""
    as_of_c = F.lit(as_of).cast("timestamp")
    cutoff = as_of_c - F.make_interval(days=F.lit(days))
    recent = incoming.where(F.col("run_ts") >= cutoff) \
        .where(F.col("degree_course_code").isNotNull()) \
        .select("degree_course_code").distinct()
    old = courses.where(F.col("last_updated") < cutoff)
    micros = F.unix_micros(as_of_c) - F.unix_micros(F.col("last_updated"))
    return old.join(recent, "degree_course_code", "left_anti").select(
        "degree_course_code", "university_id", "last_updated",
        F.floor(micros / F.lit(86_400_000_000)).cast("bigint").alias("days_since"))


def stale_courses_sql(as_of: datetime, days: int) -> str:
    ts = as_of.strftime("%Y-%m-%d %H:%M:%S")
    return f"""
SELECT degree_course_code, university_id, last_updated,
       CAST(floor((epoch_us(TIMESTAMPTZ '{ts}+00') - epoch_us(last_updated)) / 86400000000)
            AS BIGINT) AS days_since
FROM degree_courses
WHERE last_updated < TIMESTAMPTZ '{ts}+00' - INTERVAL {days} DAY
  AND degree_course_code NOT IN (
    SELECT degree_course_code FROM incoming_courses
    WHERE run_ts >= TIMESTAMPTZ '{ts}+00' - INTERVAL {days} DAY
      AND degree_course_code IS NOT NULL)
"""


def shared_titles_across_universities(courses: DataFrame) -> DataFrame:
    """Names, ignoring case and spacing, that two or more universities use."""
    keyed = courses.select(name_key(F.col("degree_course_name")).alias("name_key"),
                           "university_id")
    return keyed.groupBy("name_key").agg(
        F.countDistinct("university_id").alias("universities"),
        F.count(F.lit(1)).alias("courses"),
    ).where(F.col("universities") >= 2)


# --- modules and requirements ---------------------------------------------------

def module_credit_totals(modules: DataFrame, courses: DataFrame) -> DataFrame:
    """Per referenced course code: module count, credit and hour totals, catalog presence."""
    totals = modules.groupBy("degree_course_code").agg(
        F.count(F.lit(1)).alias("modules"),
        F.sum("learning_cfu").alias("total_cfu"),
        F.sum("learning_hour").alias("total_hours"),
        F.count_if(F.col("learning_cfu").isNull()).alias("missing_cfu"),
    )
    known = courses.select("degree_course_code").where(F.col("degree_course_code").isNotNull()) \
        .distinct().withColumn("known", F.lit(True))
    return totals.join(known, "degree_course_code", "left").select(
        "degree_course_code", "modules", F.col("total_cfu").cast("bigint"),
        F.col("total_hours").cast("bigint"), F.col("missing_cfu").cast("bigint"),
        F.coalesce("known", F.lit(False)).alias("known_course"))


MODULE_CREDIT_TOTALS_SQL = """
SELECT m.degree_course_code, count(*) AS modules, CAST(sum(learning_cfu) AS BIGINT) AS total_cfu,
       CAST(sum(learning_hour) AS BIGINT) AS total_hours,
       CAST(count(*) FILTER (WHERE learning_cfu IS NULL) AS BIGINT) AS missing_cfu,
       coalesce(bool_or(k.degree_course_code IS NOT NULL), false) AS known_course
FROM learning_modules m
LEFT JOIN (SELECT DISTINCT degree_course_code FROM degree_courses) k
  ON k.degree_course_code = m.degree_course_code
GROUP BY m.degree_course_code
"""


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def mandatory_requirements_per_course(requirements: DataFrame) -> DataFrame:
    """Per referenced course code: requirement counts and the distinct requirement types."""
    t = F.lower(_trim_ws(F.col("requirement_type")))
    typed = requirements.where(F.col("degree_course_code").isNotNull()) \
        .select("degree_course_code", "is_mandatory",
                F.when(t != "", t).alias("t"))
    return typed.groupBy("degree_course_code").agg(
        F.count(F.lit(1)).alias("requirements"),
        F.count_if(F.col("is_mandatory")).alias("mandatory"),
        F.count_if(F.col("is_mandatory").isNull()).alias("unknown"),
        F.sort_array(F.collect_set("t")).alias("types"),
    )


MANDATORY_REQUIREMENTS_PER_COURSE_SQL = f"""
SELECT degree_course_code, count(*) AS requirements,
       count(*) FILTER (WHERE is_mandatory) AS mandatory,
       count(*) FILTER (WHERE is_mandatory IS NULL) AS unknown,
       coalesce(list_sort(list_distinct(list(t) FILTER (WHERE t IS NOT NULL AND t <> ''))),
                []::VARCHAR[]) AS types
FROM (
  SELECT degree_course_code, is_mandatory,
         lower(regexp_replace(requirement_type,
               '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')) AS t
  FROM admission_requirements WHERE degree_course_code IS NOT NULL
)
GROUP BY degree_course_code
"""


# --- more SQL stating results, used to test them ------------------------------------------------

def _duck_clean(x: str) -> str:
    return f"trim(regexp_replace(coalesce({x}, ''), '{WHITESPACE_CLASS}+', ' ', 'g'))"


SHARED_TITLES_ACROSS_UNIVERSITIES_SQL = f"""
SELECT name_key, count(DISTINCT university_id) AS universities, count(*) AS courses
FROM (SELECT lower({_duck_clean('degree_course_name')}) AS name_key, university_id
      FROM degree_courses)
GROUP BY name_key HAVING count(DISTINCT university_id) >= 2
"""

LEGACY_DUPLICATE_COURSES_SQL = f"""
WITH {_DUCK_RULES},
rows AS (
  SELECT c.*, r.code_prefix_len, {_duck_clean('c.degree_course_name')} AS clean_name
  FROM degree_courses c LEFT JOIN rules r USING (university_id)
  WHERE c.university_id IS NOT NULL AND c.website_course IS NOT NULL
),
g AS (
  SELECT *, count(*) OVER (PARTITION BY university_id, website_course, clean_name) AS group_rows,
         row_number() OVER (PARTITION BY university_id, website_course, clean_name
                            ORDER BY last_updated DESC, degree_course_code DESC) AS rn
  FROM rows
)
SELECT degree_course_code,
       {_duck_code('university_id', 'clean_name', 'website_course', 'code_prefix_len')} AS group_code,
       group_rows, rn = 1 AS keep
FROM g WHERE group_rows >= 2
"""

_OTHER_COURSE_COLS = ("degree_course_language, degree_course_period_years, degree_course_type, "
                      "programme_access, academic_year, course_area, remote_mode, tuition_fees, "
                      "website_university, website_course, university_id, last_updated")

REKEY_LEGACY_COURSES_SQL = f"""
WITH {_DUCK_RULES},
r AS (
  SELECT c.*, rl.code_prefix_len, rl.university_id IS NOT NULL AS has_profile,
         {_duck_clean('c.degree_course_name')} AS clean
  FROM degree_courses c LEFT JOIN rules rl USING (university_id)
),
moved AS (
  SELECT *, {_duck_code('university_id', 'clean', 'website_course', 'code_prefix_len')} AS new_code
  FROM r WHERE university_id IS NOT NULL AND website_course IS NOT NULL AND has_profile
  QUALIFY row_number() OVER (PARTITION BY new_code
                             ORDER BY last_updated DESC, degree_course_code DESC) = 1
)
SELECT new_code AS degree_course_code, clean AS degree_course_name, {_OTHER_COURSE_COLS}
FROM moved
UNION ALL
SELECT degree_course_code, degree_course_name, {_OTHER_COURSE_COLS}
FROM r WHERE NOT (university_id IS NOT NULL AND website_course IS NOT NULL AND has_profile)
"""

_KW_HIT = "contains(cp.u, upper(replace(k, 'ß', 'ss')))"

AREA_KEYWORD_COVERAGE_SQL = f"""
WITH kw AS (
  SELECT DISTINCT source_name, rule.area AS area, unnest(rule.keywords) AS keyword
  FROM (SELECT source_name, unnest(area_rules) AS rule FROM site_profiles)
),
cp AS (
  SELECT p.source_name, c.degree_course_code,
         {_duck_upper('c.degree_course_name')} AS u, p.area_rules
  FROM degree_courses c JOIN site_profiles p ON c.university_id = p.university_id
),
firsts AS (
  SELECT source_name, u,
         list_filter(area_rules, lambda r: len(list_filter(r.keywords, lambda k: {_KW_HIT})) > 0)[1]
           AS rule
  FROM cp
),
decided AS (
  SELECT source_name, rule.area AS area,
         list_filter(rule.keywords, lambda k: contains(u, upper(replace(k, 'ß', 'ss'))))[1]
           AS keyword,
         count(*) AS n
  FROM firsts WHERE rule IS NOT NULL GROUP BY ALL
),
titles AS (
  SELECT kw.source_name, kw.area, kw.keyword, count(*) AS n
  FROM kw JOIN cp ON cp.source_name = kw.source_name
  WHERE contains(cp.u, upper(replace(kw.keyword, 'ß', 'ss')))
  GROUP BY ALL
)
SELECT kw.source_name, kw.area, kw.keyword, coalesce(t.n, 0) AS titles,
       coalesce(d.n, 0) AS decided
FROM kw
LEFT JOIN titles t ON t.source_name = kw.source_name AND t.area = kw.area
                  AND t.keyword = kw.keyword
LEFT JOIN decided d ON d.source_name = kw.source_name AND d.area = kw.area
                   AND d.keyword = kw.keyword
"""

