"""Fixed schemas of the catalog tables and of the job's inputs.

The catalog schemas fix how tables are stored: every reader applies them, every
writer produces them, and no table is ever inferred or migrated.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


UNIVERSITIES = _schema(
    ("university_id", S),
    ("university_name", S),
    ("university_city", S),
    ("university_region", S),
    ("university_website", S),
    ("university_email", S),
    ("university_phone", S),
    ("university_ranking_national", L),
    ("university_ranking_world", L),
    ("last_updated", TS),
)

DEGREE_COURSES = _schema(
    ("degree_course_code", S),
    ("degree_course_name", S),
    ("degree_course_language", S),
    ("degree_course_period_years", L),
    ("degree_course_type", S),
    ("programme_access", S),
    ("academic_year", S),
    ("course_area", S),
    ("remote_mode", S),
    ("tuition_fees", S),
    ("website_university", S),
    ("website_course", S),
    ("university_id", S),
    ("last_updated", TS),
)

LEARNING_MODULES = _schema(
    ("learning_code", S),
    ("learning_ssd", S),
    ("learning_cfu", L),
    ("learning_hour", L),
    ("learning_language", S),
    ("learning_ref", S),
    ("degree_course_code", S),
    ("university_id", S),
    ("semester", S),
)

ADMISSION_REQUIREMENTS = _schema(
    ("requirement_id", S),
    ("requirement_type", S),
    ("requirement_description", S),
    ("is_mandatory", B),
    ("degree_course_code", S),
)

# The four catalog tables, in catalog order, with their primary keys.
CATALOG = {
    "universities": (UNIVERSITIES, "university_id"),
    "degree_courses": (DEGREE_COURSES, "degree_course_code"),
    "learning_modules": (LEARNING_MODULES, "learning_code"),
    "admission_requirements": (ADMISSION_REQUIREMENTS, "requirement_id"),
}

# The 13 fields of a course record: every degree_courses column but last_updated.
RECORD_COLUMNS = [f.name for f in DEGREE_COURSES.fields if f.name != "last_updated"]

# The nine institution fields of a university record.
INSTITUTION_COLUMNS = [f.name for f in UNIVERSITIES.fields if f.name != "last_updated"]

# Institution fields a university batch must carry; the others may be absent.
UNIVERSITY_REQUIRED = [
    "university_id",
    "university_name",
    "university_city",
    "university_region",
    "university_website",
]

SELECTOR = _schema(("tag", S), ("class_token", S), ("href_regex", S))
AREA_RULE = _schema(("area", S), ("keywords", T.ArrayType(S)))
DEFAULTS = _schema(
    ("language", S), ("access", S), ("academic_year", S), ("mode", S), ("fees", S)
)

SITE_PROFILES = _schema(
    ("source_name", S),
    ("source_order", I),
    *[(f.name, f.dataType) for f in UNIVERSITIES.fields if f.name != "last_updated"],
    ("base_url", S),
    ("selectors", T.ArrayType(SELECTOR)),
    ("max_items", I),
    ("title_from", S),
    ("heading_tags", T.ArrayType(S)),
    ("code_prefix_len", I),
    ("degree_from", S),
    ("area_rules", T.ArrayType(AREA_RULE)),
    ("defaults", DEFAULTS),
    ("enabled", B),
)

LISTING_SEEDS = _schema(
    ("seed_id", L),
    ("source_name", S),
    ("seed_pos", L),
    ("path", S),
    ("level", S),
    ("added_at", TS),
)

CRAWLED_PAGES = _schema(
    ("fetch_id", L),
    ("url", S),
    ("fetched_at", TS),
    ("http_status", I),
    ("content_type", S),
    ("html", S),
)

INCOMING_COURSES = _schema(
    ("record_id", L),
    ("run_id", L),
    ("run_ts", TS),
    ("source_name", S),
    ("seed_pos", L),
    ("item_pos", I),
    *[(f.name, f.dataType) for f in DEGREE_COURSES.fields if f.name != "last_updated"],
)

INPUTS = {
    "site_profiles": SITE_PROFILES,
    "listing_seeds": LISTING_SEEDS,
    "crawled_pages": CRAWLED_PAGES,
    "incoming_courses": INCOMING_COURSES,
}

ALL_TABLES = {**INPUTS, **{name: schema for name, (schema, _) in CATALOG.items()}}
