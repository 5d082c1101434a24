"""Tidying the module and requirement tables: languages, semesters, repeated text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.text import WHITESPACE_CLASS
from campusflow.operators.learn import LANGUAGE_SPELLINGS

# Semester spellings, lower-cased and trimmed, and the semester meant.
SEMESTER_SPELLINGS = {
    "1": "first", "first": "first", "i semestre": "first", "1st": "first",
    "2": "second", "second": "second", "ii semestre": "second", "2nd": "second",
    "annual": "annual", "annuale": "annual", "year": "annual",
}


def _spelling(c: Column) -> Column:
    trimmed = F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")
    return F.lower(F.regexp_replace(trimmed, f"{WHITESPACE_CLASS}+", " "))


def _lookup(spark: SparkSession, mapping: dict[str, str], value: str) -> DataFrame:
    return spark.createDataFrame(list(mapping.items()), f"spelling string, {value} string")


def module_language_mix(spark: SparkSession, modules: DataFrame) -> DataFrame:
    """Per referenced course: modules per normalised teaching language, and their share.

    Spellings such as 'EN', ' English ' and 'Inglese' count as one language;
    unknown spellings keep their cleaned form, and a NULL language is its own row.
    """
    spell = _lookup(spark, LANGUAGE_SPELLINGS, "language")
    rows = modules.where(F.col("degree_course_code").isNotNull()).select(
        "degree_course_code", _spelling(F.col("learning_language")).alias("spelling"))
    named = rows.join(F.broadcast(spell), "spelling", "left").select(
        "degree_course_code", F.coalesce("language", "spelling").alias("language"))
    counts = named.groupBy("degree_course_code", "language").agg(
        F.count(F.lit(1)).alias("modules"))
    totals = named.groupBy("degree_course_code").agg(F.count(F.lit(1)).alias("total"))
    return counts.join(totals, "degree_course_code").select(
        "degree_course_code", "language", "modules",
        (F.col("modules") / F.col("total")).cast("double").alias("share"))


def _duck_spelling(x: str) -> str:
    trimmed = f"regexp_replace({x}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"
    return f"lower(regexp_replace({trimmed}, '{WHITESPACE_CLASS}+', ' ', 'g'))"


def _duck_values(mapping: dict[str, str]) -> str:
    def q(s: str) -> str:
        return "'" + s.replace("'", "''") + "'"
    return ", ".join(f"({q(k)}, {q(v)})" for k, v in mapping.items())


MODULE_LANGUAGE_MIX_SQL = f"""
WITH spell(spelling, language) AS (VALUES {_duck_values(LANGUAGE_SPELLINGS)}),
named AS (
  SELECT m.degree_course_code, coalesce(s.language, m.spelling) AS language
  FROM (SELECT degree_course_code, {_duck_spelling('learning_language')} AS spelling
        FROM learning_modules WHERE degree_course_code IS NOT NULL) m
  LEFT JOIN spell s ON s.spelling = m.spelling
)
SELECT degree_course_code, language, count(*) AS modules,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY degree_course_code) AS share
FROM named GROUP BY degree_course_code, language
"""


def semester_normalisation(spark: SparkSession, modules: DataFrame) -> DataFrame:
    """Each distinct semester spelling with its normalised semester and module count.

    A spelling with no known meaning gets a NULL semester, so new spellings show
    up for review; a NULL spelling is its own row.
    """
    spell = _lookup(spark, SEMESTER_SPELLINGS, "normalised")
    counts = modules.groupBy("semester").agg(F.count(F.lit(1)).alias("modules"))
    return counts.withColumn("spelling", _spelling(F.col("semester"))) \
        .join(F.broadcast(spell), "spelling", "left") \
        .select("semester", "normalised", "modules")


SEMESTER_NORMALISATION_SQL = f"""
WITH spell(spelling, normalised) AS (VALUES {_duck_values(SEMESTER_SPELLINGS)})
SELECT c.semester, s.normalised, c.modules
FROM (SELECT semester, count(*) AS modules FROM learning_modules GROUP BY semester) c
LEFT JOIN spell s ON s.spelling = {_duck_spelling('c.semester')}
"""


def _sentences(c: Column) -> Column:
    broken = F.regexp_replace(c, "([.!?])" + WHITESPACE_CLASS + "+", "$1\n")
    parts = F.split(broken, "[\\n\\r]+")
    trimmed = F.transform(
        parts, lambda p: F.regexp_replace(p, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", ""))
    return F.filter(trimmed, lambda p: p != "")


def requirement_text_dedup(requirements: DataFrame) -> DataFrame:
    """Requirement descriptions with repeated sentences and lines collapsed.

    Sentences end at '.', '!' or '?' followed by white space, or at a line
    break; each distinct sentence is kept once, in first-seen order, and
    ``repeats`` counts the copies dropped.
    """
    s = requirements.select("requirement_id", _sentences(F.col("requirement_description"))
                            .alias("all"))
    return s.select(
        "requirement_id",
        F.array_distinct("all").alias("sentences"),
        (F.size("all") - F.size(F.array_distinct("all"))).cast("bigint").alias("repeats"),
        F.array_join(F.array_distinct("all"), " ").alias("description"))


REQUIREMENT_TEXT_DEDUP_SQL = f"""
WITH s AS (
  SELECT requirement_id,
         list_filter(list_transform(
           regexp_split_to_array(
             regexp_replace(requirement_description, '([.!?]){WHITESPACE_CLASS}+', '\\1' || chr(10), 'g'),
             '[\\n\\r]+'),
           lambda p: regexp_replace(p, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')),
           lambda p: p <> '') AS all_s
  FROM admission_requirements
),
d AS (
  SELECT requirement_id, all_s,
         list_filter(all_s, lambda x, i: list_position(all_s, x) = i) AS sentences
  FROM s
)
SELECT requirement_id, sentences, CAST(len(all_s) - len(sentences) AS BIGINT) AS repeats,
       array_to_string(sentences, ' ') AS description
FROM d
"""


# Function words that mark a sentence's language (lower case); words shared by
# the languages, such as 'in', are left out.
SENTENCE_WORDS = {
    "English": ["the", "of", "and", "to", "a", "is", "are", "must", "or", "with", "be",
                "by", "at", "for", "an", "their", "than"],
    "German": ["der", "die", "das", "und", "mit", "ist", "sind", "werden", "für", "von",
               "ein", "eine", "benötigen", "nicht", "oder"],
    "Italian": ["il", "lo", "la", "di", "della", "del", "deve", "una", "un", "e", "per",
                "con", "dei", "delle", "sono", "essere"],
}


def requirement_sentence_languages(spark: SparkSession, requirements: DataFrame) -> DataFrame:
    """The language of each distinct sentence of each requirement description.

    Sentences are split as in ``requirement_text_dedup``; each sentence's words
    vote through short lists of function words, and the language with the most
    hits wins (ties by name); a sentence with no hit is 'unknown'.
    """
    vocab = spark.createDataFrame(
        [(w, lang) for lang, ws in SENTENCE_WORDS.items() for w in ws],
        "word string, language string")
    sentences = requirements.select(
        "requirement_id",
        F.posexplode(F.array_distinct(_sentences(F.col("requirement_description"))))
        .alias("sentence_pos", "sentence"))
    words = sentences.select(
        "requirement_id", "sentence_pos",
        F.explode(F.regexp_extract_all(F.lower("sentence"), F.lit("\\p{L}+"), 0)).alias("word"))
    votes = words.join(F.broadcast(vocab), "word").groupBy(
        "requirement_id", "sentence_pos", "language").agg(F.count(F.lit(1)).alias("hits"))
    # At most one vote row per language, so each sentence's list is short.
    best = votes.groupBy("requirement_id", "sentence_pos").agg(
        F.get(F.sort_array(F.collect_list(F.struct((-F.col("hits")).alias("neg"), "language"))),
              0).alias("b"))
    return sentences.join(best, ["requirement_id", "sentence_pos"], "left").select(
        "requirement_id", F.col("sentence_pos").cast("int"), "sentence",
        F.coalesce(F.col("b.language"), F.lit("unknown")).alias("language"),
        F.coalesce(-F.col("b.neg"), F.lit(0)).cast("bigint").alias("hits"))


def _sentence_languages_sql() -> str:
    vocab = ", ".join(f"('{w}', '{lang}')" for lang, ws in SENTENCE_WORDS.items() for w in ws)
    return f"""
WITH vocab(word, language) AS (VALUES {vocab}),
s AS (
  SELECT requirement_id,
         list_filter(list_transform(
           regexp_split_to_array(
             regexp_replace(requirement_description, '([.!?]){WHITESPACE_CLASS}+', '\\1' || chr(10), 'g'),
             '[\\n\\r]+'),
           lambda p: regexp_replace(p, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')),
           lambda p: p <> '') AS all_s
  FROM admission_requirements
),
d AS (
  SELECT requirement_id, list_filter(all_s, lambda x, i: list_position(all_s, x) = i) AS ss
  FROM s
),
sent AS (
  SELECT requirement_id, CAST(generate_subscripts(ss, 1) - 1 AS INTEGER) AS sentence_pos,
         unnest(ss) AS sentence
  FROM d
),
words AS (
  SELECT requirement_id, sentence_pos,
         unnest(regexp_extract_all(lower(sentence), '\\p{{L}}+')) AS word
  FROM sent
),
votes AS (
  SELECT requirement_id, sentence_pos, language, count(*) AS hits
  FROM words JOIN vocab USING (word) GROUP BY ALL
),
best AS (
  SELECT * FROM votes QUALIFY row_number() OVER (
    PARTITION BY requirement_id, sentence_pos ORDER BY hits DESC, language) = 1
)
SELECT s.requirement_id, s.sentence_pos, s.sentence, coalesce(b.language, 'unknown') AS language,
       coalesce(b.hits, 0) AS hits
FROM sent s LEFT JOIN best b USING (requirement_id, sentence_pos)
"""


REQUIREMENT_SENTENCE_LANGUAGES_SQL = _sentence_languages_sql()
