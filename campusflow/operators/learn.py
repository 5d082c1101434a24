"""Learned fills for the catalog: subject areas, degree types, teaching language.

The classifiers are Spark ML pipelines, trained and applied on the cluster:
tokens are built with JVM column functions, hashed into sparse vectors, and
fed to a multinomial logistic regression. A fixed fifth of the labelled rows,
chosen by a hash of the course code, is held out to measure accuracy.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.text import clean_text

NUM_FEATURES = 1 << 16
HOLD_OUT_BUCKETS = 5  # one bucket of five is held out: 20%


def held_out(code: Column) -> Column:
    """The fixed evaluation fifth of the rows, chosen by a hash of the code."""
    return F.pmod(F.xxhash64(code), F.lit(HOLD_OUT_BUCKETS)) == 0


def _grams(word: Column, n: int) -> Column:
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(word) - (n - 1), F.lit(1))),
                       lambda i: F.concat(F.lit(f"{n}:"), F.substring(word, i, n)))


def title_tokens(name: Column, university_id: Column, keep_case: bool = False) -> Column:
    """Words, character 3- to 5-grams, the university, and university-token pairs."""
    text = clean_text(name)
    text = text if keep_case else F.lower(text)
    words = F.regexp_extract_all(text, F.lit("[\\p{L}\\p{Nd}]+"), 0)
    grams = F.flatten(F.transform(
        words, lambda w: F.concat(_grams(w, 3), _grams(w, 4), _grams(w, 5))))
    uid = F.concat(F.lit("u="), F.coalesce(university_id, F.lit("?")))
    crosses = F.transform(F.concat(words, grams), lambda w: F.concat(uid, F.lit("|"), w))
    return F.concat(words, grams, F.array(uid), crosses)


def _pipeline(label: str) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol=label, outputCol="label", handleInvalid="skip"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=40,
                           regParam=0.0005, family="multinomial"),
    ])


def _spread(courses: DataFrame) -> DataFrame:
    """The courses dealt evenly over all cores, in a fixed order.

    A stored table may be read by few tasks, or by one. Every pass of the training would then
    keep most cores waiting.
    """
    code = "degree_course_code"
    cores = courses.sparkSession.sparkContext.defaultParallelism
    return courses.select(code, "university_id", "degree_course_name", "degree_course_type", "course_area") \
        .repartition(cores, code).sortWithinPartitions(code)


def _predict(model: PipelineModel, rows: DataFrame, out: str) -> DataFrame:
    # The label indexer only serves training; rows to score may have no label.
    labels = model.stages[0].labels
    scored = PipelineModel(model.stages[1:]).transform(rows)
    scored = IndexToString(inputCol="prediction", outputCol=out, labels=labels).transform(scored)
    return scored.withColumn("confidence", F.array_max(vector_to_array("probability")))


# --- subject areas --------------------------------------------------------------------

def _area_rows(courses: DataFrame) -> DataFrame:
    return courses.select("degree_course_code", "course_area",
                          title_tokens(F.col("degree_course_name"), F.col("university_id"))
                          .alias("tokens"))


def train_area_classifier(courses: DataFrame) -> PipelineModel:
    """Fit on labelled courses (area neither NULL nor 'Other') outside the held-out fifth."""
    labelled = _area_rows(_spread(courses)).where(
        F.col("course_area").isNotNull() & (F.col("course_area") != "Other"))
    return _pipeline("course_area").fit(labelled.where(~held_out(F.col("degree_course_code"))))


def area_classifier_accuracy(courses: DataFrame, model: PipelineModel) -> float:
    labelled = _area_rows(courses).where(
        F.col("course_area").isNotNull() & (F.col("course_area") != "Other"))
    test = labelled.where(held_out(F.col("degree_course_code")))
    scored = _predict(model, test, "predicted_area")
    row = scored.agg(F.avg((F.col("predicted_area") == F.col("course_area")).cast("double"))).first()
    return float(row[0]) if row[0] is not None else 0.0


def learn_area_classifier(courses: DataFrame) -> DataFrame:
    """Suggested area, with its probability, for courses the rules leave unclassified."""
    model = train_area_classifier(courses)
    todo = _area_rows(_spread(courses)).where(
        F.col("course_area").isNull() | (F.col("course_area") == "Other"))
    return _predict(model, todo, "predicted_area").select(
        "degree_course_code", "predicted_area", "confidence")


# --- degree types ---------------------------------------------------------------------

def _type_rows(df: DataFrame, key: str) -> DataFrame:
    return df.select(key, "university_id", "degree_course_type",
                     title_tokens(F.col("degree_course_name"), F.col("university_id"),
                                  keep_case=True).alias("tokens"))


def train_degree_type_classifier(courses: DataFrame) -> PipelineModel:
    rows = _type_rows(_spread(courses), "degree_course_code").where(F.col("degree_course_type").isNotNull())
    return _pipeline("degree_course_type").fit(rows.where(~held_out(F.col("degree_course_code"))))


def degree_type_accuracy(courses: DataFrame, model: PipelineModel) -> tuple[float, float]:
    """Held-out accuracy of the model, and of each university's most frequent training type."""
    rows = _type_rows(courses, "degree_course_code").where(F.col("degree_course_type").isNotNull())
    train = rows.where(~held_out(F.col("degree_course_code")))
    test = rows.where(held_out(F.col("degree_course_code")))
    scored = _predict(model, test, "predicted_type")
    acc = scored.agg(F.avg((F.col("predicted_type") == F.col("degree_course_type"))
                           .cast("double"))).first()[0]
    majority = train.groupBy("university_id", "degree_course_type").count() \
        .groupBy("university_id").agg(
            F.max_by("degree_course_type", F.struct("count", "degree_course_type")).alias("m"))
    base = test.join(majority, "university_id", "left").agg(
        F.avg(F.coalesce(F.col("m") == F.col("degree_course_type"), F.lit(False)).cast("double"))
    ).first()[0]
    return float(acc or 0.0), float(base or 0.0)


def learn_degree_type_classifier(courses: DataFrame, incoming: DataFrame) -> DataFrame:
    """Predicted degree type for each incoming record that arrived without one."""
    model = train_degree_type_classifier(courses)
    todo = _type_rows(incoming.where(F.col("degree_course_type").isNull())
                      .dropDuplicates(["record_id"]), "record_id")
    return _predict(model, todo, "predicted_type").select(
        "record_id", "predicted_type", "confidence")


# --- teaching language -------------------------------------------------------------------

# Spellings of module languages, lower-cased and trimmed, and the language meant.
LANGUAGE_SPELLINGS = {
    "english": "English", "en": "English", "eng": "English", "inglese": "English",
    "englisch": "English", "anglais": "English",
    "italian": "Italian", "it": "Italian", "ita": "Italian", "italiano": "Italian",
    "german": "German", "de": "German", "deutsch": "German", "tedesco": "German",
    "french": "French", "fr": "French", "français": "French", "francese": "French",
    "spanish": "Spanish", "es": "Spanish", "español": "Spanish", "spagnolo": "Spanish",
    "english/italian": "English/Italian", "italian/english": "English/Italian",
}

# Words that mark a course title as written in a language (lower case).
TITLE_WORDS = {
    "Italian": ["laurea", "magistrale", "triennale", "corso", "economia", "finanza",
                "ingegneria", "scienze", "della", "delle", "di", "e", "per"],
    "German": ["und", "der", "die", "für", "wirtschaft", "wirtschaftsinformatik",
               "maschinenbau", "wissenschaft", "studiengang"],
    "English": ["and", "of", "in", "the", "science", "engineering", "management", "studies",
                "business", "life", "with", "for", "bachelor", "master"],
    "French": ["des", "et", "humaine", "géographie", "licence",
               "économie", "droit"],
    "Spanish": ["grado", "máster", "y", "del", "ciencias", "derecho", "economía"],
}


def detect_course_language(spark, courses: DataFrame, modules: DataFrame) -> DataFrame:
    """Teaching language of each course from its modules, else its title, else as stored.

    Module languages are normalised and the most common one per course wins;
    without modules, title words vote; with neither, the stored language stays.
    confidence is the share of the winning votes.
    """
    spell = spark.createDataFrame(list(LANGUAGE_SPELLINGS.items()), "spelling string, lang string")
    mods = modules.where(F.col("degree_course_code").isNotNull()).select(
        "degree_course_code",
        F.lower(F.btrim(F.regexp_replace(F.col("learning_language"),
                                         "[\\s\\x{A0}]+", " "))).alias("spelling"))
    votes = mods.join(F.broadcast(spell), "spelling").groupBy("degree_course_code", "lang") \
        .agg(F.count(F.lit(1)).alias("n"))
    by_modules = votes.groupBy("degree_course_code").agg(
        F.max_by("lang", F.struct("n", "lang")).alias("module_lang"),
        (F.max("n") / F.sum("n")).alias("module_share"))
    vocab = spark.createDataFrame(
        [(w, lang) for lang, ws in TITLE_WORDS.items() for w in ws], "word string, lang string")
    words = courses.select("degree_course_code", F.explode(F.regexp_extract_all(
        F.lower(F.col("degree_course_name")), F.lit("\\p{L}+"), 0)).alias("word"))
    hits = words.join(F.broadcast(vocab), "word").groupBy("degree_course_code", "lang") \
        .agg(F.count(F.lit(1)).alias("n"))
    by_title = hits.groupBy("degree_course_code").agg(
        F.max_by("lang", F.struct("n", "lang")).alias("title_lang"),
        (F.max("n") / F.sum("n")).alias("title_share"))
    out = courses.select("degree_course_code", "degree_course_language") \
        .join(by_modules, "degree_course_code", "left").join(by_title, "degree_course_code", "left")
    evidence = F.when(F.col("module_lang").isNotNull(), F.lit("modules")) \
        .when(F.col("title_lang").isNotNull(), F.lit("title")).otherwise(F.lit("stored"))
    return out.select(
        "degree_course_code",
        F.col("degree_course_language").alias("stored_language"),
        F.coalesce("module_lang", "title_lang", "degree_course_language").alias("detected_language"),
        evidence.alias("evidence"),
        F.coalesce("module_share", "title_share", F.lit(None).cast("double")).alias("confidence"))
