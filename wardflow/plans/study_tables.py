"""Jobs that prepare study inputs: cohort counts, oxygenation, sequences and reduced text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from wardflow.functions import text as tx
from wardflow.functions.time import age_years
from wardflow.operators import cohort, events as ev, features, gaps, labels, notes, scores
from wardflow.operators.cohort import DISCHARGE
from wardflow.plans import hospital
from wardflow.plans.notes import merged
from wardflow.session import work_dir
from wardflow.sources.sinks import materialize
from wardflow.sources.tables import Tables, read_table

FLOW_STEPS = ("discharge summary", "adult", "icu stay", "no error", "survived", "distinct text")
SEQUENCE_MEASURES = ("heartrate", "resprate", "sysbp")


def cohort_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes, admissions and patients left after each selection step of the readmission study.

    Every note gets the number of steps that it passes in order. A patient or
    admission is left at a step if any of its notes is, so one maximum per id
    serves all steps.
    """
    admissions = read_table(spark, tables_dir, "admissions").select("hadm_id", "admittime", "deathtime").dropDuplicates(["hadm_id"])
    patients = read_table(spark, tables_dir, "patients").select("subject_id", "dob").dropDuplicates(["subject_id"])
    stays = read_table(spark, tables_dir, "icustays").select("hadm_id", F.lit(True).alias("in_icu")).distinct()
    seen = (read_table(spark, tables_dir, "noteevents")
             .select("row_id", "subject_id", "hadm_id", "category", "iserror", F.sha2("text", 256).alias("text_key"))
             .join(admissions, "hadm_id", "left").join(patients, "subject_id", "left").join(stays, "hadm_id", "left"))
    rules = [F.col("category") == DISCHARGE, age_years("dob", "admittime") > 18, F.col("in_icu"),
             F.col("iserror").isNull(), F.col("deathtime").isNull()]
    passed = F.lit(len(rules))
    for step, rule in reversed(list(enumerate(rules))):
        passed = F.when(F.coalesce(rule, F.lit(False)), passed).otherwise(step)
    seen = seen.select("row_id", "subject_id", "hadm_id", "text_key", passed.alias("passed"))
    last = (seen.where((F.col("passed") == len(rules)) & F.col("text_key").isNotNull())
            .groupBy("text_key").agg(F.max(F.struct("row_id", "subject_id", "hadm_id")).alias("kept"))
            .select("kept.*", F.lit(len(FLOW_STEPS)).alias("passed")))
    seen = seen.drop("text_key").unionByName(last)

    def left(rows: DataFrame, name: str, steps: range) -> DataFrame:
        return rows.agg(F.array(*(F.count_if(F.col("passed") >= step) for step in steps)).alias(name))

    counts = left(seen.where(F.col("passed") < len(FLOW_STEPS)), "before", range(1, len(FLOW_STEPS)))
    counts = counts.crossJoin(left(last, "distinct", range(len(FLOW_STEPS), len(FLOW_STEPS) + 1)))
    for name, key in (("admissions", "hadm_id"), ("patients", "subject_id")):
        best = seen.where(F.col(key).isNotNull()).groupBy(key).agg(F.max("passed").alias("passed"))
        counts = counts.crossJoin(left(best, name, range(1, len(FLOW_STEPS) + 1)))
    rows = counts.select(F.explode(F.arrays_zip(
        F.sequence(F.lit(1), F.lit(len(FLOW_STEPS))).alias("step"), F.array(*map(F.lit, FLOW_STEPS)).alias("rule"),
        F.concat("before", "distinct").alias("notes"), "admissions", "patients")).alias("row"))
    return rows.select("row.*")


def worst_oxygenation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scores.worst_oxygenation(t.icustays, t.derived_events, t.chartevents)


def flatten_sequences(spark: SparkSession, tables_dir: str, steps: int = 5) -> DataFrame:
    """The last readings of three vital signs per ICU stay, one column per measure and step back."""
    measures = [m for m in ev.VITAL_MEASURES if m.name in SEQUENCE_MEASURES]
    events = (read_table(spark, tables_dir, "chartevents")
              .where(ev.measure_filter(measures) & ev.not_error() & F.col("icustay_id").isNotNull() & F.col("charttime").isNotNull())
              .select("row_id", "icustay_id", "itemid", "charttime", "valuenum").distinct())
    readings = None
    for m in measures:
        own = events.select("icustay_id", "charttime", "row_id", F.lit(m.name).alias("measure"),
                            m.value(F.col("itemid"), F.col("valuenum")).alias("value")).where("value is not null")
        readings = own if readings is None else readings.unionByName(own)
    latest = Window.partitionBy("icustay_id", "measure").orderBy(F.desc("charttime"), F.desc("row_id"))
    recent = readings.withColumn("back", F.row_number().over(latest) - 1).where(F.col("back") < steps)
    return recent.groupBy("icustay_id").agg(*(
        F.max(F.when((F.col("measure") == name) & (F.col("back") == back), F.col("value"))).alias(f"{name}_t{back}")
        for name in SEQUENCE_MEASURES for back in range(steps - 1, -1, -1)))


def _reduced(words: DataFrame, roots: DataFrame) -> DataFrame:
    """Each row's `word` as its root, where the lexicon has one."""
    return words.join(roots, "word", "left").withColumn("word", F.coalesce("root", "word")).drop("root")


def _regrouped(docs: DataFrame, words: DataFrame) -> DataFrame:
    """(hadm_id, tokens): the words of each document in their places; no words give an empty list."""
    kept = words.groupBy("hadm_id").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("kept"))
    return docs.select("hadm_id").join(kept, "hadm_id", "left").select(
        "hadm_id", F.coalesce(F.col("kept.word"), F.array().cast("array<string>")).alias("tokens"))


def root_words(docs: DataFrame, word_lists: DataFrame) -> DataFrame:
    """(hadm_id, tokens): normalised texts as root words of the lexicon, without the words of any stop word list."""
    lists = word_lists.select("line_no", "list_name", tx.normalize_text("word").alias("word"), tx.normalize_text("root").alias("root"))
    roots = (lists.where("list_name = 'lexicon' and word != '' and root != '' and not contains(word, ' ') and not contains(root, ' ')")
             .groupBy("word").agg(F.min_by("root", "line_no").alias("root")))
    stops = _reduced(lists.where("list_name != 'lexicon'").select(F.explode(F.split("word", " ")).alias("word")), roots).distinct()
    words = docs.select("hadm_id", F.posexplode(tx.tokens(tx.normalize_text("text"))).alias("place", "word"))
    return _regrouped(docs, _reduced(words, roots).join(stops, "word", "left_anti"))


def reduce_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discharge text as root words of the lexicon, without the words of any stop word list."""
    return root_words(merged(spark, tables_dir).select("hadm_id", "text"), read_table(spark, tables_dir, "word_lists"))


def strip_headers_heavy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discharge text without masked spans, header labels, punctuation and general stop words, as root words."""
    lists = read_table(spark, tables_dir, "word_lists").select(
        "line_no", "list_name", tx.strip_signs("word").alias("word"), tx.strip_signs("root").alias("root"))
    roots = lists.where("list_name = 'lexicon' and root is not null").groupBy("word").agg(F.min_by("root", "line_no").alias("root"))
    stops = lists.where("list_name = 'general'").select("word").distinct()
    docs = merged(spark, tables_dir).select("hadm_id", tx.strip_signs(tx.strip_headers("text", tx.PERSONAL_LABELS)).alias("text"))
    words = docs.select("hadm_id", F.posexplode(F.split("text", r"(?U)\s+")).alias("place", "word")).where("word != ''")
    kept = _reduced(words.join(stops, "word", "left_anti"), roots).join(stops, "word", "left_anti")
    return _regrouped(docs, kept).select("hadm_id", F.array_join("tokens", " ").alias("text"))


def readmission_study_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The readmission study's table: a row per adult, surviving ICU admission that keeps a note.

    Of equal notes only the last counts, and only admissions with a note left
    count as readmissions. The table is saved at `path` or in a new folder below
    the checkpoint root.
    """
    t = Tables(spark, tables_dir)
    found = cohort.note_cohort(t.noteevents, t.patients, t.admissions, t.icustays).dropDuplicates(["row_id"])
    kept = materialize(found.join(notes.dedup_exact_text(found).select("row_id"), "row_id", "left_semi"),
                       f"{work_dir(spark, 'readmission_study_notes')}")
    stays = kept.select("hadm_id", "subject_id", "admittime", "dischtime", "age", "gender", "marital_status", "insurance").dropDuplicates(["hadm_id"])
    gaps_to_next = labels.readmission_label(stays).select("hadm_id", "hours_to_next", F.col("label").alias("target"))
    texts = notes.merge_notes(t.noteevents.join(kept.select("row_id"), "row_id", "left_semi"))
    clean = root_words(texts.select("hadm_id", tx.scrub("text").alias("text")), read_table(spark, tables_dir, "word_lists"))
    table = stays.join(gaps_to_next, "hadm_id").join(clean, "hadm_id").select(
        "hadm_id", "subject_id", "admittime", "dischtime", "age", features.band("age", (18, 45, 65, 85)).alias("agecat"), "gender",
        "marital_status", "insurance", "hours_to_next", "target", F.array_join("tokens", " ").alias("clean"))
    return materialize(table, path or work_dir(spark, "readmission_study_table"))


def admission_measures(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    """The laboratory, vital and urine summaries side by side, a row per admission; `how` joins them."""
    t = Tables(spark, tables_dir)
    return (ev.lab_summary(t.labevents).drop("subject_id").join(ev.vital_summary(t.chartevents), "hadm_id", how)
            .join(ev.urine_summary(t.outputevents), "hadm_id", how))


def stay_study_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The length-of-stay study's predictors without gaps, a row per admission and predictor.

    Age, the chart flag and all summaries of adult stays of a day or more are
    candidates. Sparse and constant ones are dropped, and gaps are filled along
    the admission ids. `prolonged` marks stays above the upper Tukey fence of
    these stays. The wide table, with a column per kept predictor, is saved at
    `path` or in a new folder below the checkpoint root.
    """
    t = Tables(spark, tables_dir)
    stays = cohort.stay_cohort(t.admissions, t.patients)
    prolonged = labels.prolonged_stay_label(stays, "los_days").select("hadm_id", "prolonged")
    flags = t.admissions.select("hadm_id", F.col("has_chartevents_data").cast("double").alias("has_chartevents_data"))
    measures = admission_measures(spark, tables_dir, "full")
    predictors = ["age", "has_chartevents_data"] + [c for c in measures.columns if c != "hadm_id"]
    root = work_dir(spark, "stay_study_table")
    rows = materialize(stays.select("hadm_id", "age").join(flags, "hadm_id").join(prolonged, "hadm_id")
                       .join(measures, "hadm_id", "left"), f"{root}/unfilled")
    kept = gaps.informative_columns(rows, predictors)
    if not kept:
        return spark.createDataFrame([], "hadm_id long, predictor string, value double, prolonged int")
    filled = gaps.fill_gaps(rows, "hadm_id", kept).groupBy("hadm_id").pivot("column", kept).agg(F.first("value"))
    wide = materialize(filled.join(rows.select("hadm_id", "prolonged"), "hadm_id"), path or f"{root}/filled")
    return wide.unpivot(["hadm_id", "prolonged"], kept, "predictor", "value").select("hadm_id", "predictor", "value", "prolonged")


STAY_STUDY_TABLE_SQL = f"""
WITH stays AS ({hospital.STAY_COHORT_SQL}), lab AS ({hospital.LAB_SUMMARY_SQL}), vital AS ({hospital.VITAL_SUMMARY_SQL}),
urine AS ({hospital.URINE_SUMMARY_SQL}),
fence AS (SELECT quantile_cont(los_days, 0.75) + 1.5 * (quantile_cont(los_days, 0.75) - quantile_cont(los_days, 0.25)) AS upper FROM stays),
wide AS (
  SELECT hadm_id, CAST(los_days > upper AS INTEGER) AS prolonged, row_number() OVER (ORDER BY hadm_id) AS place, age,
    CAST(has_chartevents_data AS DOUBLE) AS has_chartevents_data, lab.* EXCLUDE (subject_id, hadm_id),
    vital.* EXCLUDE (hadm_id), urine.* EXCLUDE (hadm_id)
  FROM stays CROSS JOIN fence JOIN (SELECT hadm_id, has_chartevents_data FROM admissions) USING (hadm_id)
  LEFT JOIN lab USING (hadm_id) LEFT JOIN vital USING (hadm_id) LEFT JOIN urine USING (hadm_id)),
cells AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (value FOR predictor IN (COLUMNS(* EXCLUDE (hadm_id, prolonged, place))))),
kept AS (SELECT predictor FROM cells GROUP BY predictor HAVING 5 * count_if(value IS NULL) <= count(*) AND count(DISTINCT value) > 1),
near AS (
  SELECT *, last_value(value IGNORE NULLS) OVER back AS v0, last_value(IF(value IS NULL, NULL, place) IGNORE NULLS) OVER back AS p0,
    first_value(value IGNORE NULLS) OVER ahead AS v1, first_value(IF(value IS NULL, NULL, place) IGNORE NULLS) OVER ahead AS p1
  FROM cells SEMI JOIN kept USING (predictor)
  WINDOW back AS (PARTITION BY predictor ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    ahead AS (PARTITION BY predictor ORDER BY place ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT hadm_id, predictor, CASE WHEN value IS NOT NULL THEN value WHEN v0 IS NULL THEN NULL WHEN v1 IS NULL THEN v0
  ELSE v0 + (v1 - v0) * (place - p0) / (p1 - p0) END AS value, prolonged FROM near
"""


def adult_stay_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Adult ICU admissions with all summaries, a row per pair of first and last care unit.

    The table replaces the one at `path`; without a path it goes to a new folder below the checkpoint root.
    """
    t = Tables(spark, tables_dir)
    units = t.icustays.select("hadm_id", "first_careunit", "last_careunit").distinct()
    people = t.patients.select("subject_id", "gender", "dob")
    admissions = t.admissions.select("subject_id", "hadm_id", "admittime", "dischtime", "deathtime", "marital_status", "insurance")
    adults = admissions.join(people, "subject_id").withColumn("age", age_years("dob", "admittime")).where("age > 18")
    measures = admission_measures(spark, tables_dir, "inner")
    table = adults.join(units, "hadm_id").join(measures, "hadm_id").select(
        "subject_id", "hadm_id", "admittime", "dischtime", "deathtime", "first_careunit", "last_careunit", "age", "gender",
        "marital_status", "insurance", *(c for c in measures.columns if c != "hadm_id"))
    return materialize(table, path or work_dir(spark, "adult_stay_table"))


ADULT_STAY_TABLE_SQL = f"""
WITH lab AS ({hospital.LAB_SUMMARY_SQL}), vital AS ({hospital.VITAL_SUMMARY_SQL}), urine AS ({hospital.URINE_SUMMARY_SQL}),
units AS (SELECT DISTINCT hadm_id, first_careunit, last_careunit FROM icustays)
SELECT * FROM (
  SELECT a.subject_id, a.hadm_id, a.admittime, a.dischtime, a.deathtime, u.first_careunit, u.last_careunit,
    date_diff('microsecond', p.dob, a.admittime) / 1e6 / 86400 / 365.242 AS age, p.gender, a.marital_status, a.insurance,
    lab.* EXCLUDE (subject_id, hadm_id), vital.* EXCLUDE (hadm_id), urine.* EXCLUDE (hadm_id)
  FROM admissions a JOIN patients p ON a.subject_id = p.subject_id JOIN units u ON a.hadm_id = u.hadm_id
  JOIN lab ON a.hadm_id = lab.hadm_id JOIN vital ON a.hadm_id = vital.hadm_id JOIN urine ON a.hadm_id = urine.hadm_id)
WHERE age > 18
"""

def extended_stay_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Each admission with all summaries, for every ICU stay, service and diagnosis code it has.

    The severity scores are those of the row's own ICU stay. The table replaces the one at
    `path`; without a path it goes to a new folder below the checkpoint root.
    """
    t = Tables(spark, tables_dir)
    inputs = hospital.severity_inputs(spark, tables_dir)
    stays = (t.icustays.select("hadm_id", "icustay_id", "first_careunit", "last_careunit", "los")
             .join(hospital.sapsii_score(spark, tables_dir, inputs).select("icustay_id", "sapsii"), "icustay_id")
             .join(hospital.sofa_score(spark, tables_dir, inputs).select("icustay_id", "sofa"), "icustay_id")
             .drop("icustay_id").distinct())
    services = t.services.select("hadm_id", "prev_service", "curr_service").distinct()
    diagnoses = t.diagnoses_icd.select("hadm_id", "icd9_code").distinct()
    admissions = (t.admissions.join(t.patients.select("subject_id", "gender", "dob"), "subject_id")
                  .withColumn("age", age_years("dob", "admittime")))
    measures = admission_measures(spark, tables_dir, "inner")
    table = (admissions.join(measures, "hadm_id").join(stays, "hadm_id").join(services, "hadm_id").join(diagnoses, "hadm_id").select(
        "subject_id", "hadm_id", "admittime", "dischtime", "deathtime", "first_careunit", "last_careunit", "age", "gender",
        "marital_status", "insurance", *(c for c in measures.columns if c != "hadm_id"), "sapsii", "sofa", "prev_service",
        "curr_service", "admission_type", "discharge_location", "admission_location", "icd9_code", "los"))
    return materialize(table, path or work_dir(spark, "extended_stay_table"))


REFERENCE_SQL = {"stay_study_table": STAY_STUDY_TABLE_SQL, "adult_stay_table": ADULT_STAY_TABLE_SQL}
