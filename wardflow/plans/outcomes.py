"""Outcome jobs: admission sequences, readmission and prolonged-stay labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wardflow.operators import labels
from wardflow.operators.codes import flag_membership
from wardflow.sources.tables import Tables


def readmission_rate_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-day readmission rate per admission type: stays, readmissions and rate."""
    t = Tables(spark, tables_dir)
    lab = labels.readmission_label(t.admissions).join(
        t.admissions.select("hadm_id", "admission_type"), "hadm_id")
    return (lab.groupBy("admission_type")
            .agg(F.count(F.lit(1)).alias("stays"), F.sum("label").alias("readmitted"))
            .withColumn("rate", F.col("readmitted") / F.col("stays")))


READMISSION_RATE_BY_TYPE_SQL = """
WITH s AS (
  SELECT hadm_id, admission_type,
         round(date_diff('microsecond', dischtime,
               lead(admittime) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id)) / 3600e6, 2) AS gap
  FROM admissions)
SELECT admission_type, count(*) AS stays,
       sum(CASE WHEN gap IS NOT NULL AND gap <> 0 AND gap <= 720 THEN 1 ELSE 0 END) AS readmitted,
       sum(CASE WHEN gap IS NOT NULL AND gap <> 0 AND gap <= 720 THEN 1 ELSE 0 END) / count(*) AS rate
FROM s GROUP BY admission_type
"""


def sequence_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return labels.sequence_admissions(t.admissions).select(
        "subject_id", "hadm_id", "seq", "hours_since_prev", "hours_to_next")


SEQUENCE_ADMISSIONS_SQL = """
SELECT subject_id, hadm_id,
  CAST(row_number() OVER w - 1 AS INTEGER) AS seq,
  round(date_diff('microsecond', lag(dischtime) OVER w, admittime) / 3600e6, 2) AS hours_since_prev,
  round(date_diff('microsecond', dischtime, lead(admittime) OVER w) / 3600e6, 2) AS hours_to_next
FROM admissions
WINDOW w AS (PARTITION BY subject_id ORDER BY admittime, hadm_id)
"""


def readmission_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return labels.readmission_label(t.admissions)


READMISSION_LABEL_SQL = """
WITH s AS (
  SELECT hadm_id, subject_id,
    round(date_diff('microsecond', dischtime,
          lead(admittime) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id)) / 3600e6, 2) AS hours_to_next
  FROM admissions)
SELECT hadm_id, subject_id, hours_to_next,
  CAST(CASE WHEN hours_to_next IS NOT NULL AND hours_to_next <> 0 AND hours_to_next <= 720 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM s
"""


def planned_flags(t: Tables) -> DataFrame:
    """The rule flags of each admission, null where it has no diagnoses or no procedures to judge by."""
    flags = flag_membership(t.diagnoses_icd, t.procedures_icd, t.ccs_map, t.planned_rules)
    diagnosed = t.diagnoses_icd.select("hadm_id", F.lit(True).alias("diagnosed")).distinct()
    treated = t.procedures_icd.select("hadm_id", F.lit(True).alias("treated")).distinct()
    return (flags.join(diagnosed, "hadm_id", "left").join(treated, "hadm_id", "left").select("hadm_id", *(
        F.when(F.col(judged_by), F.col(step)).alias(step)
        for step, judged_by in (("step1", "treated"), ("step2", "diagnosed"), ("step3", "treated"), ("step4", "diagnosed")))))


def planned_readmission(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return labels.planned_readmission(t.admissions, planned_flags(t))


def unplanned_readmission_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return labels.unplanned_readmission_label(t.admissions, planned_flags(t))


def tukey_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return labels.tukey_fences(labels.with_los_days(t.admissions), "los_days")


TUKEY_FENCES_SQL = """
WITH l AS (SELECT date_diff('microsecond', admittime, dischtime) / 86400e6 AS los FROM admissions),
q AS (SELECT quantile_cont(los, 0.25) AS q1, quantile_cont(los, 0.75) AS q3 FROM l)
SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
"""


def prolonged_stay_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return labels.prolonged_stay_label(labels.with_los_days(t.admissions), "los_days")


PROLONGED_STAY_LABEL_SQL = """
WITH l AS (SELECT hadm_id, date_diff('microsecond', admittime, dischtime) / 86400e6 AS los_days FROM admissions),
q AS (SELECT quantile_cont(los_days, 0.75) + 1.5 * (quantile_cont(los_days, 0.75) - quantile_cont(los_days, 0.25)) AS f FROM l)
SELECT hadm_id, los_days, CAST(CASE WHEN los_days > f THEN 1 ELSE 0 END AS INTEGER) AS prolonged FROM l, q
"""
