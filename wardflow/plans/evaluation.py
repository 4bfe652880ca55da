"""Outcome-association jobs on admissions: tests, effect sizes and univariate importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wardflow.functions.time import age_years, days_between
from wardflow.operators import labels, metrics, stats
from wardflow.sources.tables import Tables


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions with their 30-day readmission label."""
    t = Tables(spark, tables_dir)
    return t.admissions.join(labels.readmission_label(t.admissions).select("hadm_id", "label"), "hadm_id")


def chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.chi_square(labelled(spark, tables_dir), ["admission_type", "insurance", "marital_status"], "label")


def two_proportion_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.two_proportion_test(labelled(spark, tables_dir), "insurance", "label")


def standardized_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.standardized_difference(labelled(spark, tables_dir), "insurance", "label")


def bivariate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.bivariate_table(labelled(spark, tables_dir), ["admission_type", "insurance"], "label")


def mahalanobis_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["admission_type", "insurance", "marital_status", "ethnicity", "admission_location"]
    return stats.mahalanobis_balance(labelled(spark, tables_dir), cols, "label")


def deviance_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.deviance_importance(labelled(spark, tables_dir), ["admission_type", "insurance", "ethnicity"], "label")


def univariate_auc_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of stay length and age, each used alone as the score of readmission."""
    t = Tables(spark, tables_dir)
    rows = labelled(spark, tables_dir).join(t.patients.select("subject_id", "dob"), "subject_id")
    long = rows.select("hadm_id", "label", F.explode(F.array(
        F.struct(F.lit("los_days").alias("variable"), days_between("admittime", "dischtime").alias("score")),
        F.struct(F.lit("age").alias("variable"), age_years("dob", "admittime").alias("score")))).alias("s")
    ).select("hadm_id", "label", "s.variable", "s.score").filter(F.col("score").isNotNull())
    return metrics.roc_auc(long, ["variable"]).select("variable", "auc")


_LABELLED_SQL = """WITH g AS (SELECT *, round(date_diff('microsecond', dischtime,
      lead(admittime) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id)) / 3600e6, 2) AS gap FROM admissions),
lab AS (SELECT *, CASE WHEN gap IS NOT NULL AND gap <> 0 AND gap <= 720 THEN 1 ELSE 0 END AS label FROM g)"""

STANDARDIZED_DIFFERENCE_SQL = _LABELLED_SQL + """,
s AS (SELECT insurance AS level, count_if(label = 1) / (SELECT count_if(label = 1) FROM lab WHERE insurance IS NOT NULL) AS p1,
             count_if(label = 0) / (SELECT count_if(label = 0) FROM lab WHERE insurance IS NOT NULL) AS p0
      FROM lab WHERE insurance IS NOT NULL GROUP BY insurance)
SELECT level, CASE WHEN sqrt((p1 * (1 - p1) + p0 * (1 - p0)) / 2) <> 0
  THEN (p1 - p0) / sqrt((p1 * (1 - p1) + p0 * (1 - p0)) / 2) END AS std_diff FROM s
"""

UNIVARIATE_AUC_IMPORTANCE_SQL = _LABELLED_SQL + """,
x AS (SELECT 'los_days' AS variable, label, date_diff('microsecond', admittime, dischtime) / 86400e6 AS score FROM lab
      UNION ALL SELECT 'age', label, date_diff('microsecond', p.dob, admittime) / 86400e6 / 365.242
      FROM lab JOIN patients p USING (subject_id))
SELECT variable, (sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END))
  / (count(*)) AS auc
FROM (SELECT * FROM x WHERE label = 1) a JOIN (SELECT * FROM x WHERE label = 0) b USING (variable) GROUP BY variable
"""

REFERENCE_SQL = {
    "standardized_difference": STANDARDIZED_DIFFERENCE_SQL,
    "univariate_auc_importance": UNIVARIATE_AUC_IMPORTANCE_SQL,
}
