"""Study cohorts: discharge-note cohort and the length-of-stay cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wardflow.functions.time import age_years, days_between

DISCHARGE = "Discharge summary"


def note_cohort(notes: DataFrame, patients: DataFrame, admissions: DataFrame, icustays: DataFrame,
                min_age: float = 18) -> DataFrame:
    """Discharge summaries of adult (age > min_age), surviving admissions with an ICU stay.

    One row per (note, ICU stay). Filters run before the joins so they reach the scans.
    """
    n = notes.filter((F.col("category") == DISCHARGE) & F.col("iserror").isNull()).select(
        "row_id", "subject_id", "hadm_id", "text")
    a = admissions.filter(F.col("deathtime").isNull()).select(
        "hadm_id", "admittime", "dischtime", "marital_status", "insurance", "diagnosis")
    p = patients.select("subject_id", "gender", "dob")
    i = icustays.select("hadm_id", "icustay_id", "first_careunit", "last_careunit")
    j = (n.join(p, "subject_id", "inner").join(a, "hadm_id", "inner")
         .withColumn("age", age_years("dob", "admittime"))
         .filter(F.col("age") > min_age)
         .join(i, "hadm_id", "left")
         .filter(F.col("icustay_id").isNotNull()))
    return j.select("row_id", "subject_id", "hadm_id", "icustay_id", "admittime", "dischtime",
                    "first_careunit", "last_careunit", "age", "gender", "marital_status", "insurance",
                    "diagnosis", "text")


def stay_cohort(admissions: DataFrame, patients: DataFrame, min_age: float = 18, min_days: float = 1) -> DataFrame:
    """Adult admissions (age >= min_age) of at least `min_days` days."""
    j = admissions.select("hadm_id", "subject_id", "admittime", "dischtime", "admission_type").join(
        patients.select("subject_id", "gender", "dob"), "subject_id", "inner")
    j = j.withColumn("age", age_years("dob", "admittime")).withColumn("los_days", days_between("admittime", "dischtime"))
    return (j.filter((F.col("age") >= min_age) & (F.col("los_days") >= min_days))
            .select("hadm_id", "subject_id", "age", "los_days", "admission_type", "gender"))
