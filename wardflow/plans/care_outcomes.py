"""Outcomes of care: urgent readmission and deaths against those expected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wardflow.functions.time import age_years
from wardflow.operators import features, labels, scores
from wardflow.plans import hospital, studies
from wardflow.session import work_dir
from wardflow.sources.sinks import materialize
from wardflow.sources.tables import Tables

URGENT_TYPES = ("EMERGENCY", "URGENT")
CONDITIONS = tuple(name for name, _, _ in scores.CHARLSON_CONDITIONS)


def urgent_readmission_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Categorical predictors of each surviving admission and whether an urgent one follows within 30 days.

    Fatal admissions have no row, but count when a patient's other admissions look
    back or ahead. The table is saved at `path` or in a new folder below the
    checkpoint root.
    """
    t = Tables(spark, tables_dir)
    urgent = F.coalesce(F.col("admission_type").isin(*URGENT_TYPES), F.lit(False)).cast("int")
    stays = t.admissions.select("hadm_id", "subject_id", "admittime", "dischtime", urgent.alias("urgent"))
    recent = F.expr("""max(urgent) over (partition by subject_id order by admittime
                       range between interval '180 00:00:00' day to second preceding
                       and interval '0 00:00:00.000001' day to second preceding)""")
    history = stays.select("hadm_id", F.coalesce(recent, F.lit(0)).alias("urgent_6m"))
    readmitted = labels.readmission_flag("hours_to_next") * F.coalesce("next_urgent", F.lit(0))
    outcome = labels.sequence_admissions(stays, ["urgent"]).select("hadm_id", "urgent", readmitted.alias("urgent_30d"))
    table = (t.admissions.where("deathtime is null")
             .join(t.patients.select("subject_id", "dob", "gender"), "subject_id", "left")
             .join(scores.admission_class(t.admissions, t.services).select("hadm_id", F.col("first_service").alias("service")), "hadm_id")
             .join(studies.quantile_bins(spark, tables_dir).select("hadm_id", F.col("bin").alias("los_bin")), "hadm_id")
             .join(scores.charlson(t.admissions, t.patients, t.diagnoses_icd).select("hadm_id", *CONDITIONS), "hadm_id")
             .join(history, "hadm_id").join(outcome, "hadm_id").withColumn("age", age_years("dob", "admittime")))
    return materialize(table.select(
        "hadm_id", "subject_id", features.band("age", (0, 18, 45, 65, 85)).alias("agecat"), "gender", "insurance", "service",
        "admission_location", "discharge_location", "urgent", "los_bin", "urgent_6m", *CONDITIONS, "urgent_30d"),
        path or work_dir(spark, "urgent_readmission_table"))


#: The table without its condition flags.
URGENT_READMISSION_SQL = f"""
WITH bins AS ({studies.QUANTILE_BINS_SQL}), classes AS ({hospital.ADMISSION_CLASS_SQL}),
seq AS (
  SELECT *, coalesce(admission_type IN ('EMERGENCY', 'URGENT'), false) AS is_urgent,
    round(date_diff('microsecond', dischtime, lead(admittime) OVER later) / 3.6e9, 2) AS gap, lead(admission_type) OVER later AS next_type
  FROM admissions WINDOW later AS (PARTITION BY subject_id ORDER BY admittime, hadm_id)),
aged AS (SELECT seq.*, p.gender, date_diff('microsecond', p.dob, admittime) / 1e6 / 86400 / 365.242 AS age
         FROM seq LEFT JOIN patients p ON seq.subject_id = p.subject_id)
SELECT a.hadm_id, a.subject_id, CASE WHEN age >= 85 THEN '85+' WHEN age >= 65 THEN '65-84' WHEN age >= 45 THEN '45-64'
    WHEN age >= 18 THEN '18-44' WHEN age >= 0 THEN '0-17' END AS agecat, gender, insurance, c.first_service AS service,
  admission_location, discharge_location, CAST(is_urgent AS INTEGER) AS urgent, b.bin AS los_bin,
  CAST(EXISTS (SELECT 1 FROM seq o WHERE o.subject_id = a.subject_id AND o.is_urgent AND o.admittime < a.admittime
               AND o.admittime >= a.admittime - INTERVAL 180 DAY) AS INTEGER) AS urgent_6m,
  CAST(coalesce(gap <= 720 AND gap != 0 AND next_type IN ('EMERGENCY', 'URGENT'), false) AS INTEGER) AS urgent_30d
FROM aged a JOIN bins b ON a.hadm_id = b.hadm_id JOIN classes c ON a.hadm_id = c.hadm_id WHERE deathtime IS NULL
"""


def standardized_mortality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths of adults against those that SAPS II expects, by the care unit of their first ICU stay.

    An admission counts once, with its first stay, so no death counts twice.
    """
    t = Tables(spark, tables_dir)
    first = t.icustays.groupBy("hadm_id").agg(
        F.min(F.struct("intime", "icustay_id", "first_careunit")).alias("stay")).select("hadm_id", "stay.icustay_id", "stay.first_careunit")
    adults = (t.admissions.join(t.patients.select("subject_id", "dob"), "subject_id").where(age_years("dob", "admittime") > 18)
              .select("hadm_id", F.coalesce("hospital_expire_flag", F.lit(0)).cast("long").alias("died")))
    expected = hospital.sapsii_score(spark, tables_dir).select("icustay_id", "sapsii_prob")
    return (adults.join(first, "hadm_id").join(expected, "icustay_id", "left").groupBy("first_careunit")
            .agg(F.count("*").alias("stays"), F.sum("died").alias("deaths"), F.sum("sapsii_prob").alias("expected"))
            .withColumn("ratio", F.col("deaths") / F.nullif("expected", F.lit(0.0))))
