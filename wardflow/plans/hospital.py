"""Hospital-table jobs: loading and checks, cohorts, codes, events, scores and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wardflow.functions.codes import CLEAN_CODE_SQL
from wardflow.functions.time import age_years, days_between
from wardflow.operators import cohort, codes, events, labels, profile, quality, scores
from wardflow.session import work_dir
from wardflow.sources import sinks
from wardflow.sources.tables import SOURCE_TABLES, Tables, read_table

# ---------------------------------------------------------------- loading and checks


def load_source_tables(spark: SparkSession, tables_dir: str, expected: dict[str, int] | None = None,
                       fmt: str = "parquet", out_dir: str | None = None) -> DataFrame:
    """Read every source with its declared types, write each typed table, report counts.

    Observed counts are taken from the written copies, so the report proves the write.
    """
    out_dir = out_dir or work_dir(spark, "typed_tables")
    written = {}
    for name in SOURCE_TABLES:
        df = read_table(spark, tables_dir, name, fmt)
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        written[name] = spark.read.parquet(path)
    return quality.row_count_report(spark, written, expected)


# Full-size row counts of the published hospital database release.
RELEASE_ROW_COUNTS = {"patients": 46520, "admissions": 58976, "icustays": 61532,
                      "chartevents": 330712483, "noteevents": 2083180}


def check_row_counts(spark: SparkSession, tables_dir: str, expected: dict[str, int] | None = None) -> DataFrame:
    expected = expected or RELEASE_ROW_COUNTS
    tables = {name: quality.try_read(read_table, spark, tables_dir, name) for name in expected}
    return quality.check_row_counts(spark, tables, expected)


CHECK_ROW_COUNTS_SQL = """
SELECT table_name, expected_rows, observed_rows,
  CASE WHEN expected_rows = observed_rows THEN 'PASSED' ELSE 'FAILED' END AS status FROM (
  SELECT 'patients' AS table_name, CAST(46520 AS BIGINT) AS expected_rows, count(*) AS observed_rows FROM patients
  UNION ALL SELECT 'admissions', 58976, count(*) FROM admissions
  UNION ALL SELECT 'icustays', 61532, count(*) FROM icustays
  UNION ALL SELECT 'chartevents', 330712483, count(*) FROM chartevents
  UNION ALL SELECT 'noteevents', 2083180, count(*) FROM noteevents)
"""

# Declared key columns per table, with the declared text length (None: integer key).
KEY_COLUMNS = {
    "patients": [("row_id", None), ("subject_id", None)],
    "admissions": [("row_id", None), ("hadm_id", None)],
    "icustays": [("row_id", None), ("icustay_id", None)],
    "chartevents": [("row_id", None)],
    "labevents": [("row_id", None)],
    "noteevents": [("row_id", None)],
    "diagnoses_icd": [("row_id", None), ("icd9_code", 10)],
}


def check_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.check_keys({n: t[n] for n in KEY_COLUMNS}, KEY_COLUMNS)


def _check_keys_sql() -> str:
    parts = []
    for table, cols in KEY_COLUMNS.items():
        for col, n in cols:
            long_expr = (f"(SELECT count_if(length(CAST({col} AS VARCHAR)) > {n}) FROM {table})" if n
                         else "CAST(0 AS BIGINT)")
            parts.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
                f"(SELECT count(*) FROM {table}) AS rows, "
                f"(SELECT count(*) FROM {table} WHERE {col} IS NULL) AS null_keys, "
                f"(SELECT coalesce(sum(c), 0) FROM (SELECT count(*) c FROM {table} WHERE {col} IS NOT NULL "
                f"GROUP BY {col} HAVING count(*) > 1)) AS repeated_keys, "
                f"{long_expr} AS long_values")
    return "\nUNION ALL\n".join(parts)


CHECK_KEYS_SQL = _check_keys_sql()

# Child-to-parent relations: every child's subject_id and hadm_id, and the ICU
# stay of chart and output events.
FOREIGN_KEYS = (
    [("admissions", "subject_id", "patients", "subject_id")]
    + [(c, "subject_id", "patients", "subject_id") for c in
       ("icustays", "services", "diagnoses_icd", "procedures_icd", "chartevents", "labevents",
        "outputevents", "noteevents")]
    + [(c, "hadm_id", "admissions", "hadm_id") for c in
       ("icustays", "services", "diagnoses_icd", "procedures_icd", "chartevents", "labevents",
        "outputevents", "noteevents")]
    + [(c, "icustay_id", "icustays", "icustay_id") for c in ("chartevents", "outputevents")]
)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    names = {x for rel in FOREIGN_KEYS for x in (rel[0], rel[2])}
    return quality.check_foreign_keys({n: t[n] for n in names}, FOREIGN_KEYS)


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table, count(*) AS child_rows, "
    f"count_if({col} IS NOT NULL AND {col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS orphans, "
    f"count_if({col} IS NULL) AS null_refs FROM {c}"
    for c, col, p, pc in FOREIGN_KEYS)


def write_events_by_item_range(spark: SparkSession, tables_dir: str, bounds: list[int] | None = None,
                               out_dir: str | None = None) -> DataFrame:
    """Lay chart events out by item range and report rows per written range."""
    bounds = bounds or sinks.CHART_ITEM_BOUNDS
    path = out_dir or work_dir(spark, "chartevents_by_item_range")
    sinks.write_range_partitioned(read_table(spark, tables_dir, "chartevents"), path, "itemid", bounds,
                                  ["itemid", "charttime"])
    return sinks.range_layout_summary(spark, path, bounds)


def _range_sql(bounds):
    whens = " ".join(f"WHEN itemid >= {bounds[i]} AND itemid < {bounds[i + 1]} THEN {i}"
                     for i in range(len(bounds) - 1))
    bnd = " ".join(f"WHEN b = {i} THEN {bounds[i]}" for i in range(len(bounds) - 1))
    upp = " ".join(f"WHEN b = {i} THEN {bounds[i + 1]}" for i in range(len(bounds) - 1))
    return (f"WITH x AS (SELECT CASE {whens} ELSE -1 END AS b FROM chartevents) "
            f"SELECT CAST(b AS INTEGER) AS item_bucket, CAST(CASE {bnd} END AS INTEGER) AS lower_bound, "
            f"CAST(CASE {upp} END AS INTEGER) AS upper_bound, count(x.b) AS rows "
            f"FROM range(-1, {len(bounds) - 1}) r(b) LEFT JOIN x USING (b) GROUP BY b")


WRITE_EVENTS_BY_ITEM_RANGE_SQL = _range_sql(sinks.CHART_ITEM_BOUNDS)

# ---------------------------------------------------------------- cohorts


def note_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cohort.note_cohort(t.noteevents, t.patients, t.admissions, t.icustays)


NOTE_COHORT_SQL = """
SELECT n.row_id, n.subject_id, n.hadm_id, i.icustay_id, a.admittime, a.dischtime, i.first_careunit, i.last_careunit,
  date_diff('microsecond', p.dob, a.admittime) / 1e6 / 86400 / 365.242 AS age,
  p.gender, a.marital_status, a.insurance, a.diagnosis, n.text
FROM noteevents n JOIN patients p ON n.subject_id = p.subject_id JOIN admissions a ON n.hadm_id = a.hadm_id
LEFT JOIN icustays i ON n.hadm_id = i.hadm_id
WHERE n.category = 'Discharge summary' AND n.iserror IS NULL AND a.deathtime IS NULL
  AND date_diff('microsecond', p.dob, a.admittime) / 1e6 / 86400 / 365.242 > 18 AND i.icustay_id IS NOT NULL
"""


def stay_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cohort.stay_cohort(t.admissions, t.patients)


STAY_COHORT_SQL = """
SELECT * FROM (SELECT a.hadm_id, a.subject_id,
  date_diff('microsecond', p.dob, a.admittime) / 1e6 / 86400 / 365.242 AS age,
  date_diff('microsecond', a.admittime, a.dischtime) / 1e6 / 86400 AS los_days, a.admission_type, p.gender
FROM admissions a JOIN patients p ON a.subject_id = p.subject_id) WHERE age >= 18 AND los_days >= 1
"""

# ---------------------------------------------------------------- codes


def describe_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return codes.describe_codes(t.diagnoses_icd, t.ccs_map, "DX").select(
        "row_id", "subject_id", "hadm_id", "seq_num", "icd9_code", "code_title")


_FIRST_CCS = f"""first_ccs AS (
  SELECT code_kind, code, arg_min(ccs_category, line_no) AS ccs_category, arg_min(code_title, line_no) AS code_title
  FROM (SELECT *, {CLEAN_CODE_SQL.format(c='icd9_code')} AS code FROM ccs_map) GROUP BY code_kind, code)"""

DESCRIBE_CODES_SQL = f"""
WITH {_FIRST_CCS}
SELECT d.row_id, d.subject_id, d.hadm_id, d.seq_num, d.icd9_code, f.code_title
FROM diagnoses_icd d LEFT JOIN first_ccs f ON f.code_kind = 'DX' AND f.code = d.icd9_code
"""


def crosswalk_ccs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return codes.crosswalk_ccs(t.diagnoses_icd, t.procedures_icd, t.ccs_map)


CROSSWALK_CCS_SQL = f"""
WITH {_FIRST_CCS},
rows AS (SELECT 'diagnosis' AS source, 'DX' AS kind, row_id, hadm_id, seq_num, icd9_code FROM diagnoses_icd
         UNION ALL SELECT 'procedure', 'PR', row_id, hadm_id, seq_num, icd9_code FROM procedures_icd)
SELECT r.source, r.row_id, r.hadm_id, r.seq_num, r.icd9_code, f.ccs_category
FROM rows r LEFT JOIN first_ccs f ON f.code_kind = r.kind AND f.code = r.icd9_code
"""


def flag_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return codes.flag_membership(t.diagnoses_icd, t.procedures_icd, t.ccs_map, t.planned_rules)


FLAG_MEMBERSHIP_SQL = f"""
WITH {_FIRST_CCS},
rows AS (SELECT 'DX' AS kind, hadm_id, seq_num, icd9_code FROM diagnoses_icd
         UNION ALL SELECT 'PR', hadm_id, seq_num, icd9_code FROM procedures_icd),
c AS (SELECT r.*, f.ccs_category FROM rows r LEFT JOIN first_ccs f ON f.code_kind = r.kind AND f.code = r.icd9_code),
m AS (SELECT c.hadm_id, pr.step FROM c JOIN (SELECT DISTINCT * FROM planned_rules) pr
      ON ((pr.step IN (1, 3) AND c.kind = 'PR') OR (pr.step IN (2, 4) AND c.kind = 'DX'))
     AND ((pr.codification = 'CCS' AND pr.code = CAST(c.ccs_category AS VARCHAR))
          OR (pr.codification = 'ICD9' AND pr.code = c.icd9_code))
     AND (pr.step <> 2 OR c.seq_num = 1))
SELECT h.hadm_id,
  coalesce(bool_or(m.step = 1), false) AS step1, coalesce(bool_or(m.step = 2), false) AS step2,
  coalesce(bool_or(m.step = 3), false) AS step3, coalesce(bool_or(m.step = 4), false) AS step4
FROM (SELECT DISTINCT hadm_id FROM rows) h LEFT JOIN m ON h.hadm_id = m.hadm_id GROUP BY h.hadm_id
"""

# ---------------------------------------------------------------- events


def events_in_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return events.events_in_window(t.icustays, t.chartevents, before_hours=6, after_hours=24)


EVENTS_IN_WINDOW_SQL = """
WITH e AS (SELECT DISTINCT row_id, icustay_id, itemid, charttime, valuenum FROM chartevents
           WHERE icustay_id IS NOT NULL AND charttime IS NOT NULL)
SELECT s.icustay_id, e.row_id, e.itemid, e.charttime, e.valuenum,
  date_diff('microsecond', s.intime, e.charttime) / 3600e6 AS hours_from_intime
FROM e JOIN icustays s ON e.icustay_id = s.icustay_id
 AND e.charttime >= s.intime - INTERVAL 6 HOUR AND e.charttime <= s.intime + INTERVAL 1 DAY
"""


def flag_in_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return events.reading_on_cpap(t.chartevents)


_CPAP_SQL = """cpap AS (SELECT icustay_id, min(charttime) - INTERVAL 1 HOUR AS starttime,
  max(charttime) + INTERVAL 4 HOUR AS endtime FROM chartevents
  WHERE itemid IN (467, 469, 226732) AND icustay_id IS NOT NULL AND charttime IS NOT NULL
    AND (lower(value) LIKE '%cpap%' OR lower(value) LIKE '%bipap mask%') GROUP BY icustay_id)"""

FLAG_IN_INTERVAL_SQL = f"""
WITH {_CPAP_SQL},
r AS (SELECT DISTINCT row_id, icustay_id, charttime FROM chartevents
      WHERE itemid = 220045 AND icustay_id IS NOT NULL AND charttime IS NOT NULL)
SELECT r.row_id, r.icustay_id, r.charttime,
  EXISTS (SELECT 1 FROM cpap c WHERE c.icustay_id = r.icustay_id AND r.charttime BETWEEN c.starttime AND c.endtime) AS on_cpap
FROM r
"""


def cpap_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return events.cpap_episodes(t.chartevents)


CPAP_EPISODES_SQL = f"WITH {_CPAP_SQL} SELECT * FROM cpap"


def lab_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return events.lab_summary(t.labevents)


def _r2(e):
    return f"CAST(round(CAST({e} AS DECIMAL(38,10)), 2) AS DOUBLE)"


LAB_SUMMARY_SQL = f"""
WITH l AS (SELECT DISTINCT row_id, subject_id, hadm_id, itemid, valuenum FROM labevents WHERE hadm_id IS NOT NULL)
SELECT subject_id, hadm_id,
  min(CASE WHEN itemid = 51006 THEN valuenum END) AS bun_min, max(CASE WHEN itemid = 51006 THEN valuenum END) AS bun_max,
  {_r2('avg(CASE WHEN itemid = 51006 THEN valuenum END)')} AS bun_mean,
  min(CASE WHEN itemid = 51265 THEN valuenum END) AS platelet_min, max(CASE WHEN itemid = 51265 THEN valuenum END) AS platelet_max,
  {_r2('avg(CASE WHEN itemid = 51265 THEN valuenum END)')} AS platelet_mean,
  max(CASE WHEN itemid = 50960 THEN valuenum END) AS magnesium_max,
  min(CASE WHEN itemid = 50862 THEN valuenum END) AS albumin_min,
  min(CASE WHEN itemid = 50893 THEN valuenum END) AS calcium_min
FROM l GROUP BY subject_id, hadm_id
"""


def vital_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return events.vital_summary(t.chartevents)


def _vital_sql() -> str:
    defs = {
        "heartrate": "CASE WHEN itemid IN (211, 220045) AND valuenum > 0 AND valuenum < 300 THEN valuenum END",
        "resprate": "CASE WHEN itemid IN (615, 618, 220210, 224690) AND valuenum > 0 AND valuenum < 70 THEN valuenum END",
        "sysbp": "CASE WHEN itemid IN (51, 442, 455, 6701, 220050, 220179) AND valuenum > 0 AND valuenum < 400 THEN valuenum END",
        "diasbp": "CASE WHEN itemid IN (8368, 8440, 8441, 8555, 220051, 220180) AND valuenum > 0 AND valuenum < 300 THEN valuenum END",
        "tempc": "CASE WHEN itemid IN (678, 223761) AND valuenum > 70 AND valuenum < 120 THEN (valuenum - 32) * (1 / 1.8) "
                 "WHEN itemid IN (676, 223762) AND valuenum > 10 AND valuenum < 50 THEN valuenum END",
        "glucose": "CASE WHEN itemid IN (807, 811, 1529, 3744, 3745, 220621, 225664, 226537) AND valuenum > 0 THEN valuenum END",
    }
    cols = ", ".join(f"min({v}) AS {k}_min, max({v}) AS {k}_max, {_r2(f'avg({v})')} AS {k}_mean" for k, v in defs.items())
    anyv = " OR ".join(f"({v}) IS NOT NULL" for v in defs.values())
    return (f"WITH c AS (SELECT DISTINCT row_id, hadm_id, itemid, valuenum FROM chartevents "
            f"WHERE hadm_id IS NOT NULL AND valuenum IS NOT NULL AND (error IS NULL OR error <> 1) AND ({anyv})) "
            f"SELECT hadm_id, {cols} FROM c GROUP BY hadm_id")


VITAL_SUMMARY_SQL = _vital_sql()


def urine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return events.urine_summary(t.outputevents)


URINE_SUMMARY_SQL = """
SELECT hadm_id, min(value) AS urine_min, max(value) AS urine_max,
  CAST(round(CAST(avg(value) AS DECIMAL(38,10)), 0) AS DOUBLE) AS urine_mean
FROM outputevents WHERE itemid IN (40055, 226559) AND hadm_id IS NOT NULL AND value IS NOT NULL
  AND (iserror IS NULL OR iserror <> 1)
GROUP BY hadm_id
"""


def stay_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return events.stay_weight(t.icustays, t.chartevents)


STAY_WEIGHT_SQL = """
WITH e AS (SELECT DISTINCT row_id, icustay_id, itemid, charttime, valuenum FROM chartevents
  WHERE itemid IN (762, 763, 3580, 3723, 226512, 3581, 3582) AND valuenum IS NOT NULL AND valuenum <> 0
    AND icustay_id IS NOT NULL AND charttime IS NOT NULL),
w AS (SELECT s.icustay_id, avg(CASE WHEN e.itemid = 3581 THEN e.valuenum * 0.45359237
                                   WHEN e.itemid = 3582 THEN e.valuenum * 0.0283495231 ELSE e.valuenum END) AS weight_kg
      FROM e JOIN icustays s ON e.icustay_id = s.icustay_id
       AND e.charttime >= s.intime - INTERVAL 1 DAY AND e.charttime <= s.intime + INTERVAL 1 DAY GROUP BY s.icustay_id)
SELECT s.icustay_id, w.weight_kg FROM icustays s LEFT JOIN w ON s.icustay_id = w.icustay_id
"""


def vasopressor_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-day vasopressor maxima from the drug input of both charting systems, the older one first.

    Stays without a charted weight take it from their echocardiograms. Orders
    marked as rewritten, or without a status, were not given.
    """
    t = Tables(spark, tables_dir)
    echo = t.derived_events.where("kind = 'echo weight'").select("hadm_id", "charttime", F.col("value").alias("weight"))
    older = t.inputevents_cv.select("icustay_id", "itemid", F.col("charttime").alias("time"), "rate")
    newer = t.inputevents_mv.where("statusdescription != 'Rewritten'").select(
        "icustay_id", "itemid", F.col("starttime").alias("time"), "rate")
    return events.vasopressor_rates(t.icustays, [older, newer], events.stay_weight(t.icustays, t.chartevents, echo))


def interpolate_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    hr = events.distinct_events(
        t.chartevents.filter((F.col("itemid") == 220045) & F.col("icustay_id").isNotNull()
                             & F.col("charttime").isNotNull()),
        ["icustay_id", "charttime", "valuenum"])
    out = events.interpolate_series(hr, "icustay_id", ["charttime", "row_id"], "valuenum")
    return out.select("row_id", "icustay_id", "charttime", "value")


INTERPOLATE_SERIES_SQL = """
WITH h AS (SELECT DISTINCT row_id, icustay_id, charttime, valuenum FROM chartevents
           WHERE itemid = 220045 AND icustay_id IS NOT NULL AND charttime IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY icustay_id ORDER BY charttime, row_id) AS pos FROM h),
k AS (SELECT *,
  last_value(valuenum IGNORE NULLS) OVER (PARTITION BY icustay_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
  last_value(CASE WHEN valuenum IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY icustay_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
  first_value(valuenum IGNORE NULLS) OVER (PARTITION BY icustay_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
  first_value(CASE WHEN valuenum IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY icustay_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np
  FROM p)
SELECT row_id, icustay_id, charttime,
  CAST(CASE WHEN valuenum IS NOT NULL THEN valuenum WHEN pv IS NULL THEN NULL WHEN nv IS NULL THEN pv
       ELSE pv + (nv - pv) * (pos - pp) / (np - pp) END AS DOUBLE) AS value
FROM k
"""

# ---------------------------------------------------------------- scores


def charlson_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scores.charlson(t.admissions, t.patients, t.diagnoses_icd)


def admission_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scores.admission_class(t.admissions, t.services)


ADMISSION_CLASS_SQL = """
WITH f AS (SELECT hadm_id, curr_service, row_number() OVER (PARTITION BY hadm_id ORDER BY transfertime ASC NULLS LAST, row_id) AS rn
           FROM services)
SELECT a.hadm_id, f.curr_service AS first_service,
  CASE WHEN coalesce(lower(f.curr_service) LIKE '%surg%', false) AND a.admission_type = 'ELECTIVE' THEN 'ScheduledSurgical'
       WHEN coalesce(lower(f.curr_service) LIKE '%surg%', false) THEN 'UnscheduledSurgical' ELSE 'Medical' END AS admission_class
FROM admissions a LEFT JOIN f ON a.hadm_id = f.hadm_id AND f.rn = 1
"""


def first_day_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scores.first_day(t.icustays, t.chartevents, t.labevents, t.outputevents)


def _first_day_sql() -> str:
    chart = {
        "heartrate": "CASE WHEN itemid IN (211, 220045) AND valuenum > 0 AND valuenum < 300 THEN valuenum END",
        "sysbp": "CASE WHEN itemid IN (51, 442, 455, 6701, 220050, 220179) AND valuenum > 0 AND valuenum < 400 THEN valuenum END",
        "tempc": "CASE WHEN itemid IN (678, 223761) AND valuenum > 70 AND valuenum < 120 THEN (valuenum - 32) / 1.8 "
                 "WHEN itemid IN (676, 223762) AND valuenum > 10 AND valuenum < 50 THEN valuenum END",
    }
    labs = {"bun": 51006, "wbc": 51301, "potassium": 50971, "sodium": 50983, "bicarbonate": 50882, "bilirubin": 50885}
    day = "charttime BETWEEN intime AND intime + INTERVAL 1 DAY"
    ends = [f"{f}({v}) AS {name}_{f}" for name, v in chart.items() for f in ("min", "max")]
    lab_ends = [f"{f}(valuenum) FILTER (itemid = {item}) AS {name}_{f}" for name, item in labs.items() for f in ("min", "max")]
    return f"""
WITH c AS (SELECT icustay_id, {", ".join(ends)},
    min(valuenum) FILTER (itemid IN (456, 220181) AND valuenum > 0 AND valuenum < 300) AS meanbp_min,
    min(valuenum) FILTER (itemid = 198) AS gcs_min
  FROM icustays JOIN chartevents e USING (icustay_id) WHERE {day} AND (error IS NULL OR error <> 1) GROUP BY icustay_id),
l AS (SELECT icustay_id, {", ".join(lab_ends)}, max(valuenum) FILTER (itemid = 50912) AS creatinine_max,
    min(valuenum) FILTER (itemid = 51265) AS platelet_min
  FROM icustays JOIN labevents USING (hadm_id) WHERE {day} GROUP BY icustay_id),
u AS (SELECT icustay_id, sum(value) AS urineoutput FROM icustays JOIN outputevents USING (icustay_id)
  WHERE {day} AND itemid IN (40055, 226559) AND (iserror IS NULL OR iserror <> 1) GROUP BY icustay_id)
SELECT icustay_id, c.* EXCLUDE (icustay_id), l.* EXCLUDE (icustay_id), urineoutput
FROM icustays LEFT JOIN c USING (icustay_id) LEFT JOIN l USING (icustay_id) LEFT JOIN u USING (icustay_id)
"""


FIRST_DAY_TABLE_SQL = _first_day_sql()


def severity_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """First-day summaries and oxygenation, saved once for the scores that share them."""
    t = Tables(spark, tables_dir)
    root = work_dir(spark, "severity_inputs")
    return (sinks.materialize(first_day_table(spark, tables_dir), f"{root}/first_day"),
            sinks.materialize(scores.worst_oxygenation(t.icustays, t.derived_events, t.chartevents), f"{root}/oxygenation"))


def sapsii_score(spark: SparkSession, tables_dir: str, inputs: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    inputs = inputs or severity_inputs(spark, tables_dir)
    return scores.sapsii(*inputs, t.icustays, t.admissions, t.patients, t.diagnoses_icd, t.services)


def sofa_score(spark: SparkSession, tables_dir: str, inputs: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    return scores.sofa(*(inputs or severity_inputs(spark, tables_dir)), vasopressor_rates(spark, tables_dir))


def stay_feature_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The wide per-admission study table, saved and returned from storage.

    Each fact table is summarised per admission first, then the summaries are
    joined on hadm_id: one shuffle per fact table, no row-level fan-out.
    Adds demographics, the first ICU stay's unit and length, the first service
    and admission class, the Charlson index, the worst SAPS II and SOFA of the
    admission's ICU stays, the primary diagnosis code and the outcome labels.
    """
    t = Tables(spark, tables_dir)
    adm = t.admissions
    base = (adm.select("hadm_id", "subject_id", "admittime", "dischtime", "admission_type", "admission_location",
                       "discharge_location", "insurance", "marital_status", "ethnicity")
            .join(t.patients.select("subject_id", "gender", "dob"), "subject_id", "left")
            .withColumn("age", age_years("dob", "admittime"))
            .withColumn("los_days", days_between("admittime", "dischtime")).drop("dob"))
    icu = scores.first_per_key(t.icustays.select("hadm_id", "intime", "icustay_id", "first_careunit", "los"),
                               "hadm_id", ["intime", "icustay_id"]).select(
        "hadm_id", "first_careunit", F.col("los").alias("icu_los"))
    inputs = severity_inputs(spark, tables_dir)
    sev = (sapsii_score(spark, tables_dir, inputs).select("icustay_id", "hadm_id", "sapsii")
           .join(sofa_score(spark, tables_dir, inputs).select("icustay_id", "sofa"), "icustay_id", "left")
           .groupBy("hadm_id").agg(F.max("sapsii").alias("sapsii"), F.max("sofa").alias("sofa")))
    primary = (t.diagnoses_icd.filter(F.col("seq_num") == 1).groupBy("hadm_id")
               .agg(F.min("icd9_code").alias("primary_icd9")))
    ch = scores.charlson(adm, t.patients, t.diagnoses_icd).drop("age_score")
    cls = scores.admission_class(adm, t.services)
    readm = labels.readmission_label(adm).select("hadm_id", F.col("label").alias("readmit30"))
    table = (base.join(events.lab_summary(t.labevents).drop("subject_id"), "hadm_id", "left")
             .join(events.vital_summary(t.chartevents), "hadm_id", "left")
             .join(events.urine_summary(t.outputevents), "hadm_id", "left")
             .join(icu, "hadm_id", "left").join(cls, "hadm_id", "left").join(ch, "hadm_id", "left")
             .join(sev, "hadm_id", "left").join(primary, "hadm_id", "left").join(readm, "hadm_id", "left"))
    path = out_dir or work_dir(spark, "stay_feature_table")
    return sinks.materialize(table, path)


# ---------------------------------------------------------------- profiles


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profile.value_counts(t.admissions, "admission_type")


VALUE_COUNTS_SQL = """
SELECT admission_type, count(*) AS n, count(*) / (SELECT count(*) FROM admissions) AS share
FROM admissions GROUP BY admission_type
"""


def duplicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profile.duplicate_profile(t.chartevents.select("row_id"), ["row_id"])


DUPLICATE_PROFILE_SQL = """
SELECT occurrences, count(*) AS keys FROM (SELECT row_id, count(*) AS occurrences FROM chartevents GROUP BY row_id)
GROUP BY occurrences
"""


def flag_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    lab = t.labevents.select("row_id", "subject_id", "itemid", "charttime")
    return profile.flag_duplicates(lab, ["subject_id", "itemid", "charttime"])


FLAG_DUPLICATES_SQL = """
SELECT row_id, subject_id, itemid, charttime,
  count(*) OVER (PARTITION BY subject_id, itemid, charttime) > 1 AS is_duplicate
FROM labevents
"""


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profile.missing_profile(t.admissions)


def _missing_sql() -> str:
    from wardflow.sources.tables import SCHEMAS
    cols = [c.strip().split(" ")[0] for c in SCHEMAS["admissions"].split(",")]
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS nulls, count_if({c} IS NULL) / count(*) AS share "
        f"FROM admissions" for c in cols)


MISSING_PROFILE_SQL = _missing_sql()


def _los(admissions: DataFrame) -> DataFrame:
    return admissions.withColumn("los_days", days_between("admittime", "dischtime"))


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profile.describe_columns(_los(t.admissions), "los_days", ["admission_type"])


DESCRIBE_COLUMNS_SQL = """
WITH l AS (SELECT admission_type, date_diff('microsecond', admittime, dischtime) / 86400e6 AS x FROM admissions),
m AS (SELECT admission_type, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS sd, quantile_cont(x, 0.5) AS median,
  min(x) AS min, max(x) AS max, avg(x * x) AS m2r, avg(x * x * x) AS m3r, avg(x * x * x * x) AS m4r FROM l GROUP BY admission_type),
c AS (SELECT l.admission_type, avg(power(x - mean, 2)) AS m2, avg(power(x - mean, 3)) AS m3, avg(power(x - mean, 4)) AS m4
      FROM l JOIN m ON l.admission_type IS NOT DISTINCT FROM m.admission_type GROUP BY l.admission_type)
SELECT m.admission_type, n, mean, sd, median, min, max,
  CASE WHEN m2 = 0 THEN NULL ELSE m3 / power(m2, 1.5) END AS skewness,
  CASE WHEN m2 = 0 THEN NULL ELSE m4 / (m2 * m2) - 3 END AS kurtosis
FROM m JOIN c ON m.admission_type IS NOT DISTINCT FROM c.admission_type
"""


def stay_length_histogram(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profile.histogram(_los(t.admissions), "los_days", bins)


STAY_LENGTH_HISTOGRAM_SQL = """
WITH l AS (SELECT date_diff('microsecond', admittime, dischtime) / 86400e6 AS x FROM admissions),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM l),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(greatest(CAST(floor((x - lo) / ((hi - lo) / 30)) AS INTEGER) + 1, 1), 30) END AS bin
      FROM l, r WHERE x IS NOT NULL),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31))
SELECT g.bin, lo + (g.bin - 1) * ((hi - lo) / 30) AS lo, lo + g.bin * ((hi - lo) / 30) AS hi,
  CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g CROSS JOIN r LEFT JOIN (SELECT bin, count(*) AS n FROM b GROUP BY bin) c ON g.bin = c.bin
"""


def crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profile.crosstab(t.admissions, "admission_type", "insurance")


CROSSTAB_SQL = """
SELECT CASE WHEN grouping(admission_type) = 1 THEN 'All' ELSE admission_type END AS admission_type,
       CASE WHEN grouping(insurance) = 1 THEN 'All' ELSE insurance END AS insurance, count(*) AS n
FROM admissions GROUP BY CUBE (admission_type, insurance)
"""


# Job name -> reference SQL over the source tables.
REFERENCE_SQL = {
    "check_row_counts": CHECK_ROW_COUNTS_SQL,
    "check_keys": CHECK_KEYS_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "write_events_by_item_range": WRITE_EVENTS_BY_ITEM_RANGE_SQL,
    "note_cohort": NOTE_COHORT_SQL,
    "stay_cohort": STAY_COHORT_SQL,
    "describe_codes": DESCRIBE_CODES_SQL,
    "crosswalk_ccs": CROSSWALK_CCS_SQL,
    "flag_membership": FLAG_MEMBERSHIP_SQL,
    "events_in_window": EVENTS_IN_WINDOW_SQL,
    "flag_in_interval": FLAG_IN_INTERVAL_SQL,
    "cpap_episodes": CPAP_EPISODES_SQL,
    "first_day_table": FIRST_DAY_TABLE_SQL,
    "lab_summary": LAB_SUMMARY_SQL,
    "vital_summary": VITAL_SUMMARY_SQL,
    "urine_summary": URINE_SUMMARY_SQL,
    "stay_weight": STAY_WEIGHT_SQL,
    "interpolate_series": INTERPOLATE_SERIES_SQL,
    "admission_class": ADMISSION_CLASS_SQL,
    "value_counts": VALUE_COUNTS_SQL,
    "duplicate_profile": DUPLICATE_PROFILE_SQL,
    "flag_duplicates": FLAG_DUPLICATES_SQL,
    "missing_profile": MISSING_PROFILE_SQL,
    "describe_columns": DESCRIBE_COLUMNS_SQL,
    "stay_length_histogram": STAY_LENGTH_HISTOGRAM_SQL,
    "crosstab": CROSSTAB_SQL,
}
