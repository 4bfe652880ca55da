import datetime as dt
from types import SimpleNamespace

from pyspark.sql import functions as F

from conftest import assert_same
from wardflow.operators import labels
from wardflow.plans import outcomes


def test_readmission_label_matches_sql(spark, sf001):
    assert_same(outcomes.readmission_label(spark, sf001), outcomes.READMISSION_LABEL_SQL, sf001)


def test_sequence_matches_sql(spark, sf001):
    assert_same(outcomes.sequence_admissions(spark, sf001), outcomes.SEQUENCE_ADMISSIONS_SQL, sf001)


def test_rate_by_type_matches_sql(spark, sf001):
    assert_same(outcomes.readmission_rate_by_type(spark, sf001), outcomes.READMISSION_RATE_BY_TYPE_SQL, sf001)


def test_fences_and_prolonged_match_sql(spark, sf001):
    assert_same(outcomes.tukey_fences(spark, sf001), outcomes.TUKEY_FENCES_SQL, sf001)
    assert_same(outcomes.prolonged_stay_label(spark, sf001), outcomes.PROLONGED_STAY_LABEL_SQL, sf001)


def test_readmission_gap_thresholds(spark):
    # Gaps of 720, 720.01, 0 and -2 hours, and a last stay with no next admission.
    t0 = dt.datetime(2100, 1, 1)
    rows, hadm = [], 1
    for subject, gap_h in enumerate([720, 720.01, 0, -2]):
        disch = t0 + dt.timedelta(days=3)
        rows.append((subject, hadm, t0, disch)); hadm += 1
        rows.append((subject, hadm, disch + dt.timedelta(hours=gap_h), disch + dt.timedelta(days=9))); hadm += 1
    df = spark.createDataFrame(rows, "subject_id long, hadm_id long, admittime timestamp_ntz, dischtime timestamp_ntz")
    got = {r.hadm_id: r.label for r in labels.readmission_label(df).collect()}
    assert [got[1], got[3], got[5], got[7]] == [1, 0, 0, 1]
    assert got[2] == 0


def test_fences_worked_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "los_days double")
    r = labels.tukey_fences(df, "los_days").first()
    assert (r.q1, r.q3, r.lower_fence, r.upper_fence) == (1.75, 4.75, -2.75, 9.25)


def test_planned_rule(spark):
    adm = spark.createDataFrame(
        [(1, i, dt.datetime(2100, 1, 1) + dt.timedelta(days=10 * i), dt.datetime(2100, 1, 2) + dt.timedelta(days=10 * i))
         for i in range(1, 6)],
        "subject_id long, hadm_id long, admittime timestamp_ntz, dischtime timestamp_ntz")
    flags = spark.createDataFrame(
        [(2, True, False, False, True), (3, False, False, True, False), (4, False, False, True, True),
         (5, False, None, True, None)],
        "hadm_id long, step1 boolean, step2 boolean, step3 boolean, step4 boolean")
    got = {r.hadm_id: r.next_planned for r in labels.planned_readmission(adm, flags).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: None}


def test_flags_without_codes_are_missing(spark):
    codes = "row_id long, hadm_id long, subject_id long, seq_num int, icd9_code string"
    tables = SimpleNamespace(
        diagnoses_icd=spark.createDataFrame([(1, 1, 1, 1, "4019"), (2, 2, 1, 1, "V5811")], codes),
        procedures_icd=spark.createDataFrame([(1, 2, 1, 1, "3601"), (2, 3, 1, 1, "3601")], codes),
        ccs_map=spark.createDataFrame([(1, "3601", "PR", 45, "", "")], "line_no int, icd9_code string, code_kind string, "
                                      "ccs_category int, code_title string, ccs_title string"),
        planned_rules=spark.createDataFrame([(3, "45", "CCS"), (2, "V5811", "ICD9")], "step int, code string, codification string"))
    found = {row["hadm_id"]: tuple(row)[1:] for row in outcomes.planned_flags(tables).select(
        "hadm_id", "step1", "step2", "step3", "step4").collect()}
    assert found == {1: (None, False, None, False), 2: (False, True, True, False), 3: (False, None, True, None)}
