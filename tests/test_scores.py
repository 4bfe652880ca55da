import datetime as dt

from wardflow.operators import events as ev, scores


def _adm(spark, age_years_at_admit, codes):
    admit = dt.datetime(2150, 6, 1)
    dob = admit - dt.timedelta(days=365.242 * age_years_at_admit)
    adm = spark.createDataFrame([(1, 10, admit)], "subject_id long, hadm_id long, admittime timestamp_ntz")
    pat = spark.createDataFrame([(1, dob)], "subject_id long, dob timestamp_ntz")
    dx = spark.createDataFrame([(10, c) for c in codes] or [(99, None)], "hadm_id long, icd9_code string")
    return adm, pat, dx


def test_charlson_worked_cases(spark):
    adm, pat, dx = _adm(spark, 65, ["41001", "25000", "25040", "1629", "1970"])
    assert scores.charlson(adm, pat, dx).first().charlson_index == 12
    adm, pat, dx = _adm(spark, 40, ["40403"])
    r = scores.charlson(adm, pat, dx).first()
    assert (r.chf, r.renal, r.charlson_index) == (1, 1, 3)


def test_charlson_no_diagnoses(spark):
    adm, pat, dx = _adm(spark, 30, [])
    r = scores.charlson(adm, pat, dx).first()
    assert r.charlson_index == 0 and r.mi == 0


def test_sofa_worked_cases(spark):
    row = dict(icustay_id=1, pao2fio2_vent_min=120.0, pao2fio2_novent_min=68.0, platelet_min=90.0,
               bilirubin_max=1.2, rate_dopamine=6.0, rate_epinephrine=None, rate_norepinephrine=None,
               rate_dobutamine=None, meanbp_min=None, gcs_min=15.0, creatinine_max=1.0, urineoutput=450.0)
    schema = ("icustay_id long, pao2fio2_vent_min double, pao2fio2_novent_min double, platelet_min double, "
              "bilirubin_max double, rate_dopamine double, rate_epinephrine double, rate_norepinephrine double, "
              "rate_dobutamine double, meanbp_min double, gcs_min double, creatinine_max double, urineoutput double")
    df = spark.createDataFrame([tuple(row.values()), (2,) + (None,) * 12], schema)
    got = {r.icustay_id: r for r in scores.sofa_from_inputs(df).collect()}
    assert got[1].sofa == 12
    assert (got[1].respiration, got[1].coagulation, got[1].liver, got[1].cardiovascular, got[1].cns,
            got[1].renal) == (3, 2, 1, 3, 0, 3)
    assert got[2].sofa == 0 and got[2].respiration is None and got[2].renal is None


def test_sapsii_boundaries(spark):
    columns = [cut.column for cuts in scores.SAPSII_CUTS.values() for cut in cuts if cut.column != "gcs_valid"]
    columns = list(dict.fromkeys([*columns, "gcs_min"]))
    healthy = {"age": 39, "heartrate_min": 70, "heartrate_max": 119, "sysbp_min": 100, "sysbp_max": 199, "tempc_min": 38.9,
               "urineoutput": 1000, "bun_max": 27.9, "wbc_min": 1, "wbc_max": 19.9, "potassium_min": 3, "potassium_max": 4.9,
               "sodium_min": 125, "sodium_max": 144, "bicarbonate_min": 20, "bilirubin_max": 3.9, "gcs_min": 14}
    ill = {"age": 80, "heartrate_min": 39, "heartrate_max": 160, "sysbp_min": 69, "sysbp_max": 200, "tempc_min": 39,
           "pao2fio2_vent_min": 99, "urineoutput": 499, "bun_max": 84, "wbc_min": 0.9, "wbc_max": 20, "potassium_min": 2.9,
           "potassium_max": 5, "sodium_min": 124, "sodium_max": 145, "bicarbonate_min": 14.9, "bilirubin_max": 6, "gcs_min": 3}
    rows = [(i, i, "Medical", aids, None, None, *(None if c not in case else float(case[c]) for c in columns))
            for i, (case, aids) in enumerate([(healthy, None), (ill, 17), ({}, None)])]
    schema = "icustay_id long, hadm_id long, admission_class string, aids int, blood_cancer int, metastasis int, "
    df = spark.createDataFrame(rows, schema + ", ".join(f"{c} double" for c in columns))
    got = {r.icustay_id: r for r in scores.sapsii_from_inputs(df).collect()}
    assert got[0].sapsii == 6 and got[0].pao2fio2_score is None
    assert got[1].sapsii == 18 + 11 + 13 + 3 + 11 + 11 + 10 + 12 + 3 + 5 + 5 + 9 + 26 + 17 + 6
    assert got[2].sapsii == 6 and got[2].age_score is None and got[2].comorbidity_score == 0


def test_disease_codes(spark):
    codes = ["042", "0449", "045", "20238", "20239", "20300", "20382", "20383", "2386", "23869", "1991", "19910", "1992", "20979", "78951"]
    df = spark.createDataFrame([(c,) for c in codes], "icd9_code string")
    found = {name: [r[0] for r in df.where(scores.has_disease(name)).collect()] for name in scores.DISEASE_CODES}
    assert found == {"aids": ["042", "0449"], "blood_cancer": ["20238", "20300", "20382", "2386", "23869"],
                     "metastasis": ["1991", "19910", "20979", "78951"]}


def test_vasopressor_rates_prefer_the_first_source(spark):
    stays = spark.createDataFrame([(1, dt.datetime(2100, 1, 1, 12)), (2, dt.datetime(2100, 1, 1)), (3, dt.datetime(2100, 1, 1))],
                                  "icustay_id long, intime timestamp_ntz")
    weights = spark.createDataFrame([(1, 80.0), (2, None)], "icustay_id long, weight_kg double")

    def source(*rows):
        return spark.createDataFrame([(stay, item, dt.datetime(2100, 1, 1) + dt.timedelta(hours=hour), rate)
                                      for stay, item, hour, rate in rows], "icustay_id long, itemid int, time timestamp_ntz, rate double")

    older = source((1, 30047, 12, 8.0), (1, 30047, 36, 16.0), (1, 30047, 37, 99.0), (1, 30047, 11, 99.0), (2, 30047, 1, 8.0), (1, 30043, 13, None))
    newer = source((1, 221906, 13, 5.0), (1, 221662, 13, 3.0), (2, 221906, 1, 0.4))
    found = {r.icustay_id: tuple(r)[1:] for r in ev.vasopressor_rates(stays, [older, newer], weights).select(
        "icustay_id", "rate_norepinephrine", "rate_dopamine", "rate_epinephrine").collect()}
    assert found == {1: (0.2, 3.0, None), 2: (0.4, None, None), 3: (None, None, None)}
