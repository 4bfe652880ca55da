"""Severity and comorbidity scores: Charlson, admission class, SAPS II, SOFA."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from wardflow.functions.codes import prefix_match
from wardflow.functions.rules import PRESENT, above, at_least, below, worst_points
from wardflow.functions.time import age_years, calendar_years, shift_hours
from wardflow.operators import events as ev
from wardflow.operators.events import Measure

# Charlson comorbidity conditions (ICD-9), in the order of the index: output
# column, weight, and code rules (a plain code is a prefix; "a-b" compares the
# prefix of the bounds' length as text).
CHARLSON_CONDITIONS = [
    ("mi", 1, ["410", "412"]),
    ("chf", 1, ["428", "39891", "40201", "40211", "40291", "40401", "40403", "40411", "40413",
                "40491", "40493", "4254-4259"]),
    ("pvd", 1, ["440", "441", "0930", "4373", "4471", "5571", "5579", "V434", "4431-4439"]),
    ("cvd", 1, ["430-438", "36234"]),
    ("dementia", 1, ["290", "2941", "3312"]),
    ("copd", 1, ["490-505", "4168", "4169", "5064", "5081", "5088"]),
    ("rheumatic", 1, ["725", "4465", "7100", "7101", "7102", "7103", "7104", "7140", "7141", "7142", "7148"]),
    ("ulcer", 1, ["531", "532", "533", "534"]),
    ("mild_liver", 1, ["570", "571", "0706", "0709", "5733", "5734", "5738", "5739", "V427",
                       "07022", "07023", "07032", "07033", "07044", "07054"]),
    ("severe_liver", 3, ["4560", "4561", "4562", "5722-5728"]),
    ("diabetes", 1, ["2500", "2501", "2502", "2503", "2508", "2509"]),
    ("diabetes_cc", 2, ["2504", "2505", "2506", "2507"]),
    ("paraplegia", 2, ["342", "343", "3341", "3440", "3441", "3442", "3443", "3444", "3445", "3446", "3449"]),
    ("renal", 2, ["582", "585", "586", "V56", "5880", "V420", "V451", "5830-5837",
                  "40301", "40311", "40391", "40402", "40403", "40412", "40413", "40492", "40493"]),
    ("cancer", 2, ["140-172", "1740-1958", "200-208", "2386"]),
    ("metastatic", 6, ["196", "197", "198", "199"]),
    ("aids", 6, ["042", "043", "044"]),
]
# Pairs of which only the larger weighted flag counts.
CHARLSON_EXCLUSIVE = [("mild_liver", "severe_liver"), ("diabetes", "diabetes_cc"), ("cancer", "metastatic")]
# Age points: years <= 40, 50, 60, 70 give 0 to 3; older gives 4.
CHARLSON_AGE_CUTS = above("age", {40: 1, 50: 2, 60: 3, 70: 4})


def code_flags(codes: DataFrame, key: str, conditions, code_col: str = "icd9_code") -> DataFrame:
    """One 0/1 column per condition: does any code of the key match its rules."""
    return codes.groupBy(key).agg(*[
        F.max(F.when(prefix_match(code_col, rules), 1).otherwise(0)).cast("int").alias(name)
        for name, _, rules in conditions])


def charlson(admissions: DataFrame, patients: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """17 Charlson flags, age points and the weighted index per admission."""
    flags = code_flags(diagnoses, "hadm_id", CHARLSON_CONDITIONS)
    names = [n for n, _, _ in CHARLSON_CONDITIONS]
    weight = {n: w for n, w, _ in CHARLSON_CONDITIONS}
    adm = admissions.select("hadm_id", "subject_id", "admittime")
    age = (adm.join(patients.select("subject_id", "dob"), "subject_id", "inner")
           .select("hadm_id", age_years("dob", "admittime").alias("age")))
    out = (adm.join(flags, "hadm_id", "left").join(age, "hadm_id", "left")
           .select("hadm_id", F.coalesce(worst_points(CHARLSON_AGE_CUTS), F.lit(4)).alias("age_score"),
                   *[F.coalesce(F.col(n), F.lit(0)).cast("int").alias(n) for n in names]))
    paired = {x for p in CHARLSON_EXCLUSIVE for x in p}
    terms = [F.col(n) * weight[n] for n in names if n not in paired]
    terms += [F.greatest(F.col(a) * weight[a], F.col(b) * weight[b]) for a, b in CHARLSON_EXCLUSIVE]
    total = reduce(lambda x, y: x + y, terms, F.col("age_score"))
    return out.withColumn("charlson_index", total.cast("int"))


def first_per_key(df: DataFrame, key: str, order: list) -> DataFrame:
    """The first row of each key under `order` (a window with a group limit)."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def admission_class(admissions: DataFrame, services: DataFrame) -> DataFrame:
    """Scheduled surgical, unscheduled surgical or medical, from the first service."""
    first = first_per_key(services.select("hadm_id", "transfertime", "row_id", "curr_service"), "hadm_id",
                          [F.col("transfertime").asc_nulls_last(), F.col("row_id").asc()])
    j = admissions.select("hadm_id", "admission_type").join(
        first.select("hadm_id", F.col("curr_service").alias("first_service")), "hadm_id", "left")
    surgical = F.coalesce(F.lower("first_service").contains("surg"), F.lit(False))
    cls = (F.when(surgical & (F.col("admission_type") == "ELECTIVE"), "ScheduledSurgical")
           .when(surgical, "UnscheduledSurgical").otherwise("Medical"))
    return j.select("hadm_id", "first_service", cls.alias("admission_class"))


# First-day inputs of the severity scores: vital signs within the bounds of the
# admission summaries, other charted and laboratory values as they are.
_VITALS = {m.name: m for m in ev.VITAL_MEASURES}
FIRST_DAY_CHART = (
    *(replace(_VITALS[name], outputs=("min", "max")) for name in ("heartrate", "sysbp", "tempc")),
    Measure("meanbp", (456, 220181), 0, 300, ("min",)),
    Measure("gcs", (198,), outputs=("min",)),
)
FIRST_DAY_LABS = (
    *(Measure(name, (item,), outputs=("min", "max")) for name, item in (
        ("bun", 51006), ("wbc", 51301), ("potassium", 50971), ("sodium", 50983), ("bicarbonate", 50882), ("bilirubin", 50885))),
    Measure("creatinine", (50912,), outputs=("max",)),
    Measure("platelet", (51265,), outputs=("min",)),
)


def first_day(icustays: DataFrame, chartevents: DataFrame, labevents: DataFrame, outputevents: DataFrame) -> DataFrame:
    """One row per ICU stay: vital signs, coma scale, laboratory values and urine of its first day.

    The day runs from ICU entry to 24 hours later, both ends included. Chart and
    output events belong to a stay by icustay_id, laboratory events by hadm_id.
    Each event table is read once. Only minima and maxima are taken of charted and
    laboratory values, so copies of rows change nothing.
    """
    stays = icustays.select("icustay_id", "hadm_id", "intime")

    def within(events: DataFrame, key: str) -> DataFrame:
        rows = events.join(stays.select(key, *({"icustay_id", "intime"} - {key})), key)
        return rows.where(F.col("charttime").between(F.col("intime"), shift_hours("intime", 24)))

    chart = chartevents.where(ev.measure_filter(FIRST_DAY_CHART) & ev.not_error()).select("icustay_id", "charttime", "itemid", "valuenum")
    labs = labevents.where(ev.measure_filter(FIRST_DAY_LABS)).select("hadm_id", "charttime", "itemid", "valuenum")
    urine = (outputevents.where(F.col("itemid").isin(*ev.URINE_ITEMS) & ev.not_error("iserror"))
             .select("icustay_id", "charttime", "value"))
    return (stays.select("icustay_id")
            .join(ev.summarise(within(chart, "icustay_id"), ["icustay_id"], FIRST_DAY_CHART), "icustay_id", "left")
            .join(ev.summarise(within(labs, "hadm_id"), ["icustay_id"], FIRST_DAY_LABS), "icustay_id", "left")
            .join(within(urine, "icustay_id").groupBy("icustay_id").agg(F.sum("value").alias("urineoutput")), "icustay_id", "left"))


def worst_oxygenation(icustays: DataFrame, derived: DataFrame, chartevents: DataFrame) -> DataFrame:
    """Lowest first-day PaO2/FiO2 ratio per ICU stay: ventilated, not ventilated, and on any support.

    `derived` holds blood gases and ventilation intervals by `kind`; breathing
    support is ventilation or a CPAP episode of the first day.
    """
    stays = icustays.select("icustay_id", "intime").dropDuplicates(["icustay_id"])
    derived = derived.where("icustay_id is not null")
    gases = (derived.where("kind = 'blood gas' and value is not null").select("icustay_id", "charttime", "value").distinct()
             .withColumn("row_id", F.struct("icustay_id", "charttime", "value")))
    devices = chartevents.where(ev.not_error() & F.col("itemid").isin(*ev.CPAP_DEVICE_ITEMS))
    charted = devices.join(stays, "icustay_id").where(F.col("charttime").between(F.col("intime"), shift_hours("intime", 24)))
    on_cpap = ev.flag_in_interval(gases, ev.cpap_episodes(charted)).select("row_id", F.col("inside").alias("cpap"))
    ventilated = ev.flag_in_interval(gases, derived.where("kind = 'ventilation'"))
    flagged = ventilated.join(on_cpap, "row_id").select("icustay_id", "row_id.value", "inside", "cpap")
    lowest = flagged.groupBy("icustay_id").agg(
        F.min(F.when(F.col("inside"), F.col("value"))).alias("vent_min"),
        F.min(F.when(~F.col("inside"), F.col("value"))).alias("novent_min"),
        F.min(F.when(F.col("inside") | F.col("cpap"), F.col("value"))).alias("support_min"))
    return stays.select("icustay_id").join(lowest, "icustay_id", "left")


# SAPS II components scored by cut points.
SAPSII_CUTS = {
    "age_score": [at_least("age", {40: 7, 60: 12, 70: 15, 75: 16, 80: 18})],
    "hr_score": [below("heartrate_min", {40: 11, 70: 2}), at_least("heartrate_max", {120: 4, 160: 7})],
    "sysbp_score": [below("sysbp_min", {70: 13, 100: 5}), at_least("sysbp_max", {200: 2})],
    "temp_score": [at_least("tempc_min", {39: 3})],
    "pao2fio2_score": [below("pao2fio2_vent_min", {100: 11, 200: 9, PRESENT: 6})],
    "uo_score": [below("urineoutput", {500: 11, 1000: 4})],
    "bun_score": [at_least("bun_max", {28: 6, 84: 10})],
    "wbc_score": [below("wbc_min", {1: 12}), at_least("wbc_max", {20: 3})],
    "potassium_score": [below("potassium_min", {3: 3}), at_least("potassium_max", {5: 3})],
    "sodium_score": [below("sodium_min", {125: 5}), at_least("sodium_max", {145: 1})],
    "bicarbonate_score": [below("bicarbonate_min", {15: 5, 20: 3})],
    "bilirubin_score": [at_least("bilirubin_max", {4: 4, 6: 9})],
    "gcs_score": [below("gcs_valid", {6: 26, 9: 13, 11: 7, 14: 5})],
}
DISEASE_POINTS = {"aids": 17, "blood_cancer": 10, "metastasis": 9}
ADMISSION_POINTS = {"ScheduledSurgical": 0, "Medical": 6, "UnscheduledSurgical": 8}
SAPSII_COMPONENTS = (*SAPSII_CUTS, "comorbidity_score", "admissiontype_score")

# Chronic diseases by inclusive ranges of diagnosis codes; a range of shorter
# codes covers all codes that begin with them.
DISEASE_CODES = {
    "aids": [("042", "044")],
    "blood_cancer": [("20000", "20238"), ("20240", "20248"), ("20250", "20382"), ("20400", "20522"),
                     ("20580", "20702"), ("20720", "20892"), ("2386", "2386"), ("2733", "2733")],
    "metastasis": [("1960", "1991"), ("20970", "20975"), ("20979", "20979"), ("78951", "78951")],
}


def has_disease(name: str) -> Column:
    """Whether `icd9_code` lies in one of the disease's ranges."""
    found = [F.substring("icd9_code", 1, len(low) if len(low) < 5 else 10).between(low, high) for low, high in DISEASE_CODES[name]]
    return reduce(lambda a, b: a | b, found)


def sapsii(inputs: DataFrame, oxygenation: DataFrame, icustays: DataFrame, admissions: DataFrame, patients: DataFrame,
           diagnoses: DataFrame, services: DataFrame) -> DataFrame:
    """SAPS II per ICU stay: 15 components, total (missing components add 0) and death probability.

    `inputs` comes from `first_day`, `oxygenation` from `worst_oxygenation`; its
    ratios count on breathing support of any kind.
    """
    comorb = diagnoses.groupBy("hadm_id").agg(*[
        F.max(F.when(has_disease(name), points)).alias(name) for name, points in DISEASE_POINTS.items()])
    cls = admission_class(admissions, services).select("hadm_id", "admission_class")
    age = (icustays.select("icustay_id", "hadm_id", "subject_id", "intime")
           .join(patients.select("subject_id", "dob"), "subject_id", "left")
           .select("icustay_id", "hadm_id", calendar_years("dob", "intime").alias("age")))
    ratios = oxygenation.select("icustay_id", F.col("support_min").alias("pao2fio2_vent_min"))
    return sapsii_from_inputs(inputs.join(age, "icustay_id").join(ratios, "icustay_id", "left")
                              .join(comorb, "hadm_id", "left").join(cls, "hadm_id", "left"))


def sapsii_from_inputs(df: DataFrame) -> DataFrame:
    """Score rows that already hold the SAPS II inputs."""
    df = df.withColumn("gcs_valid", F.when(F.col("gcs_min") >= 3, F.col("gcs_min")))
    diseases = F.coalesce(F.greatest(*DISEASE_POINTS), F.lit(0)).cast("int")
    admission = F.coalesce(*(F.when(F.col("admission_class") == name, points) for name, points in ADMISSION_POINTS.items()))
    scored = df.select("icustay_id", "hadm_id", *(worst_points(*cuts).alias(name) for name, cuts in SAPSII_CUTS.items()),
                       diseases.alias("comorbidity_score"), admission.alias("admissiontype_score"))
    total = reduce(lambda a, b: a + b, [F.coalesce(F.col(n), F.lit(0)) for n in SAPSII_COMPONENTS])
    scored = scored.withColumn("sapsii", total.cast("int"))
    logit = -7.7631 + 0.0737 * F.col("sapsii") + 0.9971 * F.log(F.col("sapsii") + 1)
    return scored.withColumn("sapsii_prob", 1 / (1 + F.exp(-logit)))


# SOFA organ scores by cut points; any dose of (nor)epinephrine gives at least 3.
PRESSOR = {0.1: 4}
SOFA_CUTS = {
    "respiration": [below("pao2fio2_vent_min", {100: 4, 200: 3}), below("pao2fio2_novent_min", {300: 2, 400: 1})],
    "coagulation": [below("platelet_min", {20: 4, 50: 3, 100: 2, 150: 1})],
    "liver": [at_least("bilirubin_max", {1.2: 1, 2: 2, 6: 3, 12: 4})],
    "cardiovascular": [above("rate_dopamine", {0: 2, 5: 3, 15: 4}), above("rate_dobutamine", {0: 2}), below("meanbp_min", {70: 1}),
                       *(cuts for drug in ("rate_epinephrine", "rate_norepinephrine")
                         for cuts in (above(drug, PRESSOR), below(drug, {PRESENT: 3})))],
    "cns": [below("gcs_min", {6: 4, 10: 3, 13: 2, 15: 1})],
    "renal": [at_least("creatinine_max", {1.2: 1, 2: 2, 3.5: 3, 5: 4}), below("urineoutput", {200: 4, 500: 3})],
}


def sofa_from_inputs(df: DataFrame) -> DataFrame:
    """Score rows that already hold the SOFA inputs."""
    out = df.select("icustay_id", *(worst_points(*cuts).alias(name) for name, cuts in SOFA_CUTS.items()))
    total = reduce(lambda a, b: a + b, [F.coalesce(F.col(n), F.lit(0)) for n in SOFA_CUTS])
    return out.withColumn("sofa", total.cast("int"))


def sofa(inputs: DataFrame, oxygenation: DataFrame, rates: DataFrame) -> DataFrame:
    """SOFA per ICU stay: six organ scores of 0 to 4 and their sum (missing organs add 0).

    `inputs` comes from `first_day`, `oxygenation` from `worst_oxygenation` and
    `rates` from `events.vasopressor_rates`.
    """
    ratios = oxygenation.select("icustay_id", F.col("vent_min").alias("pao2fio2_vent_min"), F.col("novent_min").alias("pao2fio2_novent_min"))
    return sofa_from_inputs(inputs.join(ratios, "icustay_id", "left").join(rates, "icustay_id", "left"))
