"""Urgent readmissions against SQL, and mortality against a version in pandas."""

from __future__ import annotations

import pandas as pd
import pytest

from conftest import assert_same
from wardflow.plans import care_outcomes, hospital


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_urgent_readmission_table(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    found = care_outcomes.urgent_readmission_table(spark, tables_dir)
    assert_same(found.drop(*care_outcomes.CONDITIONS), care_outcomes.URGENT_READMISSION_SQL, tables_dir)
    flags = ["hadm_id", *care_outcomes.CONDITIONS]
    assert found.select(flags).exceptAll(hospital.charlson_index(spark, tables_dir).select(flags)).isEmpty()


def test_standardized_mortality(spark, sf001):
    found = care_outcomes.standardized_mortality(spark, sf001).toPandas().set_index("first_careunit")
    stays = pd.read_parquet(f"{sf001}/icustays.parquet").sort_values(["intime", "icustay_id"]).drop_duplicates("hadm_id")
    admissions = pd.read_parquet(f"{sf001}/admissions.parquet")[["hadm_id", "subject_id", "admittime", "hospital_expire_flag"]]
    people = admissions.merge(pd.read_parquet(f"{sf001}/patients.parquet")[["subject_id", "dob"]])
    years = [(a.to_pydatetime() - b.to_pydatetime()).total_seconds() / 86400 / 365.242 for a, b in zip(people["admittime"], people["dob"])]
    adults = people[pd.Series(years, people.index) > 18].drop(columns="subject_id")
    scores = hospital.sapsii_score(spark, sf001).toPandas()[["icustay_id", "sapsii_prob"]]
    units = stays.merge(adults, on="hadm_id").merge(scores, on="icustay_id").groupby("first_careunit")
    assert found["stays"].to_dict() == units.size().to_dict()
    assert found["deaths"].to_dict() == units["hospital_expire_flag"].sum().astype(int).to_dict()
    assert found["expected"].to_dict() == pytest.approx(units["sapsii_prob"].sum().to_dict())
    assert (found["ratio"] * found["expected"]).to_dict() == pytest.approx(found["deaths"].to_dict())
