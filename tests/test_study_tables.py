"""Study input jobs against row-by-row versions in pandas."""

from __future__ import annotations

import pandas as pd
import pytest

from conftest import assert_same
from wardflow.operators import events, gaps
from wardflow.plans import hospital, study_tables


@pytest.fixture(scope="module")
def tables(sf001):
    return lambda name: pd.read_parquet(f"{sf001}/{name}.parquet")


def test_cohort_flow(spark, sf001, tables):
    notes = tables("noteevents").merge(tables("admissions")[["hadm_id", "admittime", "deathtime"]], "left", "hadm_id")
    notes = notes.merge(tables("patients")[["subject_id", "dob"]], "left", "subject_id")
    years = pd.Series([(a.to_pydatetime() - b.to_pydatetime()).days / 365.242 if pd.notna(a) and pd.notna(b) else 0
                       for a, b in zip(notes["admittime"], notes["dob"])], notes.index)
    rules = [notes["category"] == "Discharge summary", years > 18, notes["hadm_id"].isin(tables("icustays")["hadm_id"]),
             notes["iserror"].isna(), notes["deathtime"].isna()]
    expected, left = [], notes
    for rule in rules:
        left = left[rule[left.index]]
        expected.append((len(left), left["hadm_id"].nunique(), left["subject_id"].nunique()))
    left = left[left["text"].notna()].sort_values("row_id").drop_duplicates("text", keep="last")
    expected.append((len(left), left["hadm_id"].nunique(), left["subject_id"].nunique()))
    found = study_tables.cohort_flow(spark, sf001).orderBy("step").collect()
    assert [(r.notes, r.admissions, r.patients) for r in found] == expected


def test_flatten_sequences(spark, sf001, tables):
    events = tables("chartevents").drop_duplicates()
    rates = events[events["itemid"].isin([211, 220045]) & events["icustay_id"].notna() & events["charttime"].notna()
                   & (events["error"].fillna(0) != 1) & (events["valuenum"] > 0) & (events["valuenum"] < 300)]
    expected = {int(stay): rows.sort_values(["charttime", "row_id"])["valuenum"].tolist()[-5:][::-1]
                for stay, rows in rates.groupby("icustay_id")}
    found = {r.icustay_id: [v for v in (r[f"heartrate_t{k}"] for k in range(5)) if v is not None]
             for r in study_tables.flatten_sequences(spark, sf001).collect() if r.heartrate_t0 is not None}
    assert found == expected


def test_worst_oxygenation(spark, sf001, tables):
    derived = tables("derived_events")
    support = derived[derived["kind"] == "ventilation"]
    gases = derived[(derived["kind"] == "blood gas") & derived["value"].notna() & derived["icustay_id"].notna()]
    lowest: dict = {}
    for gas in gases.itertuples():
        own = support[(support["icustay_id"] == gas.icustay_id) & (support["starttime"] <= gas.charttime) & (support["endtime"] >= gas.charttime)]
        lowest.setdefault((int(gas.icustay_id), len(own) > 0), []).append(gas.value)
    found = study_tables.worst_oxygenation(spark, sf001).collect()
    assert len(found) == tables("icustays")["icustay_id"].nunique()
    for row in found:
        assert row.vent_min == min(lowest.get((row.icustay_id, True), [None]))
        assert row.novent_min == min(lowest.get((row.icustay_id, False), [None]))
        assert row.vent_min is None or row.support_min <= row.vent_min


@pytest.mark.parametrize("name", sorted(study_tables.REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_study_tables_match_sql(spark, data_root, monkeypatch, name, folder):
    monkeypatch.setattr(gaps, "SLICE_ROWS", 9)
    tables_dir = f"{data_root}/{folder}"
    assert_same(getattr(study_tables, name)(spark, tables_dir), study_tables.REFERENCE_SQL[name], tables_dir)


@pytest.mark.parametrize("slice_rows", [1, 2, 100])
def test_gaps_are_filled_across_slices(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(gaps, "SLICE_ROWS", slice_rows)
    a, b = [None, 1, None, None, 4, None, None], [2, None, None, None, None, None, -1]
    rows = spark.createDataFrame([(i * i, x, y) for i, (x, y) in enumerate(zip(a, b))], "id long, a int, b int")
    found = {(r["column"], r["id"]): r["value"] for r in gaps.fill_gaps(rows, "id", ["a", "b"]).collect()}
    assert [found["a", i * i] for i in range(7)] == [None, 1, 2, 3, 4, 4, 4]
    assert [found["b", i * i] for i in range(7)] == pytest.approx([2, 1.5, 1, 0.5, 0, -0.5, -1])


def test_gaps_are_filled_without_reading_ahead_for_every_row(spark):
    rows = spark.createDataFrame([(1, 1, 2.0), (1, 2, None)], "id long, place long, value double")
    for filled in (gaps.fill_gaps(rows.drop("id"), "place", ["value"]), events.interpolate_series(rows, "id", ["place"], "value")):
        assert "currentrow$(), unboundedfollowing$()" not in filled._jdf.queryExecution().optimizedPlan().toString()


def test_informative_columns(spark):
    rows = spark.createDataFrame([(1, None, 5, None), (2, None, 5, None), (3, 1, None, None), (3, 2, 5, None), (3, 2, 5, None)],
                                 "varied int, sparse int, constant int, empty int")
    assert gaps.informative_columns(rows, rows.columns) == ["varied"]
    assert gaps.informative_columns(rows, rows.columns, max_missing=0.4) == ["varied", "sparse"]
    assert gaps.informative_columns(rows.limit(0), rows.columns) == []


def test_extended_stay_table(spark, sf001, tables):
    found = study_tables.extended_stay_table(spark, sf001).toPandas()
    assert len(found) == len(found.drop_duplicates())
    scores = hospital.sapsii_score(spark, sf001).toPandas()[["icustay_id", "sapsii"]].merge(
        hospital.sofa_score(spark, sf001).toPandas()[["icustay_id", "sofa"]])
    parts = (tables("icustays").merge(scores).merge(tables("services")[["hadm_id", "prev_service", "curr_service"]], on="hadm_id")
             .merge(tables("diagnoses_icd")[["hadm_id", "icd9_code"]], on="hadm_id"))
    adults = study_tables.admission_measures(spark, sf001, "inner").select("hadm_id").toPandas()
    keys = ["hadm_id", "first_careunit", "last_careunit", "los", "sapsii", "sofa", "prev_service", "curr_service", "icd9_code"]
    expected = parts.merge(adults)[keys].drop_duplicates()
    assert sorted(map(str, found[keys].to_numpy().tolist())) == sorted(map(str, expected.to_numpy().tolist()))


def test_heavy_stripping_of_made_up_notes(spark, tmp_path):
    # Notes and word lists are made up for the test.
    note = "Name:  [**Known\nname**] Admission date: [**2100-1-1**]\nThe PATIENT'S follow-up: Café visits, 2 runs_x [** open"
    rows = [(1, 1, 7, "Discharge summary", None, note), (2, 1, 8, "Discharge summary", None, "The, the.")]
    notes = spark.createDataFrame(rows, "row_id long, subject_id long, hadm_id long, category string, iserror string, text string")
    notes.write.parquet(str(tmp_path / "noteevents.parquet"))
    words = [(1, "lexicon", "Visits", None), (2, "lexicon", "visits", "vis-it"), (3, "lexicon", "visits", "other"), (4, "lexicon", "visit", "go"),
             (5, "lexicon", "the", "kept"), (6, "lexicon", "open", "The"), (7, "general", "THE", None), (8, "study", "cafe", None)]
    spark.createDataFrame(words, "line_no int, list_name string, word string, root string").write.parquet(str(tmp_path / "word_lists.parquet"))
    found = {r.hadm_id: r.text for r in study_tables.strip_headers_heavy(spark, str(tmp_path)).collect()}
    assert found == {7: "patients followup cafe visit 2 runs_x", 8: ""}
