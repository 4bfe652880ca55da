"""Samples, splits, labels and keyword contexts against plain versions."""

from __future__ import annotations

import math

import pytest

from wardflow.operators import notes as note_operators
from wardflow.plans import evaluation, notes, outcomes, studies


@pytest.fixture(scope="module")
def label_of(spark, sf001):
    return {row.hadm_id: row.label for row in outcomes.readmission_label(spark, sf001).collect()}


def _sizes(labels):
    labels = list(labels)
    return {label: labels.count(label) for label in (0, 1)}


def test_sample_and_complement_part_the_rows(spark, sf001, label_of):
    drawn = {row.hadm_id: row.label for row in studies.stratified_sample(spark, sf001).collect()}
    rest = {row.hadm_id: row.label for row in studies.complement_rows(spark, sf001).collect()}
    assert _sizes(drawn.values()) == {label: math.floor(n * 0.1 + 0.5) for label, n in _sizes(label_of.values()).items()}
    assert drawn | rest == label_of and not drawn.keys() & rest.keys()


def test_each_repeat_has_its_own_split(spark, sf001, label_of):
    rows = studies.repeated_holdout(spark, sf001, repeats=3).collect()
    tests = []
    for repeat in (1, 2, 3):
        own = [row for row in rows if row.repeat == repeat]
        assert {row.hadm_id: row.label for row in own} == label_of and len(own) == len(label_of)
        tests.append(frozenset(row.hadm_id for row in own if row.split == "test"))
        for label, n in _sizes(label_of.values()).items():
            assert abs(sum(label_of[i] == label for i in tests[-1]) - 0.3 * n) <= 1
    assert len(set(tests)) == 3


def test_standardised_by_training_rows(spark, sf001):
    found = studies.standardize(spark, sf001).toPandas()
    train = found[found["split"] == "train"]
    assert 0 < len(train) < len(found)
    for column in ("los_z", "age_z"):
        assert train[column].mean() == pytest.approx(0, abs=1e-9)
        assert train[column].std(ddof=0) == pytest.approx(1)


def test_two_proportions(spark, sf001, label_of):
    admissions = spark.read.parquet(f"{sf001}/admissions.parquet").where("insurance is not null").select("hadm_id", "insurance").collect()
    sizes = _sizes(label_of[row.hadm_id] for row in admissions)
    found = {row.level: row for row in evaluation.two_proportion_test(spark, sf001).collect()}
    assert found.keys() == {row.insurance for row in admissions}
    for level, row in found.items():
        held = _sizes(label_of[a.hadm_id] for a in admissions if a.insurance == level)
        pooled = sum(held.values()) / sum(sizes.values())
        z = (held[0] / sizes[0] - held[1] / sizes[1]) / math.sqrt(pooled * (1 - pooled) * (1 / sizes[0] + 1 / sizes[1]))
        assert row.z == pytest.approx(z) and row.p == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))


def test_planned_readmissions_are_no_outcome(spark, sf001, label_of):
    planned = {row.hadm_id for row in outcomes.planned_readmission(spark, sf001).collect() if row.next_planned}
    first = {row.hadm_id for row in outcomes.sequence_admissions(spark, sf001).collect() if row.seq == 0}
    expected = {i: label_of[i] for i in first if not (label_of[i] and i in planned)}
    assert {row.hadm_id: row.label for row in outcomes.unplanned_readmission_label(spark, sf001).collect()} == expected


def test_words_beside_a_keyword(spark):
    # Made-up hits.
    hits = spark.createDataFrame([(1, 0, "with Severe ", "sepsis", " shock, then"), (1, 40, "no severe ", "Sepsis", " (shock) and"),
                                  (2, 0, "", "sepsis", " today"), (3, 9, "an acute ", "sepsis", "")],
                                 "hadm_id long, position int, pre string, kw string, post string")
    found = [tuple(row) for row in note_operators.context_counts(hits).orderBy("side", "rank").collect()]
    assert found == [("left", 1, "severe", 2), ("left", 2, "acute", 1), ("right", 1, "shock", 2), ("right", 2, "today", 1)]
