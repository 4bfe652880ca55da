"""What classifiers are fitted on."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from wardflow.operators import models
from wardflow.plans import modeling


class Watched:
    """Passes everything on to a classifier and keeps what it was fitted on."""

    def __init__(self, classifier):
        self.classifier = classifier

    def __getattr__(self, name):
        return getattr(self.classifier, name)

    def fit(self, rows):
        self.rows = rows
        return self.classifier.fit(rows)


def test_a_classifier_is_fitted_on_saved_vectors(spark, capsys):
    train = spark.range(40).groupBy("id").agg(F.count("*").alias("n")).select(
        F.col("id").cast("double").alias("x"), (F.col("id") > 20).cast("int").alias("label"))
    watched = Watched(LogisticRegression(regParam=0.1))
    model = models.fit_on_saved([VectorAssembler(inputCols=["x"], outputCol="features")], watched, train)
    capsys.readouterr()
    watched.rows.explain()
    assert "Aggregate" not in capsys.readouterr().out
    scores = [r.score for r in models.with_score(model.transform(train)).orderBy("x").collect()]
    assert len(scores) == 40 and scores == sorted(scores)


@pytest.mark.parametrize("rows, copies, parts", [(10, 1, 1), (120_000, 1, 5), (120_000, 5, 1)])
def test_fits_of_many_rows_have_many_tasks(spark, rows, copies, parts):
    sized = models.right_size(spark.range(rows, numPartitions=2), copies)
    assert sized.rdd.getNumPartitions() == parts and sized.distinct().count() == rows


def test_permutation_importance_needs_no_notes(spark, sf0001, monkeypatch):
    def refuse(*_):
        raise AssertionError("notes were read")

    monkeypatch.setattr(modeling.notes, "merge_notes", refuse)
    found = {r.feature: r for r in modeling.permutation_importance(spark, sf0001, repeats=2).collect()}
    assert set(found) == {*modeling.CATEGORICAL, *modeling.STAY_NUMERIC}
