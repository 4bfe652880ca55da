"""The lasso selection against a plain solver, and its query's laws."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from wardflow.operators import lasso
from wardflow.operators.lasso import select_by_lasso
from wardflow.plans import studies


def _plain_lasso(x, y, steps=60_000):
    """Proximal gradient descent on the same objective; the last weight is the free intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    rate = 4 / np.linalg.norm(x, 2) ** 2
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        w = w - rate * x.T @ (1 / (1 + np.exp(-x @ w)) - y)
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - rate, 0)
    return w[:-1]


def test_lasso_equals_plain_solver(spark):
    rng = np.random.default_rng(5)
    x = rng.random((120, 8)) * (rng.random((120, 8)) < 0.6)
    y = (x[:, 0] * 4 - x[:, 1] * 5 + rng.normal(size=120) > 0).astype(float)
    terms = [f"t{i}" for i in range(8)]
    rows = spark.createDataFrame([(i, float(y[i]), x[i].tolist()) for i in range(120)], "id long, label double, x array<double>")
    weights = rows.select("id", F.posexplode("x").alias("place", "weight")).select(
        "id", F.concat(F.lit("t"), "place").alias("term"), "weight").where("weight != 0")
    found = select_by_lasso(rows.withColumn("features", array_to_vector("x")), weights, terms, "id", allowed_gap=1e-3).collect()
    expected = dict(zip(terms, _plain_lasso(x, y)))
    assert {r["term"]: r["coefficient"] for r in found} == pytest.approx(
        {t: w for t, w in expected.items() if w != 0}, abs=1e-3)
    assert max(r["importance"] for r in found) == 100


def test_optimum_is_checked_without_single_weights(spark, monkeypatch):
    def refuse(*_):
        raise AssertionError("every weight was joined")

    monkeypatch.setattr(lasso, "optimality_gap", refuse)
    x = np.random.default_rng(6).random((80, 4))
    y = (x[:, 0] * 3 - x[:, 1] * 2 > 0.6).astype(float)
    rows = spark.createDataFrame([(i, float(y[i]), x[i].tolist()) for i in range(80)], "id long, label double, x array<double>")
    found = select_by_lasso(rows.withColumn("features", array_to_vector("x")), None, list("abcd"), "id", allowed_gap=1e-3).collect()
    assert {r["term"]: r["coefficient"] for r in found} == pytest.approx(
        {t: w for t, w in zip("abcd", _plain_lasso(x, y)) if w != 0}, abs=1e-3)


def test_terms_kept_from_notes(spark, sf001, tmp_path):
    kept = studies.select_by_coefficients(spark, sf001, str(tmp_path / "reduced"), penalty=0.1).collect()
    terms = {r["term"] for r in kept}
    vocabulary = {r["term"] for r in studies.build_vocabulary(spark, sf001).collect()}
    assert kept and len(terms) == len(kept) and terms <= vocabulary and all(r["coefficient"] for r in kept)
    reduced = spark.read.parquet(str(tmp_path / "reduced"))
    full = studies.tfidf_features(spark, sf001).where(F.col("term").isin(*terms))
    assert reduced.count() == full.count() and reduced.join(full, ["hadm_id", "term"]).count() == full.count()
    assert studies.select_by_coefficients(spark, sf001, str(tmp_path / "none"), penalty=1e6).count() == 0
