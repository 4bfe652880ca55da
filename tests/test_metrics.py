import math

import numpy as np
import pytest

from wardflow.operators import metrics

ROWS = [(1, 1, 0.9), (2, 0, 0.9), (3, 1, 0.6), (4, 0, 0.4), (5, 1, 0.4), (6, 0, 0.1)]


@pytest.fixture
def scored(spark):
    return spark.createDataFrame(ROWS, "hadm_id long, label int, score double")


def test_auc_worked_cases(scored):
    r = metrics.roc_auc(scored).first()
    assert (r.positives, r.negatives) == (3, 3) and r.auc == pytest.approx(0.6667, abs=1e-4)
    assert metrics.pr_auc(scored).first().pr_auc == pytest.approx(0.6556, abs=1e-4)
    k = metrics.cohen_kappa(scored, 0.5).first()
    assert k.accuracy == pytest.approx(0.6667, abs=1e-4) and k.kappa == pytest.approx(0.3333, abs=1e-4)


def test_auc_monotone_invariant(spark, scored):
    from pyspark.sql import functions as F
    a = metrics.roc_auc(scored).first().auc
    b = metrics.roc_auc(scored.withColumn("score", F.exp(F.col("score") * 3))).first().auc
    assert a == pytest.approx(b)


def test_auc_brute_force_large(spark):
    rng = np.random.default_rng(1)
    n = 3000
    lab = rng.integers(0, 2, n)
    sc = np.round(rng.random(n) + 0.3 * lab, 2)
    df = spark.createDataFrame([(i, int(l), float(s)) for i, (l, s) in enumerate(zip(lab, sc))],
                               "hadm_id long, label int, score double")
    pos, neg = sc[lab == 1], sc[lab == 0]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert metrics.roc_auc(df).first().auc == pytest.approx(brute, abs=1e-12)
    curve = metrics.roc_curve(df).orderBy("threshold", ascending=False).collect()
    t = curve[10].threshold
    assert curve[10].tpr == pytest.approx((pos >= t).mean()) and curve[10].fpr == pytest.approx((neg >= t).mean())


def test_mean_roc_single_repeat(spark, scored):
    from pyspark.sql import functions as F
    r = metrics.mean_roc(scored.withColumn("repeat", F.lit(1)), "hadm_id").orderBy("rank").collect()
    assert [x.tpr for x in r][-1] == 1.0 and len(r) == 6


def test_confusion_and_report(scored):
    cm = {(r.actual, r.predicted): r.n for r in metrics.confusion_matrix(scored, 0.5).collect()}
    assert cm == {(1, 1): 2, (0, 1): 1, (0, 0): 2, (1, 0): 1}
    rep = {(r["class"], r.metric): r.value for r in metrics.classification_report(scored, 0.5).collect()}
    assert rep[("overall", "accuracy")] == pytest.approx(4 / 6)
    assert rep[("1", "precision")] == pytest.approx(2 / 3) and rep[("overall", "mcc")] == pytest.approx(1 / 3)


@pytest.mark.parametrize("hull_points", [5, 100_000])
def test_h_measure_equals_plain_integration(spark, monkeypatch, hull_points):
    monkeypatch.setattr(metrics, "HULL_POINTS", hull_points)
    rng = np.random.default_rng(8)
    label = (rng.random(300) < 0.3).astype(int)
    score = np.round(rng.normal(size=300) + label, 1)
    rows = [("m", int(y), float(s)) for y, s in zip(label, score)] + [("one class", 1, 0.5)]
    found = {r["model"]: r for r in metrics.h_measure(spark.createDataFrame(rows, "model string, label int, score double"),
                                                      ["model"]).collect()}
    cuts = np.append(np.inf, np.unique(score)[::-1])
    fpr, tpr = (np.array([(score[label == y] >= cut).mean() for cut in cuts]) for y in (0, 1))
    share = label.mean()
    cost = (np.arange(200_000) + 0.5) / 200_000
    density = cost * (1 - cost) ** ((1 - share) / share)
    least = np.full(len(cost), np.inf)
    for x, y in zip(fpr, tpr):
        least = np.minimum(least, cost * (1 - share) * x + (1 - cost) * share * (1 - y))
    trivial = np.minimum(cost * (1 - share), (1 - cost) * share)
    assert found["m"]["h"] == pytest.approx(1 - (least * density).sum() / (trivial * density).sum(), abs=1e-6)
    assert found["m"]["ks"] == pytest.approx((tpr - fpr).max())
    at = np.linspace(0, 1, 2001)
    height = np.max([np.interp(at, fpr[[i, j]], tpr[[i, j]], left=0, right=0) for i in range(len(cuts))
                     for j in range(i + 1, len(cuts)) if fpr[i] < fpr[j]], axis=0)
    assert found["m"]["hull_auc"] == pytest.approx(np.trapezoid(height, at), abs=1e-3) and found["m"]["hull_auc"] >= found["m"]["auc"]
    assert found["one class"]["h"] is None and found["one class"]["hull_auc"] is None
