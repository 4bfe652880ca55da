import math

import pytest

from conftest import assert_same
from wardflow.plans import evaluation


@pytest.mark.parametrize("name", sorted(evaluation.REFERENCE_SQL))
def test_evaluation_jobs_match_sql(spark, sf001, name):
    assert_same(getattr(evaluation, name)(spark, sf001), evaluation.REFERENCE_SQL[name], sf001)


def test_bivariate_consistent(spark, sf001):
    rows = evaluation.bivariate_table(spark, sf001).collect()
    chi = {r.variable: r for r in evaluation.chi_square(spark, sf001).collect()}
    for r in rows:
        assert r.n == r.n_0 + r.n_1
        assert r.chi2_p == pytest.approx(chi[r.variable].p) and r.phi == pytest.approx(chi[r.variable].phi)
    by_var = {}
    for r in rows:
        by_var.setdefault(r.variable, []).append(r)
    for v, rs in by_var.items():
        assert sum(r.share_0 for r in rs) == pytest.approx(1.0) and sum(r.share_1 for r in rs) == pytest.approx(1.0)


def test_deviance_and_mahalanobis_run(spark, sf001):
    d = {r.variable: r for r in evaluation.deviance_importance(spark, sf001).collect()}
    assert set(d) == {"admission_type", "insurance", "ethnicity"}
    assert all(r.deviance >= -1e-9 and 0 <= r.p <= 1 for r in d.values())
    m = evaluation.mahalanobis_balance(spark, sf001).collect()
    assert all(r.distance >= 0 and not math.isnan(r.distance) for r in m)
