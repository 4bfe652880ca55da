"""Quantiles against numpy, and the worked case of the fences."""

import numpy as np
import pytest

from wardflow.operators.labels import tukey_fences
from wardflow.operators.quantiles import quantiles


def test_fences_of_the_worked_case(spark):
    rows = spark.createDataFrame([(x,) for x in (10.0, 1.0, None, 3.0, 2.0)], "x double")
    assert tuple(tukey_fences(rows, "x").first()) == (1.75, 4.75, 3.0, -2.75, 9.25)


def test_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(2)
    groups = {"a": rng.normal(size=3001), "b": np.repeat([1.0, 2.0, 5.0], [500, 1, 20]), None: np.array([7.0])}
    rows = [(g, float(x)) for g, values in groups.items() for x in values] + [("empty", None)]
    probs = (0.9, 0.0, 0.25, 0.5, 1.0)
    df = spark.createDataFrame(rows, "g string, x double")
    found = {row["g"]: row["quantiles"] for row in quantiles(df, "x", probs, ("g",)).collect()}
    assert found.keys() == groups.keys()
    for g, values in groups.items():
        assert found[g] == pytest.approx(np.quantile(values, probs))
    whole = np.concatenate(list(groups.values()))
    assert quantiles(df, "x", probs).first()[0] == pytest.approx(np.quantile(whole, probs))
    assert quantiles(df.limit(0), "x", probs).first()[0] is None
