from pyspark.sql import functions as F

from wardflow.operators import importance


class ScoreIsX:
    """A made-up model whose score is column x; column y is ignored."""

    def transform(self, df):
        return df.withColumn("score", F.col("x"))


def test_permutation_importance_ignored_column_has_no_drop(spark):
    rows = [(i, float(i), float(i % 3), 1 if i >= 10 else 0) for i in range(20)]
    test = spark.createDataFrame(rows, "hadm_id long, x double, y double, label int")
    got = {r.feature: r for r in importance.permutation_importance(ScoreIsX(), test, ["x", "y"], "hadm_id",
                                                                   repeats=3).collect()}
    assert got["y"].mean_drop == 0.0 and got["y"].sd_drop == 0.0
    assert got["x"].mean_drop > 0.0


def test_permuted_copies_are_permutations(spark):
    test = spark.createDataFrame([(i, float(i), "a" if i % 2 else None) for i in range(15)],
                                 "hadm_id long, x double, g string")
    perm = importance.permuted_copies(test, ["x", "g"], "hadm_id", repeats=2).collect()
    assert len(perm) == 15 * 2 * 2
    for f in ("x", "g"):
        for rep in (1, 2):
            vals = sorted((r[f] for r in perm if r.feature == f and r.repeat == rep), key=repr)
            assert vals == sorted((r[f] for r in test.collect()), key=repr)
