"""Feature importance: rescaling, model-reported importance and permutation importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def rescale_importance(importances: DataFrame, feature: str = "feature", value: str = "importance") -> DataFrame:
    """Mean importance over repeats and its percentage of the largest mean."""
    m = importances.groupBy(feature).agg(F.avg(value).alias("mean_importance"))
    top = m.agg(F.max("mean_importance").alias("_max"))
    return m.crossJoin(F.broadcast(top)).select(
        feature, "mean_importance",
        F.when(F.col("_max") != 0, 100 * F.col("mean_importance") / F.col("_max")).alias("percent"))


def model_importance(model, names: list[str], spark) -> DataFrame:
    """Coefficients of a linear model or impurity importances of a tree model, one row per feature.

    With `absolute`-free scaling kept: `scaled` is the value over the largest
    value, as the studies report it.
    """
    stage = model.stages[-1] if hasattr(model, "stages") else model
    if hasattr(stage, "coefficients"):
        vals, kind = stage.coefficients.toArray().tolist(), "coefficient"
    elif hasattr(stage, "featureImportances"):
        vals, kind = stage.featureImportances.toArray().tolist(), "impurity"
    else:
        raise ValueError("model exposes neither coefficients nor feature importances")
    rows = [(n, kind, float(v)) for n, v in zip(names, vals)]
    df = spark.createDataFrame(rows, "feature string, kind string, importance double")
    top = df.agg(F.max("importance").alias("_max"))
    return df.crossJoin(F.broadcast(top)).select(
        "feature", "kind", "importance",
        F.when(F.col("_max") != 0, F.col("importance") / F.col("_max")).alias("scaled"))


def permuted_copies(test: DataFrame, features: list[str], id_col: str, repeats: int = 5, seed: int = 11) -> DataFrame:
    """For each feature and repeat, the test rows with that feature's values permuted among rows.

    A permutation pairs the i-th row by one seeded hash order with the i-th row
    by another: two exact ranks and an equi-join on rank, so no task holds all
    rows. The other columns are kept; a `feature` and `repeat` column mark the copy.
    """
    from wardflow.operators.ordering import exact_rank

    reps = test.sparkSession.range(1, repeats + 1).select(F.col("id").cast("int").alias("repeat"))
    copies = []
    for f in features:
        base = test.crossJoin(F.broadcast(reps))
        a = exact_rank(base.withColumn("_h", F.xxhash64(F.lit(seed), F.lit(f), F.col("repeat"), F.col(id_col))),
                       [("_h", True)], (id_col, True), by=["repeat"], out="_r").drop("_h")
        b = exact_rank(base.select("repeat", id_col, F.col(f).alias("_v"))
                       .withColumn("_h", F.xxhash64(F.lit(seed + 1), F.lit(f), F.col("repeat"), F.col(id_col))),
                       [("_h", True)], (id_col, True), by=["repeat"], out="_r").select("repeat", "_r", "_v")
        j = a.join(b, ["repeat", "_r"]).drop(f, "_r").withColumnRenamed("_v", f)
        copies.append(j.withColumn("feature", F.lit(f)).select(*test.columns, "repeat", "feature"))
    out = copies[0]
    for c in copies[1:]:
        out = out.unionByName(c)
    return out


def permutation_importance(model, test: DataFrame, features: list[str], id_col: str, label: str = "label",
                           repeats: int = 5, seed: int = 11, score_fn=None) -> DataFrame:
    """Mean and sd over repeats of (base AUC − AUC with one feature permuted)."""
    from wardflow.operators.metrics import roc_auc

    score_fn = score_fn or (lambda df: df)
    base = roc_auc(score_fn(model.transform(test)), label=label).select(F.col("auc").alias("_base"))
    # The copies come from two ranked orders per feature and the AUC reads its
    # input in several passes: save the copies once so no pass ranks again.
    perm = permuted_copies(test, features, id_col, repeats, seed).checkpoint()
    aucs = roc_auc(score_fn(model.transform(perm)), by=["feature", "repeat"], label=label)
    drops = aucs.crossJoin(F.broadcast(base)).withColumn("drop", F.col("_base") - F.col("auc"))
    return drops.groupBy("feature").agg(F.avg("drop").alias("mean_drop"), F.stddev_samp("drop").alias("sd_drop"))
