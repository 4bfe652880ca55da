"""Choosing features by an L1-penalised logistic model whose optimum is checked."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, functions as F

TOLERANCES = (1e-8, 1e-10, 1e-12)


def optimality_gap(weights: DataFrame, residuals: DataFrame, coefficients: DataFrame, id_col: str,
                   penalty: float = 1.0) -> float:
    """How far the coefficients are from the optimum's conditions, at worst over all features.

    At the optimum the summed gradient of the log loss is -penalty × sign for a
    coefficient that isn't 0, and within ±penalty otherwise. `weights` holds
    (id, term, weight), `residuals` (id, residual) with predicted minus actual,
    `coefficients` (term, coefficient) for every feature.
    """
    slope = (weights.join(residuals, id_col).groupBy("term").agg(F.sum(F.col("weight") * F.col("residual")).alias("slope")))
    off = F.when(F.col("coefficient") == 0, F.greatest(F.abs("slope") - penalty, F.lit(0.0))).otherwise(
        F.abs(F.col("slope") + penalty * F.signum("coefficient")))
    found = coefficients.join(slope, "term", "left").fillna(0.0, ["slope"]).agg(F.max(off)).first()[0]
    return max(found or 0.0, abs(residuals.agg(F.sum("residual")).first()[0] or 0.0))


def vectors_gap(residuals: DataFrame, coefficients: np.ndarray, features: str, penalty: float = 1.0) -> float:
    """The same gap, with slopes summed from the rows' vectors: each task sends two vectors, not every weight.

    `residuals` holds (features vector, residual).
    """
    # A summarizer takes no negative weights, and residuals lie between -1 and 1.
    shifted, plain, free = residuals.select(Summarizer.sum(F.col(features), F.col("residual") + 1),
                                            Summarizer.sum(F.col(features)), F.sum("residual")).first()
    slope = shifted.toArray() - plain.toArray()
    off = np.where(coefficients == 0, np.maximum(np.abs(slope) - penalty, 0), np.abs(slope + penalty * np.sign(coefficients)))
    return max(float(off.max()), abs(free))


def select_by_lasso(rows: DataFrame, weights: DataFrame | None, terms: list[str], id_col: str, label: str = "label",
                    features: str = "features", penalty: float = 1.0, allowed_gap: float = 1e-2) -> DataFrame:
    """(term, coefficient, importance) of the terms with a coefficient other than 0.

    The model minimises the summed log loss plus `penalty` times the sum of
    absolute coefficients; the intercept is free and features keep their scale.
    `rows` holds (id, label, features vector), and `terms` names the vector's
    places. With `weights`, the same features as (id, term, weight), the optimum is
    checked against those, which also finds vectors out of step with their terms
    but shuffles every weight. The fit is repeated
    with a finer tolerance until the optimality conditions hold within
    `allowed_gap`; if they never do, this fails. Importance is relative to the
    largest coefficient, which has 100.
    """
    spark, count = rows.sparkSession, rows.count()
    for tolerance in TOLERANCES if count else ():
        model = LogisticRegression(featuresCol=features, labelCol=label, elasticNetParam=1.0, regParam=penalty / count,
                                   standardization=False, maxIter=2000, tol=tolerance).fit(rows)
        coefficients = model.coefficients.toArray()
        found = spark.createDataFrame(list(zip(terms, coefficients.tolist())), "term string, coefficient double")
        residuals = model.transform(rows).select(
            id_col, features, (vector_to_array("probability")[1] - F.col(label)).alias("residual"))
        if weights is None:
            gap = vectors_gap(residuals, coefficients, features, penalty)
        else:
            residuals = residuals.drop(features).persist()
            gap = optimality_gap(weights, residuals, found, id_col, penalty)
            residuals.unpersist()
        if gap <= allowed_gap:
            break
    else:
        if count:
            raise RuntimeError(f"the lasso fit stays {gap} away from its optimum")
        found = spark.createDataFrame([], "term string, coefficient double")
    kept = found.where("coefficient != 0")
    largest = kept.agg(F.max(F.abs("coefficient")).alias("largest"))
    return kept.crossJoin(F.broadcast(largest)).select(
        "term", "coefficient", (100 * F.abs("coefficient") / F.col("largest")).alias("importance"))
