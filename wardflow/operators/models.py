"""Classifier families, fitting on training rows only, scoring, tuning and blending.

All fitting is distributed MLlib. Independent fits (models, repeats, folds,
settings) are submitted from a small thread pool so their Spark jobs run
side by side; their inputs are persisted once.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, RandomForestClassifier)
from pyspark.ml.feature import OneHotEncoder, PolynomialExpansion, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from wardflow.operators.logistic import held_out_scores
from wardflow.operators.metrics import roc_auc
from wardflow.session import saved, work_dir

MODEL_FAMILIES = ["LR", "EN", "CT", "RF", "GB", "SVM", "NNET"]


def tabular_stages(categorical: list[str], numeric: list[str], out: str = "features"):
    """Index and one-hot encode categories (null as its own level), assemble with numbers."""
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep", stringOrderType="alphabetAsc")
           for c in categorical]
    ohe = OneHotEncoder(inputCols=[f"{c}__idx" for c in categorical], outputCols=[f"{c}__ohe" for c in categorical],
                        handleInvalid="keep", dropLast=True)
    asm = VectorAssembler(inputCols=[f"{c}__ohe" for c in categorical] + numeric, outputCol=out,
                          handleInvalid="keep")
    return idx + [ohe, asm]


def fill_categories(df: DataFrame, categorical: list[str]) -> DataFrame:
    return df.fillna({c: "Missing" for c in categorical})


def estimator(family: str, n_features: int | None = None, n_rows: int | None = None, seed: int = 7,
              features: str = "features", label: str = "label", **params):
    """One classifier family with the studies' final settings, overridable by `params`."""
    common = dict(featuresCol=features, labelCol=label)
    if family == "LR":
        return [LogisticRegression(regParam=0.0, maxIter=params.get("max_iter", 100), **common)]
    if family == "EN":
        c = params.get("C", 0.4394)
        reg = 1.0 / (c * max(n_rows or 1, 1))
        return [LogisticRegression(regParam=reg, elasticNetParam=params.get("l1_ratio", 0.0),
                                   standardization=False, maxIter=params.get("max_iter", 100), **common)]
    if family == "CT":
        return [DecisionTreeClassifier(impurity="gini", minInstancesPerNode=params.get("min_leaf", 14),
                                       maxDepth=params.get("max_depth", 30), seed=seed, **common)]
    if family == "RF":
        return [RandomForestClassifier(numTrees=params.get("num_trees", 350),
                                       minInstancesPerNode=params.get("min_leaf", 10),
                                       maxDepth=params.get("max_depth", 12), seed=seed, **common)]
    if family == "GB":
        return [GBTClassifier(maxIter=params.get("num_trees", 300), maxDepth=params.get("max_depth", 4),
                              subsamplingRate=params.get("subsample", 1.0),
                              featureSubsetStrategy=params.get("feature_subset", "sqrt"), seed=seed, **common)]
    if family == "SVM":
        # Polynomial kernel re-expressed as an explicit degree-2 feature map and a linear SVM.
        return [PolynomialExpansion(degree=params.get("degree", 2), inputCol=features, outputCol="_poly"),
                StandardScaler(inputCol="_poly", outputCol="_polys", withMean=False, withStd=True),
                LinearSVC(featuresCol="_polys", labelCol=label, regParam=params.get("reg", 0.01),
                          maxIter=params.get("max_iter", 100))]
    if family == "NNET":
        hidden = params.get("layers", [100, 100, 100, 100])
        return [StandardScaler(inputCol=features, outputCol="_scaled", withMean=True, withStd=True),
                MultilayerPerceptronClassifier(featuresCol="_scaled", labelCol=label,
                                               layers=[n_features] + list(hidden) + [2],
                                               maxIter=params.get("max_iter", 200), seed=seed)]
    raise ValueError(f"unknown family {family}")


def with_score(pred: DataFrame, out: str = "score") -> DataFrame:
    """Probability of class 1, or the logistic of the margin for margin classifiers."""
    if "probability" in pred.columns:
        return pred.withColumn(out, vector_to_array("probability")[1])
    return pred.withColumn(out, 1 / (1 + F.exp(-vector_to_array("rawPrediction")[1])))


def fit(stages_before: list, family: str, train: DataFrame, n_features: int, seed: int = 7, **params) -> PipelineModel:
    n_rows = train.count() if family == "EN" else None
    return Pipeline(stages=stages_before + estimator(family, n_features, n_rows, seed, **params)).fit(train)


def fit_on_saved(stages: list, classifier, train: DataFrame) -> PipelineModel:
    """Fit `stages` in order, then `classifier` on the vectors they make of the training rows.

    The vectors are saved first: a classifier takes hundreds of short passes, and
    each would carry the whole plan of its input to the executors.
    """
    ready = Pipeline(stages=stages).fit(train)
    vectors = saved(ready.transform(train).select(classifier.getLabelCol(), classifier.getFeaturesCol()))
    return PipelineModel(ready.stages + [classifier.fit(vectors)])


def run_parallel(tasks, workers: int = 8):
    """Run independent fitting tasks side by side; each submits its own Spark jobs."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda t: t(), tasks))


def encoded(df: DataFrame, categorical: list[str], numeric: list[str]) -> tuple[DataFrame, int]:
    """Encode once for all fits: the encoders are fitted on all rows' level sets only.

    Level sets carry no outcome information; scaling is fitted inside each
    model's pipeline on its training rows.
    """
    # Saved, as each encoder reads all rows.
    d = saved(fill_categories(df, categorical))
    model = Pipeline(stages=tabular_stages(categorical, numeric)).fit(d)
    out = model.transform(d)
    n = len(out.select("features").first()[0])
    return out, n


ROWS_PER_PARTITION = 25_000


def right_size(df: DataFrame, copies: int = 1) -> DataFrame:
    """Persist model input in as many partitions as the rows of one fit need (about 25,000 each).

    Iterative fits run several small jobs per iteration; tasks over a few
    rows only add scheduling overhead, while large inputs keep their
    parallelism. `copies` is how many fits share out the rows between them. The
    rows are written once, so that the many jobs don't plan how they came about
    again and again.
    """
    df = saved(df)
    target = max(1, -(-df.count() // (ROWS_PER_PARTITION * copies)))
    if target < df.rdd.getNumPartitions():
        df = saved(df.coalesce(target))
    elif target > df.rdd.getNumPartitions():
        df = saved(df.repartition(target))
    return df.persist()


def scored_together(spark: SparkSession, tasks: list[tuple[dict, Callable[[], DataFrame]]], workers: int) -> DataFrame:
    """Run scoring tasks side by side and return all their rows, with each task's keys as columns."""
    root = work_dir(spark, "scored")
    folders = ["/".join(f"{k}={v}" for k, v in keys.items()) for keys, _ in tasks]
    run_parallel([lambda task=task, folder=folder: task().write.parquet(f"{root}/{folder}")
                  for (_, task), folder in zip(tasks, folders)], workers)
    return spark.read.parquet(root)


def compare_models(data: DataFrame, splits: DataFrame, id_col: str, families=MODEL_FAMILIES,
                   threshold: float = 0.5, seed: int = 7, workers: int = 8, **family_params) -> DataFrame:
    """Fit each family on each repeat's training rows and report test AUC and accuracy (long table)."""
    repeats = sorted(r.repeat for r in splits.select("repeat").distinct().collect())
    d = right_size(data.join(splits.select("repeat", id_col, "split"), id_col), max(len(repeats), 1))
    n_features = len(d.select("features").first()[0])

    def task(rep, fam):
        def run():
            train = d.filter((F.col("repeat") == rep) & (F.col("split") == "train"))
            test = d.filter((F.col("repeat") == rep) & (F.col("split") == "test"))
            m = fit([], fam, train, n_features, seed, **family_params.get(fam, {}))
            return with_score(m.transform(test)).select(id_col, "label", "score")
        return run

    allp = scored_together(data.sparkSession, [({"repeat": r, "model": f}, task(r, f)) for f in reversed(families) for r in repeats],
                           workers)
    auc = roc_auc(allp, ["repeat", "model"]).select("repeat", "model", F.lit("auc").alias("metric"),
                                                    F.col("auc").alias("value"))
    acc = allp.groupBy("repeat", "model").agg(
        F.avg((F.when(F.col("score") >= threshold, 1).otherwise(0) == F.col("label")).cast("double")).alias("value")
    ).select("repeat", "model", F.lit("accuracy").alias("metric"), "value")
    return auc.unionByName(acc).select(F.col("repeat").cast("int"), "model", "metric", "value")


def cross_validate(data: DataFrame, folds: DataFrame, id_col: str, family: str, settings: list[dict],
                   seed: int = 7, workers: int = 8, threshold: float = 0.5) -> DataFrame:
    """Mean AUC and accuracy over folds for every setting: one row per setting index.

    Penalised logistic models of all settings and folds are fitted together.
    """
    d = right_size(data.join(folds.select(id_col, "fold"), id_col))
    n_features = len(d.select("features").first()[0])
    ks = sorted(r.fold for r in d.select("fold").distinct().collect())

    def task(i, s, k):
        def run():
            m = fit([], family, d.filter(F.col("fold") != k), n_features, seed, **s)
            return with_score(m.transform(d.filter(F.col("fold") == k))).select("label", "score")
        return run

    if family == "EN":
        allp = saved(held_out_scores(d, settings))
    else:
        allp = scored_together(data.sparkSession, [({"setting": i, "fold": k}, task(i, s, k)) for i, s in enumerate(settings) for k in ks],
                               workers)
    auc = roc_auc(allp, ["setting", "fold"]).groupBy("setting").agg(F.avg("auc").alias("mean_auc"))
    acc = allp.groupBy("setting", "fold").agg(
        F.avg((F.when(F.col("score") >= threshold, 1).otherwise(0) == F.col("label")).cast("double")).alias("a")
    ).groupBy("setting").agg(F.avg("a").alias("mean_accuracy"))
    return auc.join(acc, "setting")


def pick_best(results: DataFrame, settings: list[dict], tie_keys: list[str]) -> tuple[DataFrame, int]:
    """Mark the best setting by mean AUC (ties by the tie keys ascending) and return its index."""
    rows = results.collect()
    order = sorted(rows, key=lambda r: (-(r.mean_auc if r.mean_auc is not None else float("-inf")),
                                        *[settings[r.setting][k] for k in tie_keys]))
    best = order[0].setting
    return results.withColumn("best", F.col("setting") == best), best


def random_settings(space: dict, n: int, seed: int) -> list[dict]:
    """`n` settings drawn with `seed`: integer ranges as (lo, hi) ints, real ranges as (lo, hi) floats."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        s = {}
        for k, (lo, hi) in space.items():
            s[k] = rng.randint(lo, hi) if isinstance(lo, int) and isinstance(hi, int) else round(rng.uniform(lo, hi), 4)
        out.append(s)
    return out


def halving_search(data: DataFrame, id_col: str, family: str, settings: list[dict], label: str = "label",
                   factor: int = 3, min_rows: int | None = None, max_rows: int = 2000, k: int = 5,
                   seed: int = 7, workers: int = 8) -> DataFrame:
    """Successive halving: each round keeps the best 1/factor settings on factor× more rows.

    Rows for a round are a seeded stratified sample; folds are stratified.
    Returns one row per (round, setting) with rows used and mean AUC.
    """
    from wardflow.operators.sampling import assign_folds, stratified_sample

    total = data.count()
    rounds = 0
    n_cand = len(settings)
    while n_cand > 1:
        n_cand = -(-n_cand // factor)
        rounds += 1
    budget = min(max_rows, total)
    rows_round = [max(int(budget / factor ** (rounds - r)), 2 * k) for r in range(rounds + 1)]
    alive = list(range(len(settings)))
    out = []
    spark = data.sparkSession
    for r, n_rows in enumerate(rows_round):
        frac = min(1.0, n_rows / total)
        sample = saved(stratified_sample(data, label, id_col, frac, seed + r))
        folds = assign_folds(sample.select(id_col, label), label, id_col, k, 1, seed + r)
        res = cross_validate(sample, folds, id_col, family, [settings[i] for i in alive], seed, workers)
        got = {row.setting: row.mean_auc for row in res.collect()}
        scored = [(alive[j], got.get(j)) for j in range(len(alive))]
        out += [(r, i, n_rows, a) for i, a in scored]
        if len(alive) == 1:
            break
        keep = max(1, -(-len(alive) // factor))
        alive = [i for i, _ in sorted(scored, key=lambda t: (-(t[1] if t[1] is not None else -1), t[0]))[:keep]]
    return spark.createDataFrame(out, "round int, setting int, rows int, mean_auc double")


def blend(preds: DataFrame, id_col: str, val_auc: dict[str, float]) -> DataFrame:
    """Weighted mean of the families' scores, weights proportional to validation AUC above 0.5."""
    w = {m: max(a - 0.5, 0.0) for m, a in val_auc.items() if a is not None}
    if sum(w.values()) == 0:
        w = {m: 1.0 for m in val_auc}
    total = sum(w.values())
    weights = preds.sparkSession.createDataFrame([(m, v / total) for m, v in w.items()], "model string, w double")
    j = preds.join(F.broadcast(weights), "model")
    return j.groupBy(id_col).agg(F.sum(F.col("score") * F.col("w")).alias("score"), F.first("label").alias("label"))
