"""Model jobs: comparing families, tuning, blending, text and fusion models, saved models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, functions as F

from wardflow.functions import text as tx
from wardflow.functions.time import age_years, days_between
from wardflow.operators import cohort, importance, labels, metrics, models, notes, sampling, scores, vectorize
from wardflow.operators.textmodel import fit_text_classifier
from wardflow.plans import studies
from wardflow.session import saved, work_dir
from wardflow.sources.tables import Tables

SEED = 42
CHARLSON_FLAGS = [n for n, _, _ in scores.CHARLSON_CONDITIONS]
CATEGORICAL = ["gender", "admission_type", "insurance"]
NUMERIC = ["age", "charlson_index"] + CHARLSON_FLAGS


def stay_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per admission: age, gender, type, insurance, Charlson flags and index, stay length, prolonged label."""
    t = Tables(spark, tables_dir)
    a = t.admissions.select("hadm_id", "subject_id", "admittime", "dischtime", "admission_type", "insurance")
    p = t.patients.select("subject_id", "gender", "dob")
    # Saved, as the fence of stay lengths takes several passes.
    base = saved(a.join(p, "subject_id", "left")
                 .select("hadm_id", "gender", "admission_type", "insurance",
                         age_years("dob", "admittime").alias("age"), days_between("admittime", "dischtime").alias("los_days")))
    ch = scores.charlson(t.admissions, t.patients, t.diagnoses_icd).drop("age_score")
    lab = labels.prolonged_stay_label(base, "los_days").select("hadm_id", F.col("prolonged").alias("label"))
    out = base.join(ch, "hadm_id", "left").join(lab, "hadm_id")
    return models.fill_categories(out, CATEGORICAL).fillna(0, subset=["age", "charlson_index"] + CHARLSON_FLAGS)


def encoded_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, _ = models.encoded(stay_table(spark, tables_dir), CATEGORICAL, NUMERIC)
    return saved(d.select("hadm_id", "label", "features"))


def compare_models(spark: SparkSession, tables_dir: str, repeats: int = 10) -> DataFrame:
    """Seven families on each of `repeats` stratified 70/30 splits of the prolonged-stay table."""
    d = encoded_stays(spark, tables_dir)
    splits = sampling.repeated_holdout(d.select("hadm_id", "label"), "label", "hadm_id", repeats, 0.3, SEED)
    return models.compare_models(d, splits, "hadm_id")


def _train_rows(d: DataFrame) -> DataFrame:
    split = sampling.stratified_split(d.select("hadm_id", "label"), "label", "hadm_id", 0.2, 0.0, SEED)
    return saved(d.join(split.filter(F.col("split") == "train").select("hadm_id"), "hadm_id"))


def _tune(spark, d, family, settings, tie_keys, name):
    train = _train_rows(d)
    folds = sampling.assign_folds(train.select("hadm_id", "label"), "label", "hadm_id", 5, 1, SEED)
    res = models.cross_validate(train, folds, "hadm_id", family, settings)
    res, best = models.pick_best(res, settings, tie_keys)
    n_features = len(train.select("features").first()[0])
    final = models.fit([], family, train, n_features, **settings[best])
    final.write().overwrite().save(work_dir(spark, name))
    params = spark.createDataFrame([(i, *[s[k] for k in sorted(s)]) for i, s in enumerate(settings)],
                                   ", ".join(["setting int"] + [f"{k} {'int' if isinstance(settings[0][k], int) else 'double'}"
                                                                for k in sorted(settings[0])]))
    return res.join(params, "setting")


def grid_search_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forest's trees × leaf grid by 5-fold stratified cross-validation; best refitted and saved."""
    grid = [{"num_trees": n, "min_leaf": m} for n in (100, 350, 500) for m in (2, 10, 30)]
    res = _tune(spark, encoded_stays(spark, tables_dir), "RF", grid, ["num_trees", "min_leaf"], "grid_search_best")
    return res.select("num_trees", "min_leaf", "mean_auc", "mean_accuracy", "best")


def random_search_tuning(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Ten seeded draws from the boosting space (depth up to MLlib's limit of 30)."""
    space = {"max_depth": (2, 30), "subsample": (0.8, 1.0), "num_trees": (100, 300)}
    settings = models.random_settings(space, n, SEED)
    res = _tune(spark, encoded_stays(spark, tables_dir), "GB", settings, ["max_depth", "subsample", "num_trees"],
                "random_search_best")
    return res.select("max_depth", "subsample", "num_trees", "mean_auc", "best")


def halving_search_tuning(spark: SparkSession, tables_dir: str, candidates: int = 50) -> DataFrame:
    """Successive halving over elastic-net settings (C on a log grid, L1 ratio 0 to 1)."""
    import random as _random
    grid = [{"C": round(10 ** (-3 + 7 * i / 9), 6), "l1_ratio": round(j / 10, 1)} for i in range(10) for j in range(11)]
    settings = _random.Random(SEED).sample(grid, min(candidates, len(grid)))
    d = _train_rows(encoded_stays(spark, tables_dir))
    res = models.halving_search(d, "hadm_id", "EN", settings)
    params = spark.createDataFrame([(i, s["C"], s["l1_ratio"]) for i, s in enumerate(settings)],
                                   "setting int, C double, l1_ratio double")
    return res.join(params, "setting").select("round", "setting", "C", "l1_ratio", "rows", "mean_auc")


def fit_ensemble(spark: SparkSession, tables_dir: str, families=("LR", "RF", "GB")) -> DataFrame:
    """Fit families on train, weight them by validation AUC, report val and test AUC of each and the blend."""
    d = encoded_stays(spark, tables_dir)
    split = sampling.stratified_split(d.select("hadm_id", "label"), "label", "hadm_id", 0.2, 0.2, SEED)
    d = models.right_size(d.join(split.select("hadm_id", "split"), "hadm_id"))
    n_features = len(d.select("features").first()[0])
    fitted = models.run_parallel([
        (lambda f=f: (f, models.fit([], f, d.filter(F.col("split") == "train"), n_features)))
        for f in families])
    preds = None
    for f, m in fitted:
        p = models.with_score(m.transform(d.filter(F.col("split") != "train"))).select(
            F.lit(f).alias("model"), "hadm_id", "label", "split", "score")
        preds = p if preds is None else preds.unionByName(p)
    preds = preds.persist()
    aucs = metrics.roc_auc(preds, ["model", "split"]).select("model", "split", "auc").collect()
    val = {r.model: r.auc for r in aucs if r.split == "val"}
    blended = models.blend(preds, "hadm_id", val).join(split.select("hadm_id", "split"), "hadm_id")
    bl = metrics.roc_auc(blended.withColumn("model", F.lit("blend")), ["model", "split"]).select("model", "split", "auc")
    allauc = metrics.roc_auc(preds, ["model", "split"]).select("model", "split", "auc").unionByName(bl)
    return allauc.groupBy("model").pivot("split", ["val", "test"]).agg(F.first("auc")).select(
        "model", F.col("val").alias("val_auc"), F.col("test").alias("test_auc"))


# ---------------------------------------------------------------- text and fusion models


def note_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Note-cohort admissions: scrubbed merged discharge text, readmission label, 80/20 split."""
    t = Tables(spark, tables_dir)
    ids = cohort.note_cohort(t.noteevents, t.patients, t.admissions, t.icustays).select("hadm_id").distinct()
    text = notes.merge_notes(t.noteevents).join(ids, "hadm_id").select("hadm_id", tx.scrub("text").alias("text"))
    return text.join(studies.stratified_split(spark, tables_dir), "hadm_id").persist()


def train_note_model(spark: SparkSession, tables_dir: str, path: str | None = None):
    rows = note_rows(spark, tables_dir)
    train = rows.filter(F.col("split") == "train")
    vocab = vectorize.build_vocabulary(train).persist()
    model = fit_text_classifier(train, vocab)
    path = path or work_dir(spark, "readmission_note_model")
    model.write().overwrite().save(path)
    return rows, model, path


def readmission_note_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readmission from scrubbed discharge text; the fitted pipeline is saved; every cohort row is scored."""
    rows, model, _ = train_note_model(spark, tables_dir)
    return models.with_score(model.transform(rows)).select("hadm_id", "split", "label", "score")


def score_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores from the saved and reloaded note model; equal to the scores before saving."""
    rows, _, path = train_note_model(spark, tables_dir)
    reloaded = PipelineModel.load(path)
    s = models.with_score(reloaded.transform(rows))
    return s.select("hadm_id", F.col("score").alias("probability"),
                    F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("prediction"))


def stay_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length-of-stay cohort with table columns, prolonged label and split."""
    st = stay_table(spark, tables_dir).drop("label")
    return saved(studies.stay_rows_with_split(spark, tables_dir).select("hadm_id", "label", "split").join(st, "hadm_id"))


def stay_text_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of `stay_rows` with their header-stripped notes."""
    text = notes.merge_notes(Tables(spark, tables_dir).noteevents).select("hadm_id", tx.strip_headers("text").alias("text"))
    return stay_rows(spark, tables_dir).join(text, "hadm_id", "left").fillna({"text": ""}).persist()


STAY_NUMERIC = ["age", "charlson_index"]


def fit_stay_model(rows: DataFrame, mode: str, vocab: DataFrame | None = None):
    train = rows.filter(F.col("split") == "train")
    tab = models.tabular_stages(CATEGORICAL, STAY_NUMERIC, out="table_features")
    if mode == "tabular":
        from pyspark.ml.classification import LogisticRegression
        lr = LogisticRegression(featuresCol="table_features", labelCol="label", regParam=0.01, maxIter=100)
        return models.fit_on_saved(tab, lr, train)
    vocab = vocab if vocab is not None else vectorize.build_vocabulary(train).persist()
    if mode == "text":
        return fit_text_classifier(train, vocab)
    both = VectorAssembler(inputCols=["text_features", "table_features"], outputCol="features")
    return fit_text_classifier(train, vocab, extra_stages=tab + [both], features="features")


def prolonged_stay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prolonged stay from table columns, note text or both; fitted on train rows; all rows scored."""
    rows = stay_text_rows(spark, tables_dir)
    vocab = vectorize.build_vocabulary(rows.filter(F.col("split") == "train")).persist()
    out = None
    for mode in ("tabular", "text", "fusion"):
        m = fit_stay_model(rows, mode, vocab)
        m.write().overwrite().save(work_dir(spark, f"prolonged_stay_{mode}"))
        s = models.with_score(m.transform(rows)).select(F.lit(mode).alias("mode"), "hadm_id", "split", "label", "score")
        out = s if out is None else out.unionByName(s)
    return out


def model_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the tabular prolonged-stay model, named by encoded feature."""
    rows = stay_rows(spark, tables_dir)
    m = fit_stay_model(rows, "tabular")
    attrs = m.transform(rows.limit(1)).schema["table_features"].metadata["ml_attr"]["attrs"]
    names = sorted([a for group in attrs.values() for a in group], key=lambda a: a["idx"])
    return importance.model_importance(m, [a["name"] for a in names], spark)


def permutation_importance(spark: SparkSession, tables_dir: str, repeats: int = 5) -> DataFrame:
    """Drop in test AUC of the tabular model when each raw feature column is permuted among test rows."""
    rows = stay_rows(spark, tables_dir)
    m = fit_stay_model(rows, "tabular")
    test = rows.filter(F.col("split") == "test").persist()
    return importance.permutation_importance(m, test, CATEGORICAL + STAY_NUMERIC, "hadm_id",
                                             repeats=repeats, score_fn=models.with_score)
