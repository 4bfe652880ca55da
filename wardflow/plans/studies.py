"""Study-table jobs: splits and samples, encodings, bins and text features."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from wardflow.operators import cohort, features, labels, lasso, sampling, vectorize
from wardflow.operators.broadcast import bounded_broadcast
from wardflow.operators.textmodel import text_stages
from wardflow.plans.notes import merged
from wardflow.session import work_dir
from wardflow.sources.sinks import materialize
from wardflow.sources.tables import Tables

SEED = 42


def labelled_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.readmission_label(Tables(spark, tables_dir).admissions).select("hadm_id", "label")


def stratified_split(spark: SparkSession, tables_dir: str, test: float = 0.2, val: float = 0.0,
                     seed: int = SEED) -> DataFrame:
    return sampling.stratified_split(labelled_admissions(spark, tables_dir), "label", "hadm_id", test, val, seed) \
        .select("hadm_id", "label", "split")


def stratified_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = SEED) -> DataFrame:
    return sampling.stratified_sample(labelled_admissions(spark, tables_dir), "label", "hadm_id", fraction, seed) \
        .select("hadm_id", "label")


def repeated_holdout(spark: SparkSession, tables_dir: str, repeats: int = 10, test: float = 0.3,
                     seed: int = SEED) -> DataFrame:
    return sampling.repeated_holdout(labelled_admissions(spark, tables_dir), "label", "hadm_id", repeats, test, seed) \
        .select(F.col("repeat").cast("int"), "hadm_id", "label", "split")


def assign_folds(spark: SparkSession, tables_dir: str, k: int = 5, repeats: int = 1, seed: int = SEED) -> DataFrame:
    return sampling.assign_folds(labelled_admissions(spark, tables_dir), "label", "hadm_id", k, repeats, seed) \
        .select(F.col("repeat").cast("int"), "hadm_id", "label", "fold")


def complement_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = labelled_admissions(spark, tables_dir)
    return sampling.complement(rows, stratified_sample(spark, tables_dir), "hadm_id").select("hadm_id", "label")


def one_hot(spark: SparkSession, tables_dir: str, drop_first: bool = False) -> DataFrame:
    a = Tables(spark, tables_dir).admissions
    return features.one_hot_long(a, ["admission_type", "insurance"], "hadm_id", drop_first)


ONE_HOT_SQL = """
SELECT hadm_id, 'admission_type=' || coalesce(admission_type, 'Missing') AS feature, 1 AS value FROM admissions
UNION ALL SELECT hadm_id, 'insurance=' || coalesce(insurance, 'Missing'), 1 FROM admissions
"""


def stay_rows_with_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The length-of-stay cohort with its prolonged-stay label and a stratified 80/20 split."""
    t = Tables(spark, tables_dir)
    rows = cohort.stay_cohort(t.admissions, t.patients)
    return sampling.stratified_split(rows.join(prolonged_labels(t), "hadm_id"), "label", "hadm_id", 0.2, 0.0, SEED)


def prolonged_labels(t: Tables) -> DataFrame:
    """(hadm_id, label): 1 for stays above the fence over all admissions, whatever cohort uses them."""
    stays = labels.prolonged_stay_label(labels.with_los_days(t.admissions), "los_days")
    return stays.select("hadm_id", F.col("prolonged").alias("label"))


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = stay_rows_with_split(spark, tables_dir)
    z = features.standardize(rows, ["los_days", "age"], fit_on=F.col("split") == "train")
    return z.select("hadm_id", "split", F.col("los_days_z").alias("los_z"), F.col("age_z").alias("age_z"))


def _los_admissions(spark, tables_dir):
    return labels.with_los_days(Tables(spark, tables_dir).admissions)


def quantile_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = features.quantile_bins(_los_admissions(spark, tables_dir), "los_days", "los")
    return b.select("hadm_id", "bin", "label")


_QBINS = """WITH l AS (SELECT hadm_id, date_diff('microsecond', admittime, dischtime) / 86400e6 AS x FROM admissions),
q AS (SELECT quantile_cont(x, 0.25) AS e1, quantile_cont(x, 0.5) AS e2, quantile_cont(x, 0.75) AS e3 FROM l),
b AS (SELECT hadm_id, x, CAST((x > e1)::INT + (x > e2)::INT + (x > e3)::INT AS INTEGER) AS bin, e1, e2, e3 FROM l, q)"""

QUANTILE_BINS_SQL = _QBINS + """
SELECT hadm_id, bin, CASE WHEN bin = 0 THEN 'los <= ' || printf('%.2f', e1)
  WHEN bin = 1 THEN printf('%.2f', e1) || ' < los <= ' || printf('%.2f', e2)
  WHEN bin = 2 THEN printf('%.2f', e2) || ' < los <= ' || printf('%.2f', e3)
  ELSE 'los > ' || printf('%.2f', e3) END AS label FROM b
"""


def bin_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = features.quantile_bins(_los_admissions(spark, tables_dir), "los_days", "los")
    return features.bin_stats(b, "los_days")


BIN_STATS_SQL = _QBINS + """
SELECT bin, count(*) / (SELECT count(*) FROM b) AS share, avg(x) AS mean, stddev_pop(x) AS sd, min(x) AS min, max(x) AS max
FROM b GROUP BY bin
"""


def entropy_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entropy-split bins of age and stay length against the prolonged-stay label."""
    t = Tables(spark, tables_dir)
    rows = cohort.stay_cohort(t.admissions, t.patients)
    lab = labels.prolonged_stay_label(rows, "los_days").select("hadm_id", "prolonged")
    rows = rows.join(lab, "hadm_id")
    edges = features.entropy_bins(rows, ["age", "los_days"], "prolonged")
    return features.apply_edges(rows, edges, ["age", "los_days"], "hadm_id")


# ---------------------------------------------------------------- text features


def note_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged discharge text per admission with its readmission label and train/test split."""
    split = stratified_split(spark, tables_dir)
    return merged(spark, tables_dir).select("hadm_id", "text").join(split, "hadm_id")


def vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = note_split(spark, tables_dir)
    return vectorize.build_vocabulary(docs.filter(F.col("split") == "train"))


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vocabulary(spark, tables_dir).select("term", "doc_freq", "total_count")


def tfidf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vectorize.tfidf(note_split(spark, tables_dir), vocabulary(spark, tables_dir))


def bag_of_words(spark: SparkSession, tables_dir: str, binary: bool = False) -> DataFrame:
    return vectorize.bag_of_words(note_split(spark, tables_dir), vocabulary(spark, tables_dir), binary=binary)


def lsa_features(spark: SparkSession, tables_dir: str, k: int = 300) -> DataFrame:
    out, _ = vectorize.lsa(note_split(spark, tables_dir), vocabulary(spark, tables_dir).cache(), k)
    return out


def lda_topics(spark: SparkSession, tables_dir: str, k: int = 300) -> DataFrame:
    out, _, _ = vectorize.lda_topics(merged(spark, tables_dir), vocabulary(spark, tables_dir).cache(), k)
    return out


def topic_terms(spark: SparkSession, tables_dir: str, k: int = 300, n_topics: int = 10,
                n_terms: int = 20) -> DataFrame:
    """Top terms of the topics whose logistic coefficients for readmission are largest."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    docs = note_split(spark, tables_dir)
    topics, model, vocab = vectorize.lda_topics(docs, vocabulary(spark, tables_dir).cache(), k)
    data = topics.join(docs.select("hadm_id", "label", "split"), "hadm_id").filter(F.col("split") == "train")
    lr = LogisticRegression(featuresCol="f", labelCol="y", regParam=0.01).fit(
        data.select(array_to_vector("topics").alias("f"), F.col("label").cast("double").alias("y")))
    coefs = lr.coefficients.toArray().tolist()
    coef_df = spark.createDataFrame([(i, float(c)) for i, c in enumerate(coefs)], "topic int, coefficient double")
    top = coef_df.orderBy(F.col("coefficient").desc(), F.col("topic")).limit(n_topics)
    desc = model.describeTopics(n_terms).select(
        F.col("topic").cast("int"), F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("rank", "z"))
    vocab_df = spark.createDataFrame([(i, t) for i, t in enumerate(vocab)], "idx int, term string")
    return (desc.join(F.broadcast(top), "topic")
            .join(F.broadcast(vocab_df), F.col("z.termIndices") == F.col("idx"))
            .select("topic", "coefficient", (F.col("rank") + 1).cast("int").alias("rank"), "term",
                    F.col("z.termWeights").alias("weight")))


def select_by_coefficients(spark: SparkSession, tables_dir: str, path: str | None = None,
                           penalty: float = 1.0) -> DataFrame:
    """The note terms that a lasso model of readmission keeps, with their coefficients.

    The model is fitted on the documents of the training split. The kept terms'
    weights in all documents, test ones included, are saved at `path` or in a new
    folder below the checkpoint root.
    """
    root = work_dir(spark, "select_by_coefficients")
    docs = materialize(note_split(spark, tables_dir), f"{root}/documents")
    train = docs.where("split = 'train'")
    vocab = materialize(vectorize.build_vocabulary(train), f"{root}/vocabulary")
    terms = vectorize.vocabulary_list(vocab)
    if not terms:
        return spark.createDataFrame([], "term string, coefficient double, importance double")
    vectors = PipelineModel(text_stages(vocab)).transform(train).select("hadm_id", "label", "text_features").persist()
    kept = lasso.select_by_lasso(vectors, None, terms, "hadm_id", features="text_features", penalty=penalty)
    kept = materialize(kept, f"{root}/terms")
    vectors.unpersist()
    materialize(vectorize.tfidf(docs, vocab).join(bounded_broadcast(kept.select("term")), "term").select("hadm_id", "term", "weight"),
                path or f"{root}/reduced")
    return kept


REFERENCE_SQL = {
    "one_hot": ONE_HOT_SQL,
    "quantile_bins": QUANTILE_BINS_SQL,
    "bin_stats": BIN_STATS_SQL,
}
