import re

import numpy as np
import pytest
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.sql import functions as F

from conftest import assert_same
from wardflow.operators import features, sampling, vectorize
from wardflow.plans import studies


@pytest.mark.parametrize("name", sorted(studies.REFERENCE_SQL))
def test_study_jobs_match_sql(spark, sf001, name):
    assert_same(getattr(studies, name)(spark, sf001), studies.REFERENCE_SQL[name], sf001)


def test_split_counts_exact_and_stable(spark):
    df = spark.range(0, 1003).select(F.col("id").alias("hadm_id"), (F.col("id") % 7 == 0).cast("int").alias("label"))
    a = sampling.stratified_split(df, "label", "hadm_id", 0.2, 0.25, 3)
    b = sampling.stratified_split(df.repartition(5), "label", "hadm_id", 0.2, 0.25, 3)
    got = {(r.label, r.split): r.n for r in a.groupBy("label", "split").agg(F.count("*").alias("n")).collect()}
    n1, n0 = 144, 859
    assert got[(1, "test")] == round(n1 * 0.2) and got[(0, "test")] == round(n0 * 0.2)
    assert got[(0, "val")] == round((n0 - round(n0 * 0.2)) * 0.25)
    assert sorted(a.collect()) == sorted(b.collect())


def test_folds_balanced(spark):
    df = spark.range(0, 203).select(F.col("id").alias("hadm_id"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    f = sampling.assign_folds(df, "label", "hadm_id", 5, 2, 9)
    sizes = f.groupBy("repeat", "label", "fold").count().groupBy("repeat", "label").agg(
        (F.max("count") - F.min("count")).alias("d")).collect()
    assert all(r.d <= 1 for r in sizes)


def test_quantile_bins_worked_case(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 1.5), (3, 3.0), (4, 4.0)], "hadm_id long, los double")
    edges = spark.createDataFrame([([1.0, 2.0, 3.0],)], "edges array<double>")
    got = [r.bin for r in features.quantile_bins(df, "los", "los", edges).orderBy("hadm_id").collect()]
    assert got == [0, 1, 2, 3]


def test_tfidf_worked_case(spark):
    docs = spark.createDataFrame([(1, "aa bb"), (2, "aa"), (3, "aa")], "hadm_id long, text string")
    vocab = vectorize.build_vocabulary(docs, min_df=1, max_df=1.0)
    idf = {r.term: r.idf for r in vectorize.idf_column(vocab).collect()}
    assert idf["aa"] == pytest.approx(1.0) and idf["bb"] == pytest.approx(1.6931, abs=1e-4)
    w = {(r.hadm_id, r.term): r.weight for r in vectorize.tfidf(docs, vocab).collect()}
    assert w[(2, "aa")] == pytest.approx(1.0)
    n = np.sqrt(1.0 + 2 * 1.6931471805599454 ** 2)  # terms aa, bb and the pair "aa bb"
    assert w[(1, "bb")] == pytest.approx(1.6931471805599454 / n)


def test_lsa_matches_numpy(spark, sf001):
    docs = studies.note_split(spark, sf001)
    vocab = studies.vocabulary(spark, sf001).cache()
    feats, s = vectorize.lsa(docs, vocab, k=300)
    terms = vectorize.vocabulary_list(vocab)
    idx = {t: i for i, t in enumerate(terms)}
    counts = vectorize.bag_of_words(docs, vocab).collect()
    ids = sorted({r.hadm_id for r in docs.select("hadm_id").collect()})
    pos = {h: i for i, h in enumerate(ids)}
    a = np.zeros((len(ids), len(terms)))
    for r in counts:
        a[pos[r.hadm_id], idx[r.term]] = r["count"]
    exact = np.linalg.svd(a, compute_uv=False)
    k = len(s)
    assert np.allclose(s, exact[:k], rtol=1e-6)
    assert np.all(exact[k:] < 1e-6 * exact[0])
    f = {r.hadm_id: r.features for r in feats.collect()}
    m = np.array([f[h][:k] for h in ids])
    assert np.allclose(np.abs(m), np.abs(a @ np.linalg.svd(a)[2][:k].T), atol=1e-6 * exact[0])


def test_lsa_builds_no_matrix_of_terms_by_terms(spark, monkeypatch):
    def refuse(matrix):
        raise AssertionError("terms × terms on the Spark driver")

    monkeypatch.setattr(RowMatrix, "computeGramianMatrix", refuse)
    docs = spark.createDataFrame([(1, "aa aa"), (2, "bb")], "hadm_id long, text string")
    _, values = vectorize.lsa(docs, vectorize.build_vocabulary(docs, min_df=1, max_df=1.0))
    assert values == pytest.approx([5 ** 0.5, 1])


def shuffles_of_terms(df):
    """The plan's shuffles that deal rows by term."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange hashpartitioning\([^)]*term#", plan)


DOCS_WITH_A_REPEATED_ID = [(1, "aa bb aa"), (1, "bb"), (2, "Aa"), (3, None), (None, "bb aa")]


def test_terms_are_counted_where_their_document_lies(spark):
    docs = spark.createDataFrame(DOCS_WITH_A_REPEATED_ID, "hadm_id long, text string")
    counts = vectorize.term_counts(docs)
    assert not shuffles_of_terms(counts)
    assert {tuple(r) for r in counts.collect()} == {
        (1, "aa", 2), (1, "bb", 2), (1, "aa bb", 1), (1, "bb aa", 1), (2, "aa", 1), (None, "aa", 1), (None, "bb", 1), (None, "bb aa", 1)}


def test_bag_of_words_shuffles_no_terms(spark):
    docs = spark.createDataFrame(DOCS_WITH_A_REPEATED_ID, "hadm_id long, text string")
    vocab = spark.createDataFrame([("aa", 0), ("bb", 1)], "term string, index int")
    counts, present = vectorize.bag_of_words(docs, vocab), vectorize.bag_of_words(docs, vocab, binary=True)
    assert not shuffles_of_terms(counts)
    assert {tuple(r) for r in counts.collect()} == {(1, "aa", 2), (1, "bb", 2), (2, "aa", 1), (None, "aa", 1), (None, "bb", 1)}
    assert {r["count"] for r in present.collect()} == {1}


def test_tfidf_shuffles_no_terms(spark):
    docs = spark.createDataFrame(DOCS_WITH_A_REPEATED_ID, "hadm_id long, text string")
    weights = vectorize.tfidf(docs, vectorize.build_vocabulary(docs, min_df=1, max_df=1.0))
    assert not shuffles_of_terms(weights) and "Join" not in weights._jdf.queryExecution().executedPlan().toString()
    squares = weights.groupBy("hadm_id").agg(F.sum(F.col("weight") ** 2).alias("length")).collect()
    assert len(squares) == 3 and all(r.length == pytest.approx(1) for r in squares)
