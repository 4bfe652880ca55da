import re
import time

import pytest
from pyspark.sql import functions as F

from conftest import assert_same
from wardflow.operators import notes
from wardflow.plans import notes as jobs


@pytest.mark.parametrize("name", sorted(jobs.REFERENCE_SQL))
def test_note_jobs_match_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), jobs.REFERENCE_SQL[name], sf001)


def test_merge_worked_case(spark):
    df = spark.createDataFrame([(1, 1, 10, "Discharge summary", None, "ab"), (2, 1, 10, "Discharge summary", None, "cdef")],
                               "row_id long, subject_id long, hadm_id long, category string, iserror string, text string")
    assert notes.merge_notes(df).first().text == "cdef\n\nab"


def test_kwic_offsets(spark):
    docs = spark.createDataFrame([(1, "Sepsis early; no SEPSIS-like xsepsis. sepsis")], "hadm_id long, text string")
    got = [(r.position, r.kw) for r in notes.kwic(docs, "sepsis").orderBy("position").collect()]
    assert got == [(0, "Sepsis"), (17, "SEPSIS"), (38, "sepsis")]
    r = notes.kwic(docs, "sepsis", window=5).orderBy("position").collect()[1]
    assert (r.pre, r.post) == ("; no ", "-like")


def test_index_tokens(spark):
    docs = spark.createDataFrame([(1, "a bb, a  c")], "hadm_id long, text string")
    got = [(r.position, r.token, r.start, r.type_id) for r in notes.index_tokens(docs).orderBy("position").collect()]
    assert got == [(0, "a", 0, 0), (1, "bb", 2, 1), (2, "a", 6, 0), (3, "c", 9, 2)]


def test_index_tokens_of_a_long_document(spark):
    docs = spark.range(1).select(F.col("id").alias("hadm_id"), F.array_join(F.sequence(F.lit(100_000), F.lit(299_999)), " ").alias("text"))
    began = time.monotonic()
    last = notes.index_tokens(docs).where("position = type_id AND start = 7 * position").agg(F.count("token"), F.max("token")).first()
    assert tuple(last) == (200_000, "299999") and time.monotonic() - began < 60


def test_chunks(spark):
    docs = spark.createDataFrame([(1, [str(i) for i in range(600)]), (2, [])], "hadm_id long, tokens array<string>")
    got = notes.chunk_tokens(docs).orderBy("chunk").collect()
    assert [len(r.tokens) for r in got] == [128, 128, 128, 126]
    assert got[3].tokens[-1] == "509"
