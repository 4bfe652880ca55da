import os
import tempfile

from conftest import assert_same
from wardflow.plans import hospital
from wardflow.streaming.event_summaries import run_vital_summary


def test_stream_equals_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="wardflow-stream-")
    src = os.path.join(work, "in")
    ce = spark.read.parquet(f"{sf001}/chartevents.parquet")
    a, b = ce.randomSplit([0.5, 0.5], seed=3)
    a.write.parquet(os.path.join(src, "part1"))
    run_vital_summary(spark, os.path.join(src, "*"), os.path.join(work, "out"), os.path.join(work, "ckpt"))
    b.write.parquet(os.path.join(src, "part2"))
    run_vital_summary(spark, os.path.join(src, "*"), os.path.join(work, "out"), os.path.join(work, "ckpt"))
    got = spark.read.parquet(os.path.join(work, "out"))
    assert_same(got, hospital.VITAL_SUMMARY_SQL, sf001)
