"""Shared fixtures: one local session, the test-table folders and a DuckDB runner."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("patients admissions icustays services diagnoses_icd procedures_icd chartevents "
          "labevents outputevents noteevents ccs_map planned_rules").split()


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("wardflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "4g")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true"))
    s = builder.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    if not (s.sparkContext.getCheckpointDir() or s.conf.get("spark.checkpoint.dir", None)):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wardflow-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def duck(sql: str, tables_dir: str):
    """Run `sql` in DuckDB with every source table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(spark_df, sql: str, tables_dir: str, tol: float = 1e-6):
    """The Spark result equals the DuckDB result as a multiset of rows."""
    cols, ref = duck(sql, tables_dir)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols]
    got = sorted(rows_of(spark_df), key=repr)
    want = sorted([tuple(_norm(v) for v in r) for r in ref], key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                if a == b:
                    continue
                assert abs(a - b) <= tol * max(1.0, abs(b)), (g, w)
            elif hasattr(b, "isoformat") and hasattr(a, "isoformat"):
                assert a == b, (g, w)
            else:
                assert a == b or (a is None and b is None), (g, w)
