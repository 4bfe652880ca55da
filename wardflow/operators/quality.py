"""Load checks: row counts, key violations and orphan references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.errors import AnalysisException


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_count_report(spark: SparkSession, observed: dict[str, DataFrame | None],
                     expected: dict[str, int] | None = None) -> DataFrame:
    """One row per table: expected count (null if none), observed count, PASSED/FAILED.

    A table given as None (absent from the data) counts 0 rows.
    """
    expected = expected or {}
    frames = []
    for name, df in observed.items():
        if df is None:
            frames.append(spark.range(1).select(F.lit(name).alias("table_name"), F.lit(0).cast("long").alias("observed_rows"),
                                                F.lit(False).alias("present")))
        else:
            frames.append(df.agg(F.count(F.lit(1)).alias("observed_rows"))
                          .select(F.lit(name).alias("table_name"), "observed_rows", F.lit(True).alias("present")))
    counts = _union(frames)
    exp = spark.createDataFrame([(k, int(v)) for k, v in expected.items()] or [("", 0)],
                                "table_name string, expected_rows bigint")
    if not expected:
        exp = exp.limit(0)
    out = counts.join(F.broadcast(exp), "table_name", "left")
    status = F.when(F.col("present") & (F.col("expected_rows") == F.col("observed_rows")), "PASSED").otherwise("FAILED")
    return out.select("table_name", "expected_rows", "observed_rows", status.alias("status"))


def check_row_counts(spark: SparkSession, tables: dict[str, DataFrame | None], expected: dict[str, int]) -> DataFrame:
    """Expected against observed counts for every table named in `expected`."""
    observed = {name: tables.get(name) for name in expected}
    return row_count_report(spark, observed, expected)


def key_violations(df: DataFrame, table: str, column: str, max_len: int | None = None) -> DataFrame:
    """rows, null keys, rows whose key repeats, and values longer than `max_len` as text."""
    per_key = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_key.filter(F.col(column).isNotNull() & (F.col("_n") > 1)).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("repeated_keys"))
    long_expr = (F.count_if(F.length(F.col(column).cast("string")) > max_len) if max_len
                 else F.lit(0).cast("long"))
    basic = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(column).isNull()).alias("null_keys"),
                   long_expr.cast("long").alias("long_values"))
    return basic.crossJoin(repeated).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        "rows", "null_keys", "repeated_keys", "long_values")


def check_keys(tables: dict[str, DataFrame], keys: dict[str, list[tuple[str, int | None]]]) -> DataFrame:
    """Key violations for each (table, column, max length) in `keys`."""
    return _union([key_violations(tables[t], t, c, n) for t, cols in keys.items() for c, n in cols])


def orphan_counts(child: DataFrame, child_table: str, column: str, parent: DataFrame,
                  parent_table: str, parent_column: str) -> DataFrame:
    """child rows, orphans (non-null values absent from the parent) and null references.

    One left join against the parent's distinct keys per relation.
    """
    keys = parent.select(F.col(parent_column).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct() \
        .withColumn("_hit", F.lit(True))
    j = child.select(F.col(column).alias("_ck")).join(keys, F.col("_ck") == F.col("_pk"), "left")
    return j.agg(
        F.count(F.lit(1)).alias("child_rows"),
        F.count_if(F.col("_ck").isNotNull() & F.col("_hit").isNull()).alias("orphans"),
        F.count_if(F.col("_ck").isNull()).alias("null_refs"),
    ).select(F.lit(child_table).alias("child_table"), F.lit(column).alias("child_column"),
             F.lit(parent_table).alias("parent_table"), "child_rows", "orphans", "null_refs")


def check_foreign_keys(tables: dict[str, DataFrame], relations: list[tuple[str, str, str, str]]) -> DataFrame:
    """Orphan counts for each (child, column, parent, parent column) relation."""
    return _union([orphan_counts(tables[c], c, col, tables[p], p, pcol) for c, col, p, pcol in relations])


def try_read(reader, *args) -> DataFrame | None:
    """Read a table, or None when it does not exist."""
    try:
        return reader(*args)
    except AnalysisException:
        return None
