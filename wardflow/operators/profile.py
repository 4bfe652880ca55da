"""Table profiles: value counts, duplicates, missing values, moments, histograms, crosstabs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from wardflow.operators.quantiles import quantiles


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Count and share of each value (null is its own value)."""
    total = df.agg(F.count(F.lit(1)).alias("_all"))
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            .crossJoin(F.broadcast(total))
            .select(col, "n", (F.col("n") / F.col("_all")).alias("share")))


def duplicate_profile(df: DataFrame, keys: list[str]) -> DataFrame:
    """How many keys occur exactly k times, for each k."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    return per_key.groupBy("occurrences").agg(F.count(F.lit(1)).alias("keys"))


def flag_duplicates(df: DataFrame, keys: list[str], out: str = "is_duplicate") -> DataFrame:
    """Mark every row whose key values (nulls equal to nulls) occur more than once.

    Counts per key are computed by an aggregate with partial merging and joined
    back with null-safe equality, so a hot key never gathers its rows in one
    window task.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_n")
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)])
    j = df.join(counts, cond, "left")
    return j.select(*df.columns, (F.col("_n") > 1).alias(out))


def missing_profile(df: DataFrame) -> DataFrame:
    """Null count and share for every column, in one aggregate."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    stacked = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)
    ])).alias("s"))
    return stacked.select("s.column_name", "s.nulls",
                          F.try_divide(F.col("s.nulls"), F.col("_rows")).alias("share"))


def describe_columns(df: DataFrame, col: str, by: list[str]) -> DataFrame:
    """Count, mean, sample sd, interpolated median, range, population skewness and excess kurtosis."""
    x = F.col(col)
    n = F.count(x)
    moments = df.groupBy(*by).agg(
        n.alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd"), F.min(x).alias("min"), F.max(x).alias("max"),
        F.skewness(x).alias("skewness"), F.kurtosis(x).alias("kurtosis"))
    medians = quantiles(df, col, (0.5,), tuple(by)).select(*(F.col(c).alias(f"_by_{c}") for c in by), F.col("quantiles")[0].alias("median"))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_by_{c}")) for c in by))
    return moments.join(medians, same, "left").select(
        *by, "n", "mean", "sd", "median", "min", "max", "skewness", "kurtosis")


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bin counts over [min, max]; the maximum falls in the last bin; empty bins kept."""
    spark = df.sparkSession
    rng = df.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    raw = F.floor((F.col(col) - F.col("_lo")) / width).cast("int") + 1
    b = F.when(F.col("_hi") == F.col("_lo"), 1).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))
    counts = (df.select(col).filter(F.col(col).isNotNull()).crossJoin(F.broadcast(rng))
              .groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.col("_lo") + (F.col("bin") - 1) * width).alias("lo"),
                    (F.col("_lo") + F.col("bin") * width).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def crosstab(df: DataFrame, row: str, col: str, margin: str = "All") -> DataFrame:
    """Counts per (row, col) pair with margins, from one `cube` aggregate.

    Null is its own level; `grouping` tells a margin from a null level. Levels
    are output as text; margins read `margin`.
    """
    c = df.cube(row, col).agg(F.count(F.lit(1)).alias("n"), F.grouping(row).alias("_gr"),
                              F.grouping(col).alias("_gc"))
    return c.select(F.when(F.col("_gr") == 1, F.lit(margin)).otherwise(F.col(row).cast("string")).alias(row),
                    F.when(F.col("_gc") == 1, F.lit(margin)).otherwise(F.col(col).cast("string")).alias(col),
                    "n")
