"""Feature encoding: indicators, standardising, quantile and entropy bins, bin statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from wardflow.operators.quantiles import quantiles

MISSING = "Missing"


def level(c: str):
    return F.coalesce(F.col(c).cast("string"), F.lit(MISSING))


def one_hot_long(df: DataFrame, cols: list[str], id_col: str, drop_first: bool = False,
                 levels: DataFrame | None = None) -> DataFrame:
    """One row per (id, feature) with value 1, feature = column + '=' + level.

    Levels sort ascending as text, null is 'Missing'. With `drop_first` the
    first level of each column (from `levels`, default the data's own) is
    dropped, so unseen levels encode as all zero.
    """
    long = df.select(id_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), level(c).alias("level")) for c in cols])).alias("s")
    ).select(id_col, "s.column", "s.level")
    if drop_first:
        lv = levels if levels is not None else long.select("column", "level").distinct()
        first = lv.groupBy("column").agg(F.min("level").alias("_first"))
        long = long.join(F.broadcast(first), "column").filter(F.col("level") != F.col("_first"))
    return long.select(id_col, F.concat(F.col("column"), F.lit("="), F.col("level")).alias("feature"),
                       F.lit(1).alias("value"))


def standardize(df: DataFrame, cols: list[str], fit_on=None, suffix: str = "_z") -> DataFrame:
    """z = (x − mean) / population sd, with mean and sd from the rows where `fit_on` holds."""
    fit = df.filter(fit_on) if fit_on is not None else df
    stats = fit.agg(*[x for c in cols for x in (F.avg(c).alias(f"_m_{c}"), F.stddev_pop(c).alias(f"_s_{c}"))])
    out = df.crossJoin(F.broadcast(stats))
    for c in cols:
        z = F.when((F.col(f"_s_{c}") == 0) | F.col(c).isNull(), F.lit(None)).otherwise(
            (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
        out = out.withColumn(f"{c}{suffix}", z.cast("double"))
    return out.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def quantile_edges(df: DataFrame, col: str, probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """One row holding the interpolated quantiles of `col` as an array `edges`."""
    return quantiles(df, col, probs).select(F.col("quantiles").alias("edges"))


def band(col: str, lower: tuple[int, ...]):
    """Labelled whole-number bands that include their lower end: '18-44', ..., '85+'; null below the first."""
    out = F.when(F.col(col) >= lower[-1], f"{lower[-1]}+")
    for low, above in reversed(list(zip(lower, lower[1:]))):
        out = out.when(F.col(col) >= low, f"{low}-{above - 1}")
    return out


def bin_label(name: str, edges_col: str = "edges", bin_col: str = "bin"):
    """Readable label of a right-closed bin: 'x <= e1', 'e1 < x <= e2', ..., 'x > eN' (2 decimals)."""
    e = F.col(edges_col)
    def fmtp(x):
        return F.regexp_replace(F.format_number(x, 2), ",", "")
    n = F.size(e)
    b = F.col(bin_col)
    return (F.when(b == 0, F.concat(F.lit(f"{name} <= "), fmtp(e[0])))
            .when(b == n, F.concat(F.lit(f"{name} > "), fmtp(F.element_at(e, n))))
            .otherwise(F.concat(fmtp(F.element_at(e, b)), F.lit(f" < {name} <= "), fmtp(F.element_at(e, b + 1)))))


def quantile_bins(df: DataFrame, col: str, name: str, edges: DataFrame | None = None,
                  probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """bin = number of edges strictly below the value (right-closed bins), with a label."""
    e = edges if edges is not None else quantile_edges(df, col, probs)
    out = df.crossJoin(F.broadcast(e))
    out = out.withColumn("bin", F.size(F.filter("edges", lambda x: x < F.col(col))).cast("int"))
    return out.withColumn("label", bin_label(name)).drop("edges")


def bin_stats(binned: DataFrame, col: str, bin_col: str = "bin") -> DataFrame:
    """Share, mean, population sd and range of `col` per bin."""
    total = binned.agg(F.count(F.lit(1)).alias("_all"))
    g = binned.groupBy(bin_col).agg(F.count(F.lit(1)).alias("_n"), F.avg(col).alias("mean"),
                                    F.stddev_pop(col).alias("sd"), F.min(col).alias("min"), F.max(col).alias("max"))
    return g.crossJoin(F.broadcast(total)).select(
        bin_col, (F.col("_n") / F.col("_all")).alias("share"), "mean", "sd", "min", "max")


def entropy_bins(df: DataFrame, cols: list[str], label: str, max_depth: int = 3, seed: int = 7) -> DataFrame:
    """Supervised bin edges per column: the split thresholds of an entropy tree of depth 3.

    One distributed decision-tree fit per column (at most eight bins); when the
    tree finds no split, the median is the single edge. Returns (column, edges).
    """
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import VectorAssembler

    spark = df.sparkSession
    rows = []
    for c in cols:
        d = df.filter(F.col(c).isNotNull() & F.col(label).isNotNull())
        data = VectorAssembler(inputCols=[c], outputCol="_f").transform(d.select(c, F.col(label).cast("double").alias("_y")))
        tree = DecisionTreeClassifier(featuresCol="_f", labelCol="_y", impurity="entropy", maxDepth=max_depth,
                                      maxBins=256, seed=seed).fit(data)
        thresholds = sorted(set(_thresholds(tree._call_java("rootNode"))))
        if not thresholds:
            thresholds = quantiles(d, c, (0.5,)).first()[0] or []
        rows.append((c, [float(t) for t in thresholds]))
    return spark.createDataFrame(rows, "column string, edges array<double>")


def _thresholds(node) -> list[float]:
    if node.getClass().getSimpleName() != "InternalNode":
        return []
    out = [node.split().threshold()]
    return out + _thresholds(node.leftChild()) + _thresholds(node.rightChild())


def apply_edges(df: DataFrame, edges: DataFrame, cols: list[str], id_col: str) -> DataFrame:
    """Long rows (id, column, value, bin, label) of each column binned by its edges."""
    long = df.select(id_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])).alias("s")
    ).select(id_col, "s.column", "s.value")
    j = long.join(F.broadcast(edges), "column")
    j = j.withColumn("bin", F.size(F.filter("edges", lambda x: x < F.col("value"))).cast("int"))
    lbl = reduce(lambda acc, c: acc.when(F.col("column") == c, bin_label(c)), cols[1:],
                 F.when(F.col("column") == cols[0], bin_label(cols[0])))
    return j.withColumn("label", F.when(F.col("value").isNull(), F.lit(None)).otherwise(lbl)).drop("edges")
