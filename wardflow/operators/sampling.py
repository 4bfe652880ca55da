"""Seeded, exact stratified sampling: splits, samples, repeated hold-outs and folds.

Draws come from a hash of (seed, repeat, id), so they do not depend on
partitioning and are the same on every recomputation, which keeps lost tasks
harmless. Exact per-class counts come from `exact_rank`, which ranks each
class in value ranges instead of one task per class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wardflow.operators.ordering import exact_rank


def draw(seed: int, id_col: str, repeat=None):
    parts = [F.lit(seed)] + ([repeat] if repeat is not None else []) + [F.col(id_col)]
    return F.xxhash64(*parts)


def _ranked(df: DataFrame, label: str, id_col: str, seed: int, by_repeat: bool = False) -> DataFrame:
    by = ["repeat", label] if by_repeat else [label]
    d = df.withColumn("_draw", draw(seed, id_col, F.col("repeat") if by_repeat else None))
    ranked = exact_rank(d, [("_draw", True)], (id_col, True), by=by, out="_rank")
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    return ranked.join(F.broadcast(sizes), by).drop("_draw")


def stratified_split(df: DataFrame, label: str, id_col: str, test: float = 0.2, val: float = 0.0,
                     seed: int = 42) -> DataFrame:
    """Add `split` ('train', 'val', 'test'): per class round(n·test) test rows, then
    round(rest·val) validation rows cut from the training part."""
    r = _ranked(df, label, id_col, seed)
    n_test = F.round(F.col("_n") * test)
    n_val = F.round((F.col("_n") - n_test) * val)
    split = (F.when(F.col("_rank") <= n_test, "test").when(F.col("_rank") <= n_test + n_val, "val")
             .otherwise("train"))
    return r.withColumn("split", split).drop("_rank", "_n")


def stratified_sample(df: DataFrame, label: str, id_col: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """round(n·fraction) rows of each class."""
    r = _ranked(df, label, id_col, seed)
    return r.filter(F.col("_rank") <= F.round(F.col("_n") * fraction)).drop("_rank", "_n")


def repeated_holdout(df: DataFrame, label: str, id_col: str, repeats: int = 10, test: float = 0.3,
                     seed: int = 42) -> DataFrame:
    """A fresh stratified split per repeat (1..repeats), as rows (repeat, ..., split)."""
    rep = df.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    r = _ranked(rep, label, id_col, seed, by_repeat=True)
    split = F.when(F.col("_rank") <= F.round(F.col("_n") * test), "test").otherwise("train")
    return r.withColumn("split", split).drop("_rank", "_n")


def assign_folds(df: DataFrame, label: str, id_col: str, k: int = 5, repeats: int = 1, seed: int = 42) -> DataFrame:
    """Stratified fold numbers 0..k−1 per repeat; per class, fold sizes differ by at most one."""
    rep = df.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    r = _ranked(rep, label, id_col, seed, by_repeat=True)
    return r.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank", "_n")


def complement(df: DataFrame, taken: DataFrame, id_col: str) -> DataFrame:
    """Rows of `df` whose id was not taken."""
    return df.join(taken.select(id_col), id_col, "left_anti")
