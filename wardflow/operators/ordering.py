"""Exact ranks and running sums without a single-task window.

A window with no key, or keyed only by a class label or a repeat number, sorts
all rows of that key in one task. These helpers cut the order key into value
ranges (approximate quantiles), total each range in a small aggregate, turn
the totals into offsets, and finish with a window inside each range. The
result is exact; only the range cut is approximate, and it only affects
balance. A value shared by many rows gets a range of its own, which is cut
again by the tie-breaker, so a heavy tie never lands in one task either.

`by` must have few distinct values (labels, repeats, models): the range
bounds are computed per `by` group and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

DEFAULT_RANGES = 64


def _signed(c: str | Column, ascending: bool) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("double") if ascending else -col.cast("double")


def _segments(df: DataFrame, by: list[str], ranges: int) -> tuple[DataFrame, list[str]]:
    """Add `_seg` and `_sub` columns so that (by, _seg, _sub) orders like (_k1, _k2)."""
    probs = [i / ranges for i in range(1, ranges)]
    bounds = df.groupBy(*by).agg(
        F.array_distinct(F.percentile_approx("_k1", probs, 10000)).alias("_b1"),
        F.array_distinct(F.percentile_approx("_k2", probs, 10000)).alias("_b2"),
    ) if by else df.agg(
        F.array_distinct(F.percentile_approx("_k1", probs, 10000)).alias("_b1"),
        F.array_distinct(F.percentile_approx("_k2", probs, 10000)).alias("_b2"),
    )
    if by:
        joined = df.join(F.broadcast(bounds), on=by, how="left")
    else:
        joined = df.crossJoin(F.broadcast(bounds))
    below = F.size(F.filter("_b1", lambda x: x < F.col("_k1")))
    pure = F.array_contains("_b1", F.col("_k1"))
    out = (joined
           .withColumn("_seg", below * 2 + F.when(pure, 1).otherwise(0))
           .withColumn("_sub", F.when(pure, F.size(F.filter("_b2", lambda x: x < F.col("_k2"))))
                       .otherwise(F.lit(0)))
           .drop("_b1", "_b2"))
    return out, ["_seg", "_sub"]


def exact_rank(df: DataFrame, order: list[tuple[str | Column, bool]], tie: tuple[str | Column, bool],
               by: list[str] | None = None, out: str = "rank",
               sums: dict[str, str] | None = None, ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Add a 1-based row number `out` within `by`, ordered by `order` then `tie`.

    `order` holds one numeric key with its direction; `tie` is a unique numeric
    tie-breaker. `sums` maps output column -> input column for running sums
    (inclusive of the current row) in the same order.
    """
    by = list(by or [])
    sums = dict(sums or {})
    (k1, asc1), = order
    k2, asc2 = tie
    base = df.withColumn("_k1", _signed(k1, asc1)).withColumn("_k2", _signed(k2, asc2))
    seg, seg_cols = _segments(base, by, ranges)
    totals = seg.groupBy(*by, *seg_cols).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(src).alias(f"_t_{dst}") for dst, src in sums.items()])
    before = Window.partitionBy(*by).orderBy(*seg_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, *seg_cols,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_t_{dst}").over(before), F.lit(0)).alias(f"_off_{dst}") for dst in sums])
    within = Window.partitionBy(*by, *seg_cols).orderBy("_k1", "_k2")
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    result = (seg.join(F.broadcast(offsets), on=by + seg_cols, how="inner")
              .withColumn(out, (F.col("_off_n") + F.row_number().over(within)).cast("long")))
    for dst, src in sums.items():
        result = result.withColumn(dst, F.col(f"_off_{dst}") + F.sum(src).over(running))
    return result.drop("_k1", "_k2", "_off_n", *[f"_off_{d}" for d in sums], *seg_cols)
