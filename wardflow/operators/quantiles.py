"""Exact quantiles that no single task has to sort for.

Equal values are merged first. Approximate quantiles then cut the values into
ranges whose rows are counted, so the range that holds a wanted position is
known, and only its values are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

RANGES = 256


def quantiles(df: DataFrame, col: str, probs: tuple[float, ...], by: tuple[str, ...] = ()) -> DataFrame:
    """One row (per group of `by`) with the array `quantiles`, in the order of `probs`.

    A quantile q lies at position (n - 1) q of the n sorted non-null values and is
    interpolated between the two values around it. Without values the result is
    null, or the group has no row. `by` must have few distinct values; null is one.
    """
    values = (df.where(F.col(col).isNotNull())
              .groupBy(F.struct(F.lit(0).alias("all"), *by).alias("group"), F.col(col).cast("double").alias("value"))
              .agg(F.count(F.lit(1)).alias("rows")))
    cuts = values.groupBy("group").agg(F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)], 10_000).alias("cuts"),
                                       F.sum("rows").alias("n"))
    ranged = values.join(F.broadcast(cuts), "group").withColumn(
        "range", F.size(F.filter("cuts", lambda cut: cut < F.col("value")))).drop("cuts")

    earlier = Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("group", "range").agg(F.sum("rows").alias("held"), F.first("n").alias("n"))
              .withColumn("start", F.coalesce(F.sum("held").over(earlier), F.lit(0))))
    positions = F.explode(F.array(*(F.struct(F.lit(i).alias("at"), ((F.col("n") - 1) * q).alias("position"))
                                    for i, q in enumerate(probs)))).alias("wanted")
    wanted = (starts.select("group", "range", "start", "held", positions)
              .where("floor(wanted.position) < start + held and ceil(wanted.position) >= start")
              .groupBy("group", "range", "start").agg(F.collect_list("wanted").alias("wanted")))

    within = Window.partitionBy("group", "range").orderBy("value")
    last = F.col("start") + F.sum("rows").over(within) - 1
    ranked = ranged.join(F.broadcast(wanted), ["group", "range"]).withColumn("last", last)
    found = (ranked.select("group", "value", (F.col("last") - F.col("rows") + 1).alias("first"), "last", F.explode("wanted").alias("wanted"))
             .groupBy("group", "wanted").agg(*(
                 F.max(F.when(edge("wanted.position").between(F.col("first"), F.col("last")), F.col("value"))).alias(name)
                 for name, edge in (("below", F.floor), ("above", F.ceil)))))
    value = F.col("below") + (F.col("above") - F.col("below")) * (F.col("wanted.position") - F.floor("wanted.position"))
    listed = F.array_sort(F.collect_list(F.struct("wanted.at", value.alias("value"))))["value"]
    listed = F.when(F.size(listed) > 0, listed).alias("quantiles")
    if not by:
        return found.agg(listed)
    return found.groupBy("group").agg(listed).select(*(F.col(f"group.{c}").alias(c) for c in by), "quantiles")
