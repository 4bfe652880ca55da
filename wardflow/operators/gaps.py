"""Preparing wide tables: columns without information, and gaps along one order of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from wardflow.operators.ordering import exact_rank

SLICE_ROWS = 100_000


def informative_columns(df: DataFrame, cols: list[str], max_missing: float = 0.2) -> list[str]:
    """The columns of `cols` that are null in at most `max_missing` of the rows and not constant.

    A constant column has fewer than two distinct non-null values. One pass reads all columns.
    """
    if not cols:
        return []
    checks = [F.struct((F.count_if(F.col(c).isNull()) <= max_missing * F.count(F.lit(1))).alias("filled"),
                       F.coalesce(F.min(c) < F.max(c), F.lit(False)).alias("varied")) for c in cols]
    found = df.agg(F.array(*checks)).first()[0]
    return [c for c, check in zip(cols, found) if check["filled"] and check["varied"]]


def fill_gaps(df: DataFrame, order: str, cols: list[str]) -> DataFrame:
    """(`order`, column, value): each of `cols` with its nulls filled along the order of all rows.

    `order` is a unique number. A null between two known values is linear in row
    position, leading nulls stay null, and trailing ones take the last known
    value. Rows are cut into slices of equal size. Each slice learns the nearest
    known values of its neighbours from a small table, so no task sees all rows,
    however long a gap is.
    """
    placed = exact_rank(df.select(order, *cols), [(order, True)], (order, True), out="position")
    long = placed.select(order, "position", F.floor(F.col("position") / SLICE_ROWS).alias("slice"), F.explode(F.array(*(
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols))).alias("cell"))
    long = long.select(order, "position", "slice", "cell.*")
    known = F.when(F.col("value").isNotNull(), F.struct("position", "value"))

    by_slice = Window.partitionBy("column").orderBy("slice")
    edges = (long.groupBy("column", "slice").agg(F.min(known).alias("head"), F.max(known).alias("tail"))
             .select("column", "slice",
                     F.last("tail", ignorenulls=True).over(by_slice.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
                     F.first("head", ignorenulls=True).over(by_slice.rowsBetween(1, Window.unboundedFollowing)).alias("later")))

    # Both directions look back along their own order: a frame that reaches ahead reads the rest of its slice for every row.
    slices = Window.partitionBy("column", "slice")
    latest = lambda order: F.last(known, ignorenulls=True).over(slices.orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    before = F.coalesce(latest(F.col("position")), "earlier")
    after = F.coalesce(latest(F.col("position").desc()), "later")
    near = long.join(edges, ["column", "slice"]).select(order, "column", "position", "value", before.alias("before"), after.alias("after"))
    step = (F.col("after.value") - F.col("before.value")) / (F.col("after.position") - F.col("before.position"))
    between = F.col("before.value") + step * (F.col("position") - F.col("before.position"))
    filled = (F.when(F.col("value").isNotNull(), F.col("value")).when(F.col("before").isNull(), None)
              .when(F.col("after").isNull(), F.col("before.value")).otherwise(between))
    return near.select(order, "column", filled.alias("value"))
