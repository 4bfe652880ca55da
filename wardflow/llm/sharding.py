"""Dealing documents to shards that all hold the same mixture of sources.

The rows of each source are put in a seeded random order, and a row's rank is
divided by the size of its source. Sorted by that fraction, every stretch of
rows holds each source in proportion, so equal cuts give equal mixtures.

Ranks and places are exact, yet no task sorts a whole source: random draws and
fractions are both spread evenly, so they are cut into slices of known size, and
the rows before a slice are counted first. Texts are read once and never moved.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from wardflow.llm.components import saved

SHARDS = 24
SEED = 42
SLICE_ROWS = 100_000


def _before(*keys: str, order: str) -> Column:
    """Rows counted in earlier slices."""
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")


def _unit(draw: Column) -> Column:
    """A draw of 63 bits as a number strictly between 0 and 1."""
    return (F.shiftright(draw, 11) + 0.5) / float(1 << 52)


def shard_by_mixture(docs: DataFrame, shards: int = SHARDS, seed: int = SEED, id_col: str = "doc_id",
                     text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row.

    Shards are numbered from 0, slots within a shard too, without gaps. Row
    counts differ by one at most. A source's rows per shard differ from its even
    part by a few rows, about the square root of the number of sources. `size` is the text's UTF-8 length plus 8, the bytes of
    an entry with its offset. A null text counts as empty, null sources form a
    source of their own, and repeated rows each get a slot. An empty table gives no
    rows. Other columns are ignored.
    """
    def draw(*of: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *of), 1)

    text = F.coalesce(F.col(text_col), F.lit(""))
    source = F.col(source_col).cast("string")
    rows = saved(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), draw(F.col(id_col), text).alias("draw"),
        F.when(source.isNull(), "").otherwise(F.concat(F.lit("="), source)).alias("stratum")))
    count = rows.count()
    slices = max(1, math.ceil(count / SLICE_ROWS))
    row = ["draw", "doc_id", "text_crc32"]

    def sliced(share: Column) -> Column:
        return F.least(F.floor(share * slices), F.lit(slices - 1)).alias("slice")

    drawn = rows.select("*", sliced(_unit(F.col("draw"))))
    sizes = drawn.groupBy("stratum", "slice").agg(F.count(F.lit(1)).alias("rows"))
    sizes = sizes.select("stratum", "slice", _before("stratum", order="slice"),
                         F.sum("rows").over(Window.partitionBy("stratum")).alias("of"))
    rank = F.col("before") + F.row_number().over(Window.partitionBy("stratum", "slice").orderBy(*row))
    # A source's first row lies at a random part of a step, so small sources don't meet in one place.
    fraction = (rank - _unit(draw(F.col("stratum")))) / F.col("of")
    ranked = saved(drawn.join(sizes, ["stratum", "slice"]).select(*row, "size", fraction.alias("fraction"))
                   .select("*", sliced(F.col("fraction"))))

    starts = ranked.groupBy("slice").agg(F.count(F.lit(1)).alias("rows")).select("slice", _before(order="slice"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("slice").orderBy("fraction", *row)) - 1
    placed = (ranked.join(starts, "slice").withColumn("place", place)
              .withColumn("shard", F.expr(f"place * {shards} div {max(count, 1)}")))
    slot = F.col("place") - F.expr(f"(shard * {count} + {shards - 1}) div {shards}")
    return placed.select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), slot.alias("slot"))
