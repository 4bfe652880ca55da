"""Bringing rows that share a bucket together in blocks of bounded size.

Similarity operators look for partners among rows that share a bucket key. A
bucket may hold a large part of all rows, so it is cut into blocks by a hash of
the row, and every two blocks of a bucket meet in a group of their own. Small
buckets are one block. A task sees its groups in turn and holds a few of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

GROUP = ["bucket", "low", "high"]


def meet_in_blocks(rows: DataFrame, item: str, block_rows: int) -> DataFrame:
    """Rows of buckets with at least two rows, sorted into groups of block pairs.

    `rows` has a long column `bucket` and a column `item` that tells the rows of
    a bucket apart. Adds `low` and `high`, the pair of blocks that meet, and
    `block`, the row's own block of the two. The bucket sizes are counted with
    map-side aggregation before any row moves.
    """
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    own = (rows.join(sizes, "bucket").withColumn("blocks", blocks)
           .withColumn("block", F.pmod(F.xxhash64(F.col(item)), F.col("blocks")).cast("int")))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (met.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("n", "blocks", "other")
            .repartition(*GROUP).sortWithinPartitions(*GROUP))


def whole_groups(batches: Iterator[pd.DataFrame], least: int) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Frames of whole groups with at least `least` rows (but for the last).

    The second part numbers the groups of a frame, row by row.
    """
    held: list[pd.DataFrame] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows < least:
            continue
        frame = pd.concat(held, ignore_index=True)
        number = _numbers(frame)
        cut = int(np.searchsorted(number, number[-1]))
        if cut:
            yield frame.iloc[:cut], number[:cut]
        held, rows = [frame.iloc[cut:]], len(frame) - cut
    if rows:
        frame = pd.concat(held, ignore_index=True)
        yield frame, _numbers(frame)


def _numbers(frame: pd.DataFrame) -> np.ndarray:
    keys = frame[GROUP].to_numpy()
    return np.concatenate([[0], np.cumsum((keys[1:] != keys[:-1]).any(axis=1))])


def group_bounds(number: np.ndarray, least: int = 1) -> Iterator[tuple[int, int]]:
    """Start and end of runs of whole groups, each run with at least `least` rows."""
    ends = np.append(np.flatnonzero(np.diff(number)) + 1, len(number))
    start = 0
    for end in ends.tolist():
        if end - start >= least or end == len(number):
            yield start, end
            start = end


def pairs_within(number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows of one group, from ascending group numbers."""
    left, right = [], []
    rows = np.arange(len(number))
    for lag in range(1, len(number)):
        rows = rows[rows + lag < len(number)]
        rows = rows[number[rows] == number[rows + lag]]
        if not len(rows):
            break
        left.append(rows)
        right.append(rows + lag)
    none = [np.empty(0, np.int64)]
    return np.concatenate(left or none), np.concatenate(right or none)


def roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest item linked with each of `count` items, directly or through others."""
    root = np.arange(count)
    while True:
        least = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        np.minimum.at(new, root[left], least)
        np.minimum.at(new, root[right], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new
