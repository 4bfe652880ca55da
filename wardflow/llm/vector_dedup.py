"""Near-duplicate vectors by lattice hashing.

Each of several tables projects the unit vectors to eight random directions and
decodes the result to the nearest point of the E8 lattice, the densest packing
in eight dimensions. A vector is filed under that cell and under the neighbouring
cell it leans towards. Vectors of one label that share a cell are verified by
their cosine in double precision.

A pair may share several cells; it counts in the first of them only. So links are
counted where they are found, and what leaves a task is one row per vector and
group, never a list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from wardflow.llm.blocks import group_bounds, meet_in_blocks, roots, whole_groups
from wardflow.llm.components import connected_components, saved

MIN_COSINE = 0.98
TABLES = 8
SCALE = 6.0
BLOCK = 1024
SEED = 8


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest whole-number points with an even sum."""
    whole = np.rint(points)
    off = points - whole
    odd = np.flatnonzero(whole.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    whole[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return whole


def nearest_cell(points: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice points: even whole-number points, or those shifted by a half."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def cells(vectors: np.ndarray, labels: np.ndarray, tables: int = TABLES, scale: float = SCALE) -> np.ndarray:
    """Keys of the two cells of each unit vector in every table, as longs."""
    size = vectors.shape[1]
    rng = np.random.default_rng([SEED, size])
    mix = np.random.default_rng(SEED).integers(1, 2**62, 10, np.int64) | 1
    keys = []
    for table in range(tables):
        directions, _ = np.linalg.qr(rng.normal(size=(size, 8))) if size >= 8 else (rng.normal(size=(size, 8)), None)
        points = vectors @ directions * scale
        home = nearest_cell(points)
        for cell in (home, nearest_cell(2 * points - home)):
            key = (2 * cell).astype(np.int64) @ mix[:8] + labels * mix[8] + np.array([table * 4096 + size]) * mix[9]
            keys.append(key ^ key >> 29)
    return np.stack(keys, axis=1)


def _units(column: pd.Series) -> np.ndarray:
    """Unit vectors in double precision; shorter ones end with zeros."""
    size = column.str.len().max()
    vectors = np.zeros((len(column), size))
    for i, vector in enumerate(column):
        vectors[i, :len(vector)] = vector
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def _file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, same_size in batch.groupby(batch["vector"].str.len()):
            keys = cells(_units(same_size["vector"]), same_size["label"].to_numpy(np.int64))
            yield same_size.assign(keys=list(keys))


def _first_shared(keys: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest key that both vectors of a pair have."""
    least = np.full(len(left), np.iinfo(np.int64).max)
    for column in range(keys.shape[1]):
        own = keys[left, column]
        shared = (keys[right] == own[:, None]).any(axis=1)
        least[shared] = np.minimum(least[shared], own[shared])
    return least


def _compare(min_cosine: float):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, number in whole_groups(batches, BLOCK):
            for start, end in group_bounds(number, 256):
                part = frame.iloc[start:end]
                vectors = _units(part["vector"])
                i, j = np.nonzero(np.triu(vectors @ vectors.T >= min_cosine, 1))
                group, block = number[start:end], part["block"].to_numpy()
                across = (part["low"] != part["high"]).to_numpy()
                meets = (group[i] == group[j]) & (~across[i] | (block[i] != block[j]))
                i, j = i[meets], j[meets]
                first = _first_shared(np.stack(part["keys"]), i, j) == part["bucket"].to_numpy()[i]
                i, j = i[first], j[first]
                copies, ids = part["copies"].to_numpy(), part["first"].to_numpy()
                links = (np.bincount(i, copies[j], len(part)) + np.bincount(j, copies[i], len(part))).astype(np.int64)
                some = links > 0
                yield pd.DataFrame({"node": ids[some], "links": links[some], "up": ids[roots(len(part), i, j)][some]})

    return compare


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row.

    `n_links` counts the other vectors of the same label with at least the given
    cosine, `component_id` is the smallest id reachable over links, and `kept`
    marks the vector with that id. Vectors that are null, zero or hold null or
    non-finite components, and those without a label or id, have no links.
    Equal vectors are one entry with a count, so many copies cost one search.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    usable = _usable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = rows.withColumn("same", F.when(usable, F.xxhash64("label", "vector")))
    entries = (rows.where("same is not null").groupBy("same")
               .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"),
                    F.first("label").alias("label"), F.first("vector").alias("vector")))
    filed = entries.mapInPandas(_file, "same long, first long, copies long, label long, vector array<double>, keys array<long>")
    met = meet_in_blocks(filed.select("first", "copies", "vector", "keys", F.explode(F.array_distinct("keys")).alias("bucket")),
                         "first", BLOCK)
    found = saved(met.mapInPandas(_compare(min_cosine), "node long, links long, up long"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("up").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links")).join(components, "node", "left")
    classes = entries.select("same", "first", "copies").join(links, F.col("first") == F.col("node"), "left")
    component = F.coalesce("component", "first", "vec_id")
    return (rows.select("vec_id", "same").join(classes, "same", "left")
            .select("vec_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                    component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
