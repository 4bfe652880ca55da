"""Document fingerprints from closed syncmers.

A k-mer of characters is a closed syncmer when its smallest inner s-mer, by
hash, lies at its start or its end. That depends on the k-mer alone, so an edit
changes only the anchors it touches. Each repeat of an anchor counts as an anchor
of its own. A fingerprint holds the anchors with the smallest hashes of the whole
text, each with its position. Two fingerprints are
alike as far as the smallest anchors of both texts together occur in both, at
positions that agree with one common shift.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, functions as F

KMER = 12
SMER = 5
ANCHORS = 64
DRIFT = 64
PIECE = 1_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread hash values over 64 bits."""
    values = (values ^ values >> np.uint64(30)) * _FOLD
    return values ^ values >> np.uint64(31)


def _window_hashes(chars: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` characters in a row."""
    hashes = np.zeros(len(chars) - width + 1, np.uint64)
    for i in range(width):
        hashes = hashes * _MIX + chars[i:len(hashes) + i]
    return _mixed(hashes)


def syncmers(chars: np.ndarray, k: int = KMER, s: int = SMER) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the closed syncmers among `chars` (uint64 code points)."""
    if len(chars) < k:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    inner = _window_hashes(chars, s)
    count = len(chars) - k + 1
    least = inner[:count].copy()
    for i in range(1, k - s + 1):
        np.minimum(least, inner[i:count + i], out=least)
    at = np.flatnonzero((inner[:count] == least) | (inner[k - s:count + k - s] == least))
    hashes = np.zeros(len(at), np.uint64)
    for i in range(k):
        hashes = hashes * _MIX + chars[at + i]
    return at, _mixed(hashes)


def anchors(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The smallest 32-bit anchor hashes of a text, ascending, and their first positions.

    A text shorter than a k-mer is one anchor; an empty text has none. Repeats
    are numbered within pieces of `PIECE` characters.
    """
    chars = np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    if 0 < len(chars) < KMER:
        return _window_hashes(chars, len(chars)) >> np.uint64(32), np.zeros(1, np.int64)
    hashes, places = np.empty(0, np.uint64), np.empty(0, np.int64)
    for start in range(0, len(chars), PIECE):
        at, found = syncmers(chars[start:start + PIECE + KMER - 1])
        repeat = pd.Series(found).groupby(found).cumcount().to_numpy(np.uint64)
        found = _mixed(found + repeat * _MIX)
        hashes, first = np.unique(np.concatenate([hashes, found >> np.uint64(32)]), return_index=True)
        places = np.concatenate([places, at + start])[first]
        hashes, places = hashes[:ANCHORS], places[:ANCHORS]
    return hashes, places


def fingerprint(text: str | None) -> str:
    """Anchors as 8 hex digits each with their position in base 16, joined by spaces."""
    return " ".join(f"{h:08x}{p:x}" for h, p in zip(*(x.tolist() for x in anchors(text))))


def likeness(left: str, right: str) -> float:
    """Estimated share of anchors that two texts have in common, from 0 to 1."""
    a, b = ({mark[:8]: int(mark[8:], 16) for mark in one.split()} for one in (left, right))
    if not a or not b:
        return float(not a and not b)
    smallest = sorted(a.keys() | b.keys())[:max(len(a), len(b))]
    shifts = np.sort([a[mark] - b[mark] for mark in smallest if mark in a and mark in b])
    together = np.searchsorted(shifts, shifts + DRIFT, "right") - np.arange(len(shifts))
    return float(together.max(initial=0) / len(smallest))


def edited_with_next(text: str, after: str) -> str:
    """The text with its last quarter replaced by the beginning of another."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + after[:quarter]


def _in_ranges(docs: DataFrame, ranges: int) -> DataFrame:
    """Rows in order of id, cut into ranges; each range also gets the row that follows it.

    Only each range's smallest id is gathered, and only those rows are copied,
    marked as guests. The first row of all follows the last.
    """
    order = F.coalesce("doc_id", F.lit(-1 << 63))
    rows = docs.withColumn("order", order.cast("double"))
    cuts = sorted(set(rows.approxQuantile("order", [i / ranges for i in range(1, ranges)], 0.2 / ranges))) if ranges > 1 else []
    ranged = (Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="order", outputCol="range").transform(rows)
              if cuts else rows.withColumn("range", F.lit(0.0)))
    firsts = ranged.groupBy("range").agg(F.min(order).alias("least")).orderBy("range").collect()
    follows = docs.sparkSession.createDataFrame(
        [(row["least"], firsts[i - 1]["range"]) for i, row in enumerate(firsts)], "least long, before double")
    guests = (docs.join(F.broadcast(follows), order == F.col("least"))
              .select("doc_id", "text", F.col("before").alias("range"), F.lit(1).alias("guest")))
    return ranged.select("doc_id", "text", "range", F.lit(0).alias("guest")).unionByName(guests)


def compare_with_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edited form, with their likeness.

    The edited form ends with the beginning of the next document by id. Columns:
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next. Null texts count as empty. Rows with one id follow each other
    by text; a null id comes first. A single row follows itself.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: tuple | None = None
        for batch in batches:
            found = []
            for doc_id, text, number, guest in batch[["doc_id", "text", "range", "guest"]].itertuples(index=False):
                if guest and held is None:
                    continue
                mark = fingerprint(text)
                if held is not None and held[2] == number:
                    own_id, own, _, own_mark = held
                    edited = edited_with_next(own, text)
                    edited_mark = fingerprint(edited)
                    found.append((own_id, len(own), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(), own_mark,
                                  edited_mark, likeness(own_mark, edited_mark), likeness(own_mark, mark)))
                held = None if guest else (None if pd.isna(doc_id) else int(doc_id), text, number, mark)
            out = pd.DataFrame(found, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                               "near_edited", "near_next"])
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out

    return (_in_ranges(rows, ranges).repartitionByRange(ranges, "range").sortWithinPartitions("range", "guest", "doc_id", "text")
            .mapInPandas(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double"))
