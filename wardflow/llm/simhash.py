"""Near-duplicate documents by SimHash and bit-sliced comparison.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles. Fingerprints that differ in at most `radius` bits
are linked.

Candidates share a bucket: the 64 bits are cut into `radius + 2` bands, and two
fingerprints within the radius agree in at least two of them, so each pair of
bands is a bucket key and no pair is missed. Inside a group the fingerprints
are stored as bit planes (one machine word holds one bit of 64 fingerprints).
Carry-save counters add up the differing bits of 64 distances at a time, and a
row of a block is abandoned once all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from wardflow.llm.blocks import group_bounds, meet_in_blocks, roots, whole_groups
from wardflow.llm.components import connected_components, saved

SHINGLE = 3
RADIUS = 2
SEED = 42
BLOCK = 2048
SLICE = 65_536


def fingerprint(text: str | None, words: int = SHINGLE, seed: int = SEED) -> int:
    """The unsigned 64-bit SimHash of a text; 0 without any word.

    Only A-Z are lower-cased and only ASCII white space parts words. A text with
    fewer words than a shingle is one shingle.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    count = max(1, len(parts) - words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, SLICE):
        octets = hashes[start:start + SLICE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = SHINGLE) -> DataFrame:
    """(doc_id, bits): each row's fingerprint as a signed long."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(text, words) for text in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "bits": bits.view(np.int64)})

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInPandas(read, "doc_id long, bits long"))


def _planes(bits: np.ndarray) -> np.ndarray:
    """64 rows, one for each bit; a word of a row holds that bit of 64 fingerprints."""
    padded = np.zeros(-(-len(bits) // 64) * 64, np.uint64)
    padded[:len(bits)] = bits
    by_bit = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    return np.packbits(np.ascontiguousarray(by_bit), axis=1, bitorder="little").view(np.uint64)


def within_radius(left: np.ndarray, right: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of fingerprints at most `radius` bits apart."""
    planes = _planes(right)
    rows = np.arange(len(left))
    digits = max(1, radius.bit_length())
    # Counters start so that radius + 1 differences carry out of the highest digit.
    start = (1 << digits) - radius - 1
    counters = [np.full((len(left), planes.shape[1]), np.uint64(2**64 - 1 if start >> d & 1 else 0)) for d in range(digits)]
    over = np.zeros((len(left), planes.shape[1]), np.uint64)
    for bit in range(64):
        mask = np.uint64(0) - (left[rows] >> np.uint64(bit) & np.uint64(1))
        carry = planes[bit] ^ mask[:, None]
        for counter in counters:
            both = counter & carry
            counter ^= carry
            carry = both
        over |= carry
        if bit % 8 == 7:
            alive = (over != np.uint64(2**64 - 1)).any(axis=1)
            if not alive.any():
                return rows[:0], rows[:0]
            if alive.mean() < 0.75:
                rows, over, counters = rows[alive], over[alive], [c[alive] for c in counters]
    near = np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little")[:, :len(right)]
    i, j = np.nonzero(near)
    return rows[i], j


def _band_keys(bits: Column, radius: int) -> Column:
    """A bucket key for each pair of bands."""
    bands = radius + 2
    cuts = [64 * i // bands for i in range(bands + 1)]
    part = [F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << high - low) - 1)) for low, high in zip(cuts, cuts[1:])]
    return F.array(*(F.xxhash64(F.lit(n), part[i], part[j]) for n, (i, j) in enumerate(combinations(range(bands), 2))))


def _links(groups: DataFrame, radius: int) -> DataFrame:
    """Links that connect what is within the radius, at most one for a row of a group."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, number in whole_groups(batches, BLOCK):
            bits, ids = frame["bits"].to_numpy().view(np.uint64), frame["first"].to_numpy()
            for start, end in group_bounds(number, 256):
                i, j = within_radius(bits[start:end], bits[start:end], radius)
                root = roots(end - start, i, j)
                tied = np.flatnonzero(root != np.arange(end - start))
                yield pd.DataFrame({"a": ids[start:end][tied], "b": ids[start:end][root[tied]]})

    return groups.mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row.

    `component_id` is the smallest id reachable over links, the row's own
    included. Texts without words, null ones too, have fingerprint zero and are
    linked like any other. Equal fingerprints are one class from the start, so
    copies cost nothing later. Repeated rows are all returned. A null id stays
    in the result and never names a component unless its class has no other id.
    """
    rows = saved(fingerprints(docs, id_col, text_col, words))
    classes = rows.groupBy("bits").agg(F.min("doc_id").alias("first"))
    keyed = classes.where("first is not null").select("bits", "first", F.explode(_band_keys(F.col("bits"), radius)).alias("bucket"))
    found = connected_components(_links(meet_in_blocks(keyed, "bits", BLOCK), radius))
    classes = (classes.join(found, F.col("first") == F.col("node"), "left")
               .select("bits", F.coalesce("component", "first").alias("component_id")))
    return rows.join(classes, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
