"""The tree of shared openings of conversations.

Every distinct sequence of first turns is a node, and the conversations that
start with it are its members. Sorted by their turns, the members of a node lie
side by side, so the tree needs no pointers: with the length of the common
prefix (LCP) of each two neighbours, a prefix reaches as far as the LCPs stay at
least as long. A sparse table of range minima answers that, and both ends of
every prefix are found by binary search, each on its own. All counts of a node
are then differences of running sums.

Equal conversations are merged first. The distinct ones are cut into sorted
runs of bounded size, and each task builds the nodes of one run. Sums of a node
that goes on into the next run are added up afterwards.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from wardflow.llm.components import saved
from wardflow.operators.broadcast import bounded_broadcast

RUN_TURNS = 200_000
IDS_TOGETHER = 512
MARK = 16

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string, key binary, parent_key binary")


def mark_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
               text_col: str = "text") -> DataFrame:
    """(conv_id, turns): each conversation's turns in order, as digests with the texts' lengths.

    Turns are ordered by number, null first, then by role and text. A null role
    or text is empty. Repeated rows are turns of their own. Rows without a
    conversation id belong to no conversation and give none.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    listed = F.sort_array(F.collect_list(F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))))
    marked = F.transform(listed, lambda t: F.struct(
        F.md5(F.concat(F.char_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]).cast("binary")).alias("mark"),
        F.char_length(t["text"]).cast("long").alias("chars")))
    return (turns.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("conv_id"))
            .agg(marked.alias("turns")))


def _digests(rows: DataFrame) -> DataFrame:
    """(path, ends_sha256): the digest of the ids of each path, ascending and joined by commas.

    A digest has to read its ids in order. They are joined in blocks first, so
    the one task that hashes a very common path gets ready-made text in batches.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch["path"], batch["ids"]):
                if key == path:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((path, state.hexdigest()))
                path, state = key, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["path", "ends_sha256"])
        if state:
            yield pd.DataFrame([(path, state.hexdigest())], columns=["path", "ends_sha256"])

    joined = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    blocks = rows.groupBy("path", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("block")).agg(joined.alias("ids"))
    return (blocks.repartition("path").sortWithinPartitions("path", "block").select("path", "ids")
            .mapInPandas(digest, "path binary, ends_sha256 string"))


def common_turns(left: bytes | None, right: bytes | None) -> int:
    """How many first turns two paths share; -1 if either is missing."""
    if left is None or right is None:
        return -1
    least = min(len(left), len(right)) // MARK
    return next((d for d in range(least) if left[d * MARK:(d + 1) * MARK] != right[d * MARK:(d + 1) * MARK]), least)


class RangeMinima:
    """A sparse table: level k holds the minimum of each 2**k neighbouring values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > 1 << len(self.levels) - 1:
            last, step = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def least(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The minima of the ranges from `start` to `end`, ends included."""
        level = np.frexp(end - start + 1)[1] - 1
        out = np.empty(len(start), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][start[at]], self.levels[k][end[at] + 1 - (1 << k)])
        return out

    def reach(self, start: np.ndarray, floor: np.ndarray, step: int) -> np.ndarray:
        """How many values from `start` on, in direction `step`, stay at `floor` or more."""
        count = np.zeros(len(start), np.int64)
        for k in reversed(range(len(self.levels))):
            table = self.levels[k]
            low = start + count if step > 0 else start - count - (1 << k) + 1
            inside = (low >= 0) & (low < len(table))
            count += (inside & (table[np.where(inside, low, 0)] >= floor)).astype(np.int64) << k if len(table) else 0
        return count


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def run_nodes(paths: list[bytes], chars: list[np.ndarray], convs: np.ndarray, first: np.ndarray, ends: np.ndarray,
              before: bytes | None, after: bytes | None) -> pd.DataFrame:
    """The nodes of a run of distinct sorted paths, as far as the run goes.

    `before` and `after` are the neighbours of the run. Nodes that one of them
    shares have a key, and their sums cover this run alone.
    """
    rows, turns = len(paths), np.array([len(path) // MARK for path in paths])
    shared = np.array([common_turns(a, b) for a, b in zip([before, *paths], [*paths, after])])
    lcp, onward = shared[:-1], shared[1:]
    inner = RangeMinima(lcp[1:])

    # A path brings the nodes deeper than what it shares with the one before; the first brings all of its own.
    lowest = np.where(np.arange(rows) == 0, 0, lcp + 1)
    own = turns - lowest + 1
    at = np.repeat(np.arange(rows), own)
    depth = np.arange(len(at)) - np.repeat(_running(own)[:-1], own) + lowest[at]
    left = at - inner.reach(at - 1, depth, -1)
    right = at + inner.reach(at, depth, 1)

    sums = _running(np.concatenate(chars) if rows else [])
    offset = _running(turns)
    total = sums[offset[1:]] - sums[offset[:-1]]
    above = sums[offset[at] + np.maximum(depth - 1, 0)] - sums[offset[at]]
    known = np.maximum(depth - 1, lcp[at])
    known_chars = sums[offset[at] + np.maximum(known, 0)] - sums[offset[at]]
    fresh = total - (sums[offset[:-1] + np.maximum(lcp, 0)] - sums[offset[:-1]])
    members, spoken, distinct = _running(convs), _running(convs * total), _running(fresh)
    n_convs = members[right + 1] - members[left]
    kept = distinct[right + 1] - distinct[at + 1] + total[at] - known_chars
    saved_tokens = spoken[right + 1] - spoken[left] - n_convs * above - kept
    leaves = _running(onward < turns)

    number = at * (turns.max(initial=0) + 1) + depth
    brought = (depth > lcp[at]) & (depth > 0)
    upper_left = at - inner.reach(at - 1, depth - 1, -1)
    parent = np.searchsorted(number, upper_left * (turns.max(initial=0) + 1) + depth - 1)
    parent[depth == 0] = 0
    conv_id = RangeMinima(first).least(left, right)
    goes_on = ((left == 0) & (lcp[0] >= depth)) | ((right == rows - 1) & (onward[-1] >= depth))

    keys = np.full(len(at), None, object)
    for node in np.flatnonzero(goes_on):
        keys[node] = hashlib.md5(paths[at[node]][:depth[node] * MARK]).digest()
    parent_keys = pd.Series(np.where(depth > 0, keys[parent], None), dtype=object)
    parent_conv = pd.Series(conv_id[parent], dtype="Int64").mask((depth == 0) | parent_keys.notna())
    return pd.DataFrame({
        "conv_id": conv_id, "depth": depth, "parent_conv_id": parent_conv, "n_convs": n_convs,
        "n_children": np.bincount(parent[brought], minlength=len(at)), "n_leaves": leaves[right + 1] - leaves[left],
        "saved_tokens": saved_tokens, "ends_sha256": np.where((turns[at] == depth), ends[at], None),
        "key": keys, "parent_key": parent_keys})


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per node of the tree over (conv_id, turns), as `mark_turns` gives them.

    conv_id is the smallest member; depth the number of turns; parent_conv_id the
    parent's conv_id, null for the root, which has no turn and all conversations;
    n_convs, n_children and n_leaves count members, children and the childless
    nodes of the subtree. saved_tokens sums, over the subtree, the characters
    of each node's last text times the members that needn't repeat it.
    ends_sha256 is the digest of the ids of members that end there. Conversations
    without turns count for the root. No conversations give no nodes. Ids must
    not repeat.
    """
    marks = F.array_join(F.transform("turns", lambda t: t["mark"]), "")
    rows = saved(conversations.select("conv_id", F.unhex(marks).alias("path"),
                                      F.transform("turns", lambda t: t["chars"]).alias("chars")))
    distinct = (rows.groupBy("path").agg(F.first("chars").alias("chars"), F.count(F.lit(1)).alias("convs"),
                                         F.min("conv_id").alias("first"))
                .join(_digests(rows), "path"))
    runs = max(1, math.ceil((rows.agg(F.sum(F.size("chars") + 1)).first()[0] or 0) / RUN_TURNS))
    ordered = saved(distinct.repartitionByRange(runs, "path").withColumn("run", F.spark_partition_id()))
    by_run = Window.orderBy("run")
    edges = (ordered.groupBy("run").agg(F.min("path").alias("head"), F.max("path").alias("tail"))
             .select(F.col("run").alias("of_run"), F.lag("tail").over(by_run).alias("before"), F.lead("head").over(by_run).alias("after")))

    def build(run: pd.DataFrame, edge: pd.DataFrame) -> pd.DataFrame:
        run = run.sort_values("path", ignore_index=True)
        return run_nodes(run["path"].tolist(), run["chars"].tolist(), run["convs"].to_numpy(), run["first"].to_numpy(),
                         run["ends_sha256"].to_numpy(), edge["before"][0], edge["after"][0])

    nodes = saved(ordered.groupBy("run").cogroup(edges.groupBy("of_run")).applyInPandas(build, NODE))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    spread = saved(nodes.where("key is not null").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *sums, F.max("ends_sha256").alias("ends_sha256"),
        F.max("parent_conv_id").alias("parent_conv_id"), F.max("parent_key").alias("parent_key")))
    parents = bounded_broadcast(spread.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent")))
    none = F.lit(hashlib.sha256().hexdigest())
    return (nodes.where("key is null").unionByName(spread).join(parents, "parent_key", "left")
            .select("conv_id", "depth", F.coalesce("parent", "parent_conv_id").alias("parent_conv_id"), "n_convs",
                    "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256")))
