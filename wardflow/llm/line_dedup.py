"""Removing lines that repeat earlier ones, exactly or but for a few edits.

Lines within `max_edits` insertions, deletions or substitutions are found by a
segment-partition join: a line cut into `max_edits + 1` segments keeps at least
one of them whole after that many edits. Every line lists its substrings that
could be such a segment of a line as long as itself or a little shorter; for
each length and segment only a few positions can match. Lines that share a
substring are verified by a banded bit-parallel edit distance. Links make
classes, and the first line of a class in order of document id stays.

The substring lists are cut into ranges of (substring, line), so a substring
that very many lines share spreads over tasks. Texts move only for lines that
share a substring, and once more when lines are taken out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from wardflow.llm.blocks import meet_in_blocks, pairs_within, whole_groups
from wardflow.llm.components import connected_components, saved

MAX_EDITS = 2
MIN_CHARS = 30
BLOCK = 256
FILTER_BITS = 26
BLANK = " \t\r"
LETTERS = 32
SLICE = 200_000


def _line_hash(line: str) -> int:
    """Spark's xxhash64 of the line, as an unsigned number."""
    return xxhash.xxh64_intdigest(line.encode("utf-8", "replace"), 42)


def substrings(line: str, max_edits: int = MAX_EDITS) -> list[int]:
    """Keys of the substrings that may be a whole segment of a line at most `max_edits` away.

    Two such lines share a key. With an edit budget split around a segment, its
    shift is bounded by the segments before it and by those after it.
    """
    keys, parts = [], max_edits + 1
    for length in range(max(parts, len(line) - max_edits), len(line) + 1):
        longer = len(line) - length
        start = 0
        for part in range(parts):
            size = (length + part) // parts
            rest = max_edits - part
            low = max(0, start - part, start + longer - rest)
            high = min(len(line) - size, start + part, start + longer + rest)
            seed = length * parts + part
            keys += [xxhash.xxh64_intdigest(line[at:at + size].encode("utf-8", "replace"), seed)
                     for at in range(low, high + 1)]
            start += size
    return keys


def within_edits(lines: list[str], left: np.ndarray, right: np.ndarray, max_edits: int = MAX_EDITS) -> np.ndarray:
    """Which pairs of lines are at most `max_edits` edits apart.

    All pairs advance together, one character of the right line a step. For each
    number of edits a small word holds the diagonals of the band that are reached.
    """
    length = np.array([len(line) for line in lines], np.int64)
    chars = np.frombuffer("".join(lines).encode("utf-32-le", "replace"), "<u4")
    counts = np.zeros((len(lines), LETTERS), np.int32)
    np.add.at(counts, (np.repeat(np.arange(len(lines)), length), chars % LETTERS), 1)
    offset = np.cumsum(length) - length
    near = np.zeros(len(left), bool)
    alive = np.flatnonzero(np.abs(length[left] - length[right]) <= max_edits)
    close = []
    for start in range(0, len(alive), SLICE):
        some = alive[start:start + SLICE]
        apart = counts[left[some]] - counts[right[some]]
        close.append(some[np.maximum(np.maximum(apart, 0).sum(axis=1), np.maximum(-apart, 0).sum(axis=1)) <= max_edits])
    alive = np.concatenate(close) if close else alive
    band = 2 * max_edits + 1
    everywhere = (1 << band) - 1

    def with_deletions(reached: list[np.ndarray]) -> list[np.ndarray]:
        for edits in range(1, max_edits + 1):
            reached[edits] = reached[edits] | reached[edits - 1] << 1 & everywhere
        return reached

    reached = with_deletions([np.full(len(alive), 1 << max_edits if not e else 0, np.int64) for e in range(max_edits + 1)])
    step = 0
    while len(alive):
        a, b = left[alive], right[alive]
        done = length[b] == step
        if done.any():
            last = length[a] - length[b] + max_edits
            near[alive[done]] = (np.bitwise_or.reduce(reached) >> last & 1).astype(bool)[done]
        going = ~done & (np.bitwise_or.reduce(reached) != 0)
        if not going.all():
            alive, reached = alive[going], [r[going] for r in reached]
            continue
        char = chars[offset[b] + step]
        match = np.zeros(len(alive), np.int64)
        for diagonal in range(band):
            at = step + diagonal - max_edits
            inside = (at >= 0) & (at < length[a])
            match |= (inside & (chars[np.where(inside, offset[a] + at, 0)] == char)).astype(np.int64) << diagonal
        before = reached
        reached = [before[0] & match]
        for edits in range(1, max_edits + 1):
            reached.append(before[edits] & match | before[edits - 1] | before[edits - 1] >> 1)
        reached = with_deletions(reached)
        step += 1
    return near


def _stripped(text: str | None, min_chars: int) -> list[str]:
    found = (line.strip(BLANK) for line in (text or "").split("\n"))
    return [line for line in found if len(line) >= min_chars]


def _shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows whose key has two lines, from rows sorted by key and line.

    A key may go on in the next task, so the first and last key always pass.
    """
    held = None
    first = True
    for batch in batches:
        frame = batch if held is None else pd.concat([held, batch], ignore_index=True)
        key, line = frame["bucket"].to_numpy(), frame["line"].to_numpy()
        fresh = np.append(True, (key[1:] != key[:-1]) | (line[1:] != line[:-1]))
        frame, key = frame[fresh], key[fresh]
        same = key[1:] == key[:-1]
        passes = np.append(same, True) | np.append(first, same)
        # The last row waits for the next batch, which may hold its key again.
        yield frame[:-1][passes[:-1]]
        held, first = frame[-1:], first and len(frame) == 1 or bool(same[-1:].any())
    if held is not None:
        yield held


def _bitmap(lines: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the lines' hashes; more lines make it let more through, never less."""
    slot = F.shiftrightunsigned("line", 64 - FILTER_BITS)
    words = lines.groupBy(F.shiftrightunsigned(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(line, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).toPandas()
    bitmap = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return bitmap.view(np.uint64)


def _near_lines(texts: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """(node, component) of lines, by hash, that are linked with a line of smaller hash."""
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = {line for text in batch["text"] for line in _stripped(text, min_chars)}
            found = [(key, number) for line in lines for number in [_line_hash(line)] for key in substrings(line, max_edits)]
            yield pd.DataFrame(np.array(found, np.uint64).reshape(-1, 2).view(np.int64), columns=["bucket", "line"])

    shared = saved(texts.mapInPandas(keys, "bucket long, line long").repartitionByRange("bucket", "line")
                   .sortWithinPartitions("bucket", "line").mapInPandas(_shared, "bucket long, line long"))
    bitmap = texts.sparkSession.sparkContext.broadcast(_bitmap(shared))

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = list({line for text in batch["text"] for line in _stripped(text, min_chars)})
            hashes = np.array([_line_hash(line) for line in lines], np.uint64)
            slot = hashes >> np.uint64(64 - FILTER_BITS)
            found = bitmap.value[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)
            frame = pd.DataFrame({"line": hashes.view(np.int64), "text": pd.Series(lines, dtype=object)})
            yield frame[found.astype(bool)]

    wanted = (texts.mapInPandas(candidates, "line long, text string").join(shared.select("line").distinct(), "line", "left_semi")
              .groupBy("line").agg(F.first("text").alias("text")))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, number in whole_groups(batches, BLOCK):
            block, across = frame["block"].to_numpy(), (frame["low"] != frame["high"]).to_numpy()
            i, j = pairs_within(number)
            meets = ~across[i] | (block[i] != block[j])
            # A pair that shares several substrings is verified once.
            line, own = np.unique(frame["line"].to_numpy(), return_index=True)
            at = np.searchsorted(line, frame["line"].to_numpy())
            i, j = np.unique(np.sort(np.stack([at[i[meets]], at[j[meets]]]), axis=0), axis=1)
            near = within_edits(frame["text"].iloc[own].tolist(), i, j, max_edits)
            yield pd.DataFrame({"a": line[i[near]], "b": line[j[near]]})

    groups = meet_in_blocks(shared, "line", BLOCK).join(wanted, "line")
    return connected_components(groups.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
                                .select("bucket", "low", "high", "block", "line", "text").mapInPandas(verify, "a long, b long"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, text_hash, removed): positions, from 0, of the lines to take out of a document.

    Blanks at both ends of a line don't count, and blank lines are never
    listed. Lines under `min_chars` characters repeat only exactly. Rows with
    the same id and text are one document. Documents without repeats, null and
    empty texts among them, have no row.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    place = F.struct("doc_id", "text_hash", "position")
    lines = (texts.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("position", "text"))
             .withColumn("text", F.trim("text", F.lit(BLANK))).where("text != ''")
             .select("doc_id", "text_hash", "position", F.xxhash64("text").alias("line")))
    near = _near_lines(texts, max_edits, min_chars)
    lines = saved(lines.join(near, F.col("line") == F.col("node"), "left")
                  .select("doc_id", "text_hash", "position", F.coalesce("component", "line").alias("line")))
    first = (lines.groupBy("line").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    return (lines.join(first, "line").where(place != F.col("first"))
            .groupBy("doc_id", "text_hash").agg(F.collect_set("position").alias("removed")))


def _without(text: Column, removed: Column) -> Column:
    @F.pandas_udf("string")
    def cut(texts: pd.Series, positions: pd.Series) -> pd.Series:
        def kept(text: str | None, drop: np.ndarray | None) -> str | None:
            if drop is None:
                return text
            gone = set(drop)
            return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
        return pd.Series([kept(*pair) for pair in zip(texts, positions)], dtype=object)

    return F.when(removed.isNull(), text).otherwise(cut(text, removed))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS,
                        removed_col: str = "removed") -> DataFrame:
    """The same rows and columns with repeated lines taken out of the texts, and the positions taken out.

    `removed_col` is null where nothing was taken out. It replaces a column of
    that name. A document whose lines all repeat earlier ones is left with an empty
    text.
    """
    found = repeated_lines(docs, id_col, text_col, max_edits, min_chars)
    own = docs.drop(removed_col).alias("own")
    joined = own.join(found.alias("found"), F.col(f"own.{id_col}").cast("long").eqNullSafe(F.col("found.doc_id"))
                      & (F.xxhash64(f"own.{text_col}") == F.col("found.text_hash")), "left")
    columns = [_without(F.col(f"own.{c}"), F.col("found.removed")).alias(c) if c == text_col else F.col(f"own.`{c}`")
               for c in own.columns]
    return joined.select(*columns, F.col("found.removed").alias(removed_col))
