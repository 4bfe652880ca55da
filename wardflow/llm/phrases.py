"""Phrases of two and three words whose words belong together.

All phrases are counted without loss in counting quotient filters. Words become
ids of b bits, just enough for all words that can be part of a result, so a
phrase is a key of 3 b bits. An invertible permutation spreads the keys evenly;
its first b bits are the quotient, the other 2 b the full remainder. A filter is
sorted by both: it stores each quotient once with the length of its run, then
the remainders in whole bytes and their counters. Since nothing is cut off,
equal entries are equal phrases.

Each task builds the filters of the text it reads. Filters of all tasks are cut
at the same quotients and merged part by part, so a very common phrase arrives
as one counter per filter, and parts stay equally large. Only then do phrases
become rows, and only those seen often enough.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from wardflow.llm.components import saved

MIN_COUNT = 10
CONTAINED_PERCENT = 50
TOP = 2000
NO_LANGUAGE = "und"

PART_WORDS = 2_000_000
SLICE = 1_000_000
ID_BUCKETS = 256
SPREAD = 64

BREAK = b"."
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 10)

FILTER = "part int, quotients binary, runs binary, remainders binary, counters binary"


def _spread(keys: np.ndarray) -> np.ndarray:
    """A hash of 64-bit keys."""
    keys = (keys ^ keys >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ keys >> np.uint64(29)) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ keys >> np.uint64(32)


def to_entry(first: np.ndarray, rest: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Quotient and remainder of phrases: the first word's id, and the ids of the other two side by side."""
    quotient = first ^ _spread(rest) >> np.uint64(64 - bits)
    return quotient, rest ^ _spread(quotient) >> np.uint64(64 - 2 * bits)


def from_entry(quotient: np.ndarray, remainder: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of entries; undoes `to_entry`."""
    rest = remainder ^ _spread(quotient) >> np.uint64(64 - 2 * bits)
    return quotient ^ _spread(rest) >> np.uint64(64 - bits), rest


def _packed(values: np.ndarray, bits: int) -> np.ndarray:
    """Values of `bits` bits in as few whole bytes, a row each."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-bits // 8)])


def _unpacked(data: bytes, bits: int) -> np.ndarray:
    width = -(-bits // 8)
    values = np.zeros((len(data) // width, 8), np.uint8)
    values[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return values.view("<u8").ravel()


def _planes(values: np.ndarray) -> bytes:
    """32-bit numbers as four planes of bytes; the planes of small or sorted numbers compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def build_filter(quotient: np.ndarray, remainder: np.ndarray, counter: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(quotients, runs, remainders, counters) of entries in any order; equal ones are added up."""
    order = np.lexsort((remainder, quotient))
    quotient, remainder, counter = quotient[order], remainder[order], counter[order]
    new = np.ones(len(order), bool)
    new[1:] = (quotient[1:] != quotient[:-1]) | (remainder[1:] != remainder[:-1])
    start = np.flatnonzero(new)
    quotients, runs = np.unique(quotient[start], return_counts=True)
    counters = np.add.reduceat(counter, start, dtype=counter.dtype) if len(start) else counter
    return quotients, runs.astype(np.uint32), remainder[start], counters


def _encoded(docs: DataFrame) -> DataFrame:
    """(shard, lang, ids, words, counts): texts as ids of the shard's own word list; id 0 parts pieces."""
    def shard(lang: str, words: dict[bytes, int], ids: list[np.ndarray], number: int) -> tuple:
        joined = np.concatenate(ids)
        counts = np.bincount(joined, minlength=len(words))
        return number, lang, _planes(joined), [word.decode() for word in words][1:], counts[1:].tolist()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = itertools.count(TaskContext.get().partitionId() << 32)
        held, waiting = {}, 0

        def flushed() -> pd.DataFrame:
            rows = [shard(lang, words, ids, next(number)) for lang, (words, ids) in held.items()]
            return pd.DataFrame(rows, columns=["shard", "lang", "ids", "words", "counts"])

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if lang not in held:
                    words = defaultdict(itertools.count().__next__)
                    held[lang] = words, [np.full(words[BREAK] + 1, 0, np.uint32)]
                words, ids = held[lang]
                data, start = text.encode().translate(FOLDED), 0
                while start < len(data):
                    end = data.find(b" ", start + SLICE) if len(data) > start + SLICE else -1
                    end = len(data) if end < 0 else end
                    found = data[start:end].replace(BREAK, b" . ").split()
                    ids.append(np.fromiter(map(words.__getitem__, found), np.uint32, len(found)))
                    waiting, start = waiting + len(found), end
                ids.append(np.zeros(1, np.uint32))
                if waiting >= PART_WORDS:
                    yield flushed()
                    held, waiting = {}, 0
        if held:
            yield flushed()

    return docs.mapInPandas(encode, "shard long, lang string, ids binary, words array<string>, counts array<long>")


def _filters(shards: DataFrame, word_ids: DataFrame, bits: int, parts_bits: int) -> DataFrame:
    """The filters of all shards, cut at the same quotients into 2 ** `parts_bits` parts."""
    def count(shard: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or words.empty:
            return pd.DataFrame(columns=["part", "quotients", "runs", "remainders", "counters"])
        ids = _from_planes(shard["ids"][0])
        names = np.concatenate([[0], words["id"].to_numpy()]).astype(np.uint64)
        short = np.zeros(int(max(ids.max(), words["place"].max())) + 1, np.uint64)
        short[words["place"].to_numpy()] = np.arange(1, len(names))
        ids, width = short[ids], np.uint64(len(names))
        # Counted under short numbers first; three of them fit 64 bits.
        two = (ids[:-1] * width + ids[1:])[(ids[:-1] > 0) & (ids[1:] > 0)] * width
        whole = (ids[:-2] > 0) & (ids[1:-1] > 0) & (ids[2:] > 0)
        three = ((ids[:-2] * width + ids[1:-1]) * width + ids[2:])[whole]
        keys, counts = np.unique(np.concatenate([two, three]), return_counts=True)
        first, rest = names[keys // width // width], names[keys // width % width] << np.uint64(bits) | names[keys % width]
        quotients, runs, remainders, counters = build_filter(*to_entry(first, rest, bits), counts.astype(np.uint32))
        remainders = _packed(remainders, 2 * bits)
        own, start = np.unique(quotients >> np.uint64(bits - parts_bits), return_index=True)
        starts, entry = np.append(start, len(quotients)), np.concatenate([[0], np.cumsum(runs, dtype=np.int64)])
        rows = [(p, _planes(quotients[a:b]), _planes(runs[a:b]), remainders[entry[a]:entry[b]].tobytes(),
                 _planes(counters[entry[a]:entry[b]])) for p, a, b in zip(own.tolist(), starts, starts[1:])]
        return pd.DataFrame(rows, columns=["part", "quotients", "runs", "remainders", "counters"])

    return (shards.select("shard", "ids").groupBy("shard").cogroup(word_ids.groupBy("of_shard"))
            .applyInPandas(count, FILTER))


def _merged(filters: DataFrame, bits: int, min_count: int) -> DataFrame:
    """(first, second, third, count): phrases of merged filters that occur `min_count` times or more.

    `third` is 0 for phrases of two words.
    """
    def merge(part: pd.DataFrame) -> pd.DataFrame:
        quotients, runs, counters = (np.concatenate([_from_planes(x) for x in part[c]]) for c in ("quotients", "runs", "counters"))
        quotients, runs, remainders, counters = build_filter(
            np.repeat(quotients, runs).astype(np.uint64), _unpacked(b"".join(part["remainders"]), 2 * bits),
            counters.astype(np.int64))
        often = counters >= min_count
        first, rest = from_entry(np.repeat(quotients, runs)[often], remainders[often], bits)
        return pd.DataFrame({"first": first.astype(np.int64), "second": (rest >> np.uint64(bits)).astype(np.int64),
                             "third": (rest & np.uint64((1 << bits) - 1)).astype(np.int64), "count": counters[often]})

    return filters.groupBy("part").applyInPandas(merge, "first long, second long, third long, count long")


def _scored(phrases: DataFrame, words: DataFrame, contained_percent: int) -> DataFrame:
    """(lang, phrase, a, l, r, score) of phrases that no longer one accounts for."""
    word = {k: words.select(F.col("id").alias(k), F.col("word").alias(f"{k}_word"), F.col("count").alias(f"{k}_count"))
            for k in ("first", "second", "third")}
    pairs, threes = phrases.where("third = 0").drop("third"), phrases.where("third > 0")

    def score(left: str, right: str) -> str:
        exact = [f"cast({c} as decimal(18, 0))" for c in ("count", "count", left, right)]
        return "cast(1000000 as decimal(7, 0)) * ({} * {}) div ({} * {})".format(*exact)

    inside = threes.select(F.explode(F.array(F.struct("first", "second"), F.struct(
        F.col("second").alias("first"), F.col("third").alias("second")))).alias("pair"), F.col("count").alias("longer"))
    longest = inside.groupBy("pair.first", "pair.second").agg(F.max("longer").alias("longer"))
    own = (pairs.join(longest, ["first", "second"], "left")
           .where(f"longer is null or 100 * longer < {contained_percent} * count")
           .join(word["first"], "first").join(word["second"], "second")
           .select(F.concat_ws(" ", "first_word", "second_word").alias("phrase"), F.col("first").alias("id"),
                   F.col("count").alias("a"), F.col("first_count").alias("l"), F.col("second_count").alias("r"),
                   F.expr(score("first_count", "second_count")).alias("score")))
    starts = pairs.withColumnRenamed("count", "start_count")
    ends = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("count").alias("end_count"))
    cut = F.expr(f"{score('first_count', 'end_count')} <= {score('start_count', 'third_count')}")
    longer = (threes.join(starts, ["first", "second"]).join(ends, ["second", "third"])
              .join(word["first"], "first").join(word["second"], "second").join(word["third"], "third")
              .select(F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), F.col("first").alias("id"),
                      F.col("count").alias("a"), F.when(cut, F.col("first_count")).otherwise(F.col("start_count")).alias("l"),
                      F.when(cut, F.col("end_count")).otherwise(F.col("third_count")).alias("r"),
                      F.expr(f"least({score('first_count', 'end_count')}, {score('start_count', 'third_count')})").alias("score")))
    return own.unionByName(longer).join(words.select("id", "lang"), "id").drop("id")


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                 contained_percent: int = CONTAINED_PERCENT, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's `top` phrases.

    Only A-Z are lower-cased. Punctuation and line breaks end a piece of text,
    blanks and tabs part words, and phrases stay within a piece. A phrase occurs
    `a` times, at least `min_count`. Of the places to cut it in two, the one
    counts where the parts, with `l` and `r` occurrences, explain it best:
    score = 1,000,000 a² / (l r), rounded down, is lowest. A pair is left out if
    a phrase of three words holds it in `contained_percent` of its occurrences
    or more. `n` is the number of words in the language. Equal scores are ordered
    by `a`, then by phrase.

    A null language counts as 'und', a null text as empty. Repeated rows count
    as often as they occur; a language without phrases, and an empty table, give
    no rows. Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shards = saved(_encoded(texts))
    listed = (shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "entry"))
              .select("shard", "lang", (F.col("place") + 1).alias("place"), F.col("entry.words").alias("word"),
                      F.col("entry.counts").alias("count"))
              .where("count > 0"))
    sizes = saved(listed.groupBy("lang").agg(F.sum("count").alias("n")))
    bucket = F.pmod(F.xxhash64("lang", "word"), F.lit(ID_BUCKETS))
    numbered = F.row_number().over(Window.partitionBy("bucket").orderBy("lang", "word")).cast("long")
    words = saved(listed.groupBy("lang", "word").agg(F.sum("count").alias("count")).where(F.col("count") >= min_count)
                  .withColumn("bucket", bucket).withColumn("id", numbered * ID_BUCKETS + F.col("bucket")).drop("bucket"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    bits = (words.agg(F.max("id")).first()[0] or 1).bit_length()
    parts_bits = min(bits, math.ceil(math.log2(max(1, total / PART_WORDS))))
    known = listed.join(words.select("lang", "word", "id"), ["lang", "word"]).select(
        F.col("shard").alias("of_shard"), "place", "id")
    phrases = saved(_merged(_filters(shards, known, bits, parts_bits), bits, min_count))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    scored = _scored(phrases, words, contained_percent).withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SPREAD)))
    near_top = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order)))
    best = near_top.where(F.col("rank") <= top).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return (best.where(F.col("rank") <= top).join(sizes, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
