"""Text quality as perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney model of character 4-grams,
counted over all trusted documents. Documents are dealt to chunks of about
`CHUNK_BYTES`. Each chunk lists its distinct 4-grams once, the lists are joined
with the counts by 4-gram, and the answers go back to the chunk, which adds them
up per document. The tables that move hold each 4-gram once per chunk, and no
task or broadcast holds the model.

A quarter of the trusted documents stays out of the counts. A document is kept
when its perplexity is at most the given quantile of theirs in its language,
with a margin that shrinks as their number grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from wardflow.llm.components import saved

ORDER = 4
CHAR_BITS = 16
QUANTILE = 0.995
HELD_OUT = 4
CHUNK_BYTES = 12_000_000
SLICE = 1_000_000


def grams(text: str) -> np.ndarray:
    """The 4-gram that ends at each character, 16 bits a character, earlier ones higher.

    Zeros stand before the text. Characters beyond the 16-bit plane share one code.
    """
    chars = np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), "<u4"), 0xFFFF).astype(np.uint64)
    padded = np.concatenate([np.zeros(ORDER - 1, np.uint64), chars])
    shifted = (padded[i:i + len(chars)] << np.uint64(CHAR_BITS * (ORDER - 1 - i)) for i in range(ORDER))
    return reduce(np.bitwise_or, shifted)


def _distinct(found: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, inverse = np.unique(np.concatenate(found), return_inverse=True)
    return keys, np.bincount(inverse, np.concatenate(counts), len(keys)).astype(np.int64)


def _chunk_grams(docs: pd.DataFrame, trusted: pd.DataFrame) -> pd.DataFrame:
    """Distinct 4-grams of a chunk and how often its trusted documents hold them."""
    unpack = zstandard.ZstdDecompressor()
    good = set(trusted["doc_id"].dropna())
    keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    waiting: list[np.ndarray] = []
    flags: list[np.ndarray] = []
    size = 0
    for last, (doc_id, packed) in zip(range(len(docs) - 1, -1, -1), zip(docs["doc_id"], docs["packed"])):
        found = grams(unpack.decompress(packed).decode())
        waiting.append(found)
        flags.append(np.full(len(found), doc_id in good, np.int64))
        size += len(found)
        if size >= SLICE or not last:
            keys, counts = _distinct([keys, *waiting], [counts, *flags])
            waiting, flags, size = [], [], 0
    chunk = docs["chunk"].iloc[0] if len(docs) else 0
    return pd.DataFrame({"chunk": chunk, "gram": keys.view(np.int64), "trusted": counts})


def _chunk_scores(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """Perplexity of each document of a chunk."""
    unpack = zstandard.ZstdDecompressor()
    keys = answers["gram"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, cost = keys[order], -np.log(answers["probability"].to_numpy()[order])
    scores = []
    for packed in docs["packed"]:
        found = grams(unpack.decompress(packed).decode())
        scores.append(np.exp(cost[np.searchsorted(keys, found)].mean()) if len(found) else None)
    return pd.DataFrame({"doc_id": docs["doc_id"], "text_hash": docs["text_hash"], "lang": docs["lang"],
                         "perplexity": pd.array(scores, "Float64")})


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts travel compressed."""
    pack = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        batch["packed"] = [pack.compress((text or "").encode("utf-8", "replace")) for text in batch.pop("text")]
        yield batch


def discounts(once: int, twice: int, thrice: int, four: int) -> list[float]:
    """Modified Kneser-Ney discounts for counts of 1, 2 and 3 or more.

    The arguments are how many n-grams have each count. Where too few n-grams
    tell, a discount is half its count.
    """
    seen = [once, twice, thrice, four]
    base = once / (once + 2 * twice) if once else 0.5
    found = [i + 1 - (i + 2) * base * seen[i + 1] / seen[i] if seen[i] and once else (i + 1) / 2 for i in range(3)]
    return [min(max(d, 0.05), i + 0.95) for i, d in enumerate(found)]


def gram_probabilities(counts: DataFrame) -> DataFrame:
    """(gram, probability) of each 4-gram's last character given the three before it.

    `counts` has (gram, trusted), zero for n-grams that trusted text lacks. The
    top order uses counts, lower ones the number of different characters seen
    before an n-gram. Each order gives what its discounts free to the next lower
    one, and the lowest shares it evenly.
    """
    scored = counts.select("gram", F.lit(0.0).alias("probability"), F.lit(1.0).alias("left"))
    table = counts.where("trusted > 0").select("gram", F.col("trusted").alias("n"))
    for order in range(ORDER, 0, -1):
        tally = table.agg(*(F.count_if(F.col("n") == i) for i in range(1, 5)), F.count(F.lit(1))).first()
        one, two, more = discounts(*tally[:4])
        less = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        before = F.shiftrightunsigned("gram", CHAR_BITS)
        contexts = table.groupBy(before.alias("before")).agg(F.sum("n").alias("total"), F.sum(less).alias("freed"))
        own = (table.withColumn("before", before).join(contexts, "before")
               .select(F.col("gram").alias("part"), ((F.col("n") - less) / F.col("total")).alias("own")))
        part = F.col("gram").bitwiseAND(F.lit((1 << CHAR_BITS * order) - 1 if order < ORDER else -1))
        scored = (scored.withColumn("part", part).withColumn("before", F.shiftrightunsigned("part", CHAR_BITS))
                  .join(own, "part", "left").join(contexts, "before", "left")
                  .select("gram", (F.col("probability") + F.col("left") * F.coalesce("own", F.lit(0.0))).alias("probability"),
                          (F.col("left") * F.coalesce(F.col("freed") / F.col("total"), F.lit(1.0))).alias("left")))
        if order > 1:
            lower = F.col("gram").bitwiseAND(F.lit((1 << CHAR_BITS * (order - 1)) - 1))
            table = table.groupBy(lower.alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    return scored.select("gram", (F.col("probability") + F.col("left") / (tally[4] + 1)).alias("probability"))


def _chunk(id_col: str | Column, chunks: int) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(chunks)).cast("int").alias("chunk")


def score_quality(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", quantile: float = QUANTILE) -> DataFrame:
    """(doc_id, text_hash, lang, perplexity, threshold, kept) for every row.

    `trusted_ids` has the column `doc_id` of trusted documents; ids that occur
    in it more than once count once. A language without held-out trusted text,
    null among them, takes the threshold over all languages. Empty and null
    texts have no perplexity and are not kept. Without any held-out document
    there is no threshold, and every text with characters is kept. `text_hash`
    tells rows with one id apart.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(lang_col).alias("lang"),
                       F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, -(-size // CHUNK_BYTES))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(HELD_OUT)) == 0
    packed = (rows.select(_chunk("doc_id", chunks), "doc_id", "lang", F.xxhash64("text").alias("text_hash"), "text")
              .mapInPandas(_pack, "chunk int, doc_id long, lang string, text_hash long, packed binary"))
    trusted = trusted_ids.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct()
    listed = saved(packed.groupBy("chunk").cogroup(trusted.where(~held_out).select(_chunk("doc_id", chunks), "doc_id").groupBy("chunk"))
                   .applyInPandas(_chunk_grams, "chunk int, gram long, trusted long"))
    counts = saved(listed.groupBy("gram").agg(F.sum("trusted").alias("trusted")))
    answers = listed.select("chunk", "gram").join(gram_probabilities(counts), "gram")
    scores = saved(packed.groupBy("chunk").cogroup(answers.groupBy("chunk"))
                   .applyInPandas(_chunk_scores, "doc_id long, text_hash long, lang string, perplexity double"))
    known = scores.where("perplexity is not null").join(trusted.where(held_out), "doc_id", "left_semi")
    limit = F.percentile_approx("perplexity", quantile, 10_000) * (1 + 1 / F.sqrt(F.count(F.lit(1))))
    by_lang = known.groupBy("lang").agg(limit.alias("own"))
    overall = known.agg(limit.alias("any"))
    return (scores.join(by_lang, "lang", "left").crossJoin(F.broadcast(overall))
            .withColumn("threshold", F.coalesce("own", "any")).drop("own", "any")
            .withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.col("perplexity").isNotNull()))
            .select("doc_id", "text_hash", "lang", "perplexity", "threshold", "kept"))
