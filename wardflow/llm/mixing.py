"""Sampling documents so that sources, languages and topics meet target weights.

Tokens are summed per cell of source, language and topic. Iterative proportional
fitting rakes the cells' weights: it scales them to the target shares of one
column after the other until all hold. A cell's weight against its tokens gives
the probability with which each of its documents is drawn.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window, functions as F

from wardflow.llm.components import saved

COLUMNS = ("source", "lang", "topic")
#: Target shares are the observed ones to this power: 1 keeps them, 0 levels them.
POWERS = {"source": 0.5, "lang": 0.7, "topic": 0.5}
KEPT_TOKENS = 0.7
TOLERANCE = 0.01
MAX_ROUNDS = 20
ROUNDS_AT_ONCE = 4
TOPICS = 8
PROFILE = 128
SEED = 6


def profile(text: str | None) -> tuple[int, np.ndarray]:
    """Number of words, and the square roots of the words' shares in hashed slots."""
    words = (text or "").lower().encode("utf-8", "replace").split()
    if not words:
        return 0, np.zeros(PROFILE)
    slots = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % PROFILE
    return len(words), np.sqrt(np.bincount(slots, minlength=PROFILE) / len(words))


def assign_topics(docs: DataFrame, topics: int = TOPICS) -> DataFrame:
    """(doc_id, text_hash, source, lang, topic, tokens) for every row.

    Topics are k-means clusters of word use, apart from what a language's
    documents have in common. Means and centres come from all documents.
    """
    def profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = [profile(text) for text in batch.pop("text")]
            batch["doc_id"] = batch["doc_id"].astype("Int64")
            yield batch.assign(tokens=[n for n, _ in known], profile=[p for _, p in known])

    known = saved(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", "lang", "text")
                  .mapInPandas(profiles, "doc_id long, text_hash long, source string, lang string, tokens long, profile array<float>"))
    columns = ["doc_id", "text_hash", "source", "lang", "topic", "tokens"]
    if known.isEmpty():
        return known.withColumn("topic", F.lit(0)).select(*columns)
    common = known.groupBy(F.col("lang").alias("of_lang")).agg(vector_to_array(Summarizer.mean(array_to_vector("profile"))).alias("common"))
    apart = (known.join(F.broadcast(common), F.col("lang").eqNullSafe(F.col("of_lang")))
             .withColumn("apart", array_to_vector(F.zip_with("profile", "common", lambda own, mean: own - mean))))
    model = KMeans(k=topics, seed=SEED, featuresCol="apart", predictionCol="topic").fit(apart.select("apart"))
    return model.transform(apart).select(*columns)


def tempered_shares(cells: DataFrame, column: str, power: float) -> DataFrame:
    """(value, share): observed token shares of a column to a power, adding up to 1."""
    observed = cells.groupBy(F.col(column).alias("value")).agg((F.sum("tokens") ** power).alias("part")).where("part > 0")
    return observed.crossJoin(F.broadcast(observed.agg(F.sum("part").alias("all")))).select("value", (F.col("part") / F.col("all")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE,
         max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Add `weight` to cells with `tokens`, so that its shares meet every target.

    `targets` maps a column to a table (value, share). Values without a target
    get weight 0. Targets that contradict each other stop at the last round.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    columns = cells.columns
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for column, table in targets.items():
        cells = (cells.join(table.withColumnRenamed("share", f"share_{column}"), F.col(column).eqNullSafe(F.col("value")), "left")
                 .drop("value"))
    cells = saved(cells)
    for _ in range(max_rounds // ROUNDS_AT_ONCE):
        for _ in range(ROUNDS_AT_ONCE):
            off = []
            for column in targets:
                wanted = F.coalesce(f"share_{column}", F.lit(0.0)) * total
                cells = cells.withColumn(f"sum_{column}", F.sum("weight").over(Window.partitionBy(column)))
                scale = F.coalesce(wanted / F.nullif(F.col(f"sum_{column}"), F.lit(0.0)), F.lit(0.0))
                cells = cells.withColumn("weight", F.col("weight") * scale)
                off.append(F.when(F.col(f"sum_{column}") > 0, F.abs(scale - 1)))
        cells = saved(cells)
        gap = cells.agg(F.max(F.array_max(F.array(*off)))).first()[0]
        if gap is None or gap <= tolerance:
            break
    return cells.select(*columns, "weight")


def calibrated(cells: DataFrame, kept_tokens: float = KEPT_TOKENS) -> DataFrame:
    """Add `probability`, in proportion to weight over tokens, so that a share of all tokens is kept.

    No probability exceeds 1. Where the targets ask for more than a cell has,
    all of it is kept and the other cells make up for the tokens.
    """
    rate = F.coalesce(F.col("weight") / F.nullif(F.col("tokens"), F.lit(0)), F.lit(0.0))

    def kept(scale: float) -> Column:
        return F.sum(F.col("tokens") * F.least(F.lit(1.0), rate * scale)) / F.sum("tokens")

    scales = np.geomspace(1e-6, 1e6, 49)
    for _ in range(3):
        shares = cells.agg(*(kept(float(scale)).alias(f"s{i}") for i, scale in enumerate(scales))).first()
        if shares[0] is None:
            return cells.withColumn("probability", F.lit(1.0))
        after = min(int(np.searchsorted(np.array(shares, float), kept_tokens)), len(scales) - 1)
        scales = np.geomspace(scales[max(after - 1, 0)], scales[after], 49)
    return cells.withColumn("probability", F.when(F.col("tokens") > 0, F.least(F.lit(1.0), rate * float(scales[-1]))).otherwise(1.0))


def sample_to_targets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                      lang_col: str = "lang", kept_tokens: float = KEPT_TOKENS,
                      targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """(doc_id, text_hash, source, lang, topic, tokens, probability, sampled) for every row.

    Without `targets`, tables (value, share) by column, the observed shares are
    levelled by `POWERS`. Nulls are a value like any other. Documents without
    words weigh nothing and are kept. The draw depends on id and text alone, so
    it is the same in every run, and repeated rows stay or go together.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.col(source_col).alias("source"), F.col(lang_col).alias("lang"))
    known = saved(assign_topics(rows))
    cells = saved(known.groupBy(*COLUMNS).agg(F.sum("tokens").alias("tokens")))
    targets = targets or {column: tempered_shares(cells, column, POWERS[column]) for column in COLUMNS}
    drawn = calibrated(rake(cells, targets), kept_tokens).select(*(F.col(c).alias(f"of_{c}") for c in COLUMNS), "probability")
    same = F.lit(True)
    for column in COLUMNS:
        same = same & F.col(column).eqNullSafe(F.col(f"of_{column}"))
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", "text_hash", F.lit(SEED)), 11) / float(1 << 53)
    return (known.join(drawn, same).drop(*(f"of_{c}" for c in COLUMNS))
            .withColumn("sampled", chance < F.col("probability")))
