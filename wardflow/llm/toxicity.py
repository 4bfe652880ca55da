"""Toxicity scores from the nearest labelled examples.

Up to `MAX_EXAMPLES` labelled documents are the examples. Their terms are words
and the first letters of longer words, so an inflected form still matches. Every
document is compared with all examples by exact cosine over all terms that any
example holds. A term weighs by TF-IDF, times the number of standard deviations
by which toxic examples hold it more often than clean ones where that is over 1:
a few insults among hundreds of other words would not count otherwise.

Terms are 64-bit hashes, and examples travel packed. The index holds a list of
examples per term. Lists of the most common terms are cut into blocks with their
largest weights, so that blocks out of reach of a document's nearest are skipped.

A document's vote is its neighbours' labels weighted by squared cosine, drawn
towards the base rate. A logistic curve, fitted on the votes of examples that
are left out of their own neighbours, turns votes into probabilities.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, functions as F

from wardflow.llm.components import saved

MAX_EXAMPLES = 30_000
#: Examples whose votes the calibration is fitted on.
MAX_CALIBRATION = 2_000
NEIGHBOURS = 15
PRIOR_WEIGHT = 1.0
STARTS = (4, 5)
#: Terms whose weights lie in blocks, examples in a block, and kinds of examples.
COMMON = 1024
BLOCK = 256
PIVOTS = 24
#: Texts compared at once, and texts or examples unpacked at once.
TEXTS = 64
PART = 1024
ROUNDING = 1e-5

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _is_word_char(chars: np.ndarray) -> np.ndarray:
    found, place = np.unique(chars, return_inverse=True)
    return np.array([chr(i).isalnum() or i == ord("_") for i in found.tolist()], bool)[place]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(count, base, np.uint64)))


def terms_of(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the text, hash and count of each word and each start of a longer word, by text.

    A word's hash is a polynomial of its letters, a difference of running sums.
    """
    texts = [(text or "").lower() for text in texts]
    chars = np.frombuffer("\n".join(texts).encode("utf-32-le", "replace"), "<u4")
    edges = np.flatnonzero(np.diff(_is_word_char(chars), prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    letters = (chars.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    letters ^= letters >> np.uint64(31)
    sums = np.append(np.uint64(0), np.cumsum(letters * _powers(_BASE, len(chars))[:-1]))
    shift = _powers(_INVERSE, len(chars))
    row = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), start, "right")
    rows, hashes = [row], [(sums[end] - sums[start]) * shift[start]]
    for length in STARTS:
        longer = end - start > length
        first = start[longer]
        rows.append(row[longer])
        hashes.append((sums[first + length] - sums[first]) * shift[first] + np.uint64(length))
    row, term = np.concatenate(rows), np.concatenate(hashes)
    _, own, count = np.unique(term ^ row.astype(np.uint64) * np.uint64(0x94D049BB133111EB), return_index=True, return_counts=True)
    by_text = np.argsort(row[own], kind="stable")
    return row[own][by_text], term[own][by_text].view(np.int64), count[by_text]


def known_terms(texts: Sequence[str | None], terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the text, number of the term and count, in this order, for terms whose hashes are in `terms`, ascending."""
    row, term, count = terms_of(texts)
    at = np.searchsorted(terms, term)
    known = (at < len(terms)) & (np.append(terms, 0)[at] == term)
    row, at, count = row[known], at[known], count[known]
    order = np.lexsort((at, row))
    return row[order], at[order], count[order]


def unit_weights(row: np.ndarray, term: np.ndarray, count: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """Weights of terms by count and importance; those of each text have unit length."""
    weight = (1 + np.log(count)) * importance[term]
    return weight / np.sqrt(np.bincount(row, weight ** 2))[row]


def packed(row: np.ndarray, term: np.ndarray, count: np.ndarray, texts: int) -> list[bytes]:
    """For each text, its terms as steps from one to the next and their counts, compressed."""
    cuts = np.searchsorted(row, np.arange(texts + 1))
    return [zlib.compress(np.append(np.diff(term[a:b], prepend=0), count[a:b]).astype("<i4").tobytes(), 1) for a, b in zip(cuts, cuts[1:])]


class NearestExamples:
    """Exact top neighbours by cosine among `vectors`, the examples' packed terms.

    Examples alike lie in the same blocks. Lists of the rarer terms are walked
    first. A block's largest weight of each common term then bounds what its
    examples can still gain, and blocks that can't reach a text's top are skipped.
    """

    def __init__(self, terms: np.ndarray, importance: np.ndarray, base_rate: float, ids: np.ndarray, toxic: np.ndarray,
                 vectors: list[bytes]):
        self.terms, self.importance, self.base_rate = terms, importance, base_rate
        self.ids, self.toxic, self.vectors = ids, toxic, vectors

    def _parts(self, order: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Place in `order`, term and weight of the examples' terms, some examples at a time."""
        for first in range(0, len(order), PART):
            parts = [np.frombuffer(zlib.decompress(self.vectors[i]), "<i4").reshape(2, -1) for i in order[first:first + PART]]
            row = np.repeat(np.arange(len(parts)), [part.shape[1] for part in parts])
            term = np.concatenate([np.cumsum(part[0]) for part in parts])
            yield row + first, term, unit_weights(row, term, np.concatenate([part[1] for part in parts]), self.importance)

    @cached_property
    def _index(self) -> tuple[np.ndarray, ...]:
        """Order of the examples, pivots, place of each common term or -1, blocks, their maxima, and the rarer terms' lists."""
        count = len(self.vectors)
        held = np.zeros(len(self.terms), np.int64)
        for _, term, _ in self._parts(np.arange(count)):
            held += np.bincount(term, minlength=len(held))
        common = np.argsort(-held, kind="stable")[:COMMON]
        place = np.full(len(held), -1, np.int32)
        place[common] = np.arange(len(common))
        held[common] = 0
        starts = np.append(0, np.cumsum(held))
        dense = np.zeros((-(-count // BLOCK) * BLOCK, len(common)), np.float32)
        for row, term, weight in self._parts(np.arange(count)):
            at = place[term]
            dense[row[at >= 0], at[at >= 0]] = weight[at >= 0]
        pivots, nearest = dense[:1], dense[:count] @ dense[0] if count else np.empty(0)
        kind = np.zeros(count, np.int64)
        for number in range(1, min(PIVOTS, count)):
            pivots = np.vstack([pivots, dense[np.argmin(nearest)]])
            likeness = dense[:count] @ pivots[-1]
            kind[likeness > nearest] = number
            nearest = np.maximum(nearest, likeness)
        order = np.argsort(kind, kind="stable")
        dense[:] = 0
        example, weights, free = np.empty(starts[-1], np.int32), np.empty(starts[-1], np.float32), starts[:-1].copy()
        for row, term, weight in self._parts(order):
            at = place[term]
            dense[row[at >= 0], at[at >= 0]] = weight[at >= 0]
            rare = np.flatnonzero(at < 0)
            rare = rare[np.argsort(term[rare], kind="stable")]
            own, first, size = np.unique(term[rare], return_index=True, return_counts=True)
            slot = np.repeat(free[own] - first, size) + np.arange(len(rare))
            example[slot], weights[slot] = row[rare], weight[rare]
            free[own] += size
        blocks = dense.reshape(-1, BLOCK, len(common))
        return order, pivots, place, blocks, blocks.max(axis=1), starts, example, weights

    def _cosines(self, common: np.ndarray, rare: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Cosines of texts with all examples in order; those that can't be among the nearest may be too low."""
        _, _, _, blocks, largest, starts, example, weights = self._index
        cosines = np.empty((len(common), len(blocks) * BLOCK), np.float32)
        for own, (term, weight) in zip(cosines, rare):
            begin, count = starts[term], starts[term + 1] - starts[term]
            entry = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
            own[:] = np.bincount(example[entry], weights[entry] * np.repeat(weight.astype(np.float32), count), len(own))
        by_block = cosines.reshape(len(common), len(blocks), BLOCK)
        bound = by_block.max(axis=2) + common @ largest.T
        todo = bound >= bound.max(axis=1, keepdims=True)
        while todo.any():
            for block in np.flatnonzero(todo.any(axis=0)):
                texts = np.flatnonzero(todo[:, block])
                by_block[texts, block] += common[texts] @ blocks[block].T
            bound[todo] = -1
            last = min(NEIGHBOURS, cosines.shape[1])
            reached = -np.partition(-cosines, last - 1, axis=1)[:, last - 1:last]
            todo = bound >= np.maximum(reached - ROUNDING, 0)
        return cosines

    def nearest(self, texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, rows and cosines of the nearest examples, best first, without those of cosine zero."""
        if not self.vectors:
            yield from ((np.empty(0, np.int64), np.empty(0)) for _ in texts)
            return
        order, pivots, place, *_ = self._index
        for first in range(0, len(texts), PART):
            common, rare = np.zeros((min(PART, len(texts) - first), pivots.shape[1]), np.float32), []
            for some in range(first, min(first + PART, len(texts)), TEXTS):
                row, term, count = known_terms(texts[some:min(some + TEXTS, first + PART)], self.terms)
                weight, at = unit_weights(row, term, count, self.importance), place[term]
                common[row[at >= 0] + some - first, at[at >= 0]] = weight[at >= 0]
                row, term, weight = row[at < 0], term[at < 0], weight[at < 0]
                bounds = np.searchsorted(row, np.arange(min(TEXTS, len(common) + first - some) + 1))
                rare += [(term[a:b], weight[a:b]) for a, b in zip(bounds, bounds[1:])]
            alike = np.argsort((common @ pivots.T).argmax(axis=1), kind="stable")
            found = {}
            for some in range(0, len(alike), TEXTS):
                group = alike[some:some + TEXTS]
                for i, cosine in zip(group, self._cosines(common[group], [rare[i] for i in group])[:, :len(order)]):
                    best = np.argpartition(-cosine, NEIGHBOURS)[:NEIGHBOURS] if len(cosine) > NEIGHBOURS else np.arange(len(cosine))
                    best = best[np.lexsort((order[best], -cosine[best]))]
                    best = best[cosine[best] > 0]
                    found[i] = order[best], cosine[best].astype(float)
            yield from (found[i] for i in range(len(common)))

    def vote(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        """The neighbours' labels weighted by squared cosine, drawn towards the base rate."""
        votes = cosines ** 2
        return float((votes @ self.toxic[rows] + PRIOR_WEIGHT * self.base_rate) / (votes.sum() + PRIOR_WEIGHT))


def _log_odds(votes: np.ndarray) -> np.ndarray:
    votes = np.clip(votes, 1e-6, 1 - 1e-6)
    return np.log(votes / (1 - votes))


def fit_calibration(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from the votes' log odds to labels, by Newton's method.

    Targets lie a little inside 0 and 1, so votes that part the labels cleanly have a finite fit.
    """
    ones, zeros = (toxic == 1).sum(), (toxic == 0).sum()
    target = np.where(toxic == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    design, known = np.column_stack([_log_odds(votes), np.ones(len(votes))]), np.array([1.0, 0.0])
    found = known
    for _ in range(30 if ones and zeros else 0):
        chance = calibrate(votes, found)
        slope = design.T @ (chance - target) + (found - known)
        found = found - np.linalg.solve((design.T * (chance * (1 - chance))) @ design + np.eye(2), slope)
    return tuple(found.tolist()) if np.isfinite(found).all() and found[0] > 0 else (1.0, 0.0)


def calibrate(votes: np.ndarray, curve: Sequence[float]) -> np.ndarray:
    """Probabilities of votes under a fitted curve."""
    return 1 / (1 + np.exp(-np.clip(curve[0] * _log_odds(votes) + curve[1], -500, 500)))


def opened(shared: Broadcast) -> NearestExamples:
    """The index of broadcast plain data, built once per worker."""
    known = shared.value
    if "index" not in known:
        known["index"] = NearestExamples(**known)
    return known["index"]


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents with each term, by label."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy()
        found = [(term, toxic[first + row]) for first in range(0, len(batch), TEXTS)
                 for row, term, _ in [terms_of(batch["text"].iloc[first:first + TEXTS])]]
        if found:
            term, at = np.unique(np.concatenate([term for term, _ in found]), return_inverse=True)
            labels = np.concatenate([label for _, label in found])
            counts = np.bincount(at, labels, len(term)).astype(np.int64)
            yield pd.DataFrame({"term": term, "toxic": counts, "clean": np.bincount(at, minlength=len(term)) - counts})


def fit_examples(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> tuple[NearestExamples, DataFrame]:
    """Build the index from documents (doc_id, text) and labels (doc_id, toxic); also return the examples.

    At most `max_examples` labelled documents are used, picked by a hash of the
    id. Equal texts are one example. Rows without an id or label are left out.
    """
    picked = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    once = (docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(F.broadcast(picked), "doc_id")
            .groupBy("text_hash").agg(F.min_by("toxic", "doc_id").alias("toxic"), F.min("doc_id").alias("doc_id")))
    examples = saved(docs.join(F.broadcast(once.select("doc_id", "toxic")), "doc_id")
                     .withColumn("example", F.xxhash64("doc_id", "text")).dropDuplicates(["example"])
                     .sortWithinPartitions("example").select("doc_id", "toxic", "text"))
    toxic, clean = (n or 0 for n in examples.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first())
    none = np.empty(0, np.int64)
    if not toxic or not clean:
        return NearestExamples(none, none, float(toxic > 0), none, none, []), examples
    counts = (examples.mapInPandas(_term_counts, "term long, toxic long, clean long")
              .groupBy("term").agg(F.sum("toxic").cast("int").alias("toxic"), F.sum("clean").cast("int").alias("clean"))
              .toArrow().to_pandas().sort_values("term"))
    held = (counts["toxic"] + counts["clean"]).to_numpy(float)
    share = held / (toxic + clean)
    gap = (counts["toxic"] / toxic - counts["clean"] / clean).to_numpy()
    spread = np.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
    deviations = np.divide(gap, spread, out=np.zeros(len(gap)), where=spread > 0)
    importance = (np.log((1 + toxic + clean) / (1 + held)) + 1) * np.maximum(1, deviations)
    terms = counts["term"].to_numpy(np.int64)
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, found = batch.pop("text"), []
            for first in range(0, len(batch), TEXTS):
                some = texts.iloc[first:first + TEXTS]
                found += packed(*known_terms(some, known.value), len(some))
            yield batch.assign(vector=found)

    rows = examples.mapInPandas(vectors, "doc_id long, toxic int, vector binary").toArrow()
    return NearestExamples(terms, importance, toxic / (toxic + clean), rows["doc_id"].to_numpy(), rows["toxic"].to_numpy().astype(float),
                           rows["vector"].to_pylist()), examples


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """(doc_id, score, nearest) for every row; `nearest` lists the ids of its nearest examples.

    Null and empty texts get the score of the base rate. Without labels of both
    kinds every score is 0 or 1, the only label there is, or 0 without any.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    fitted, examples = fit_examples(rows, labels, max_examples)
    index = docs.sparkSession.sparkContext.broadcast(vars(fitted))

    def left_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            votes = []
            for own, (near, cosines) in zip(batch["doc_id"], opened(index).nearest(batch["text"].tolist())):
                others = opened(index).ids[near] != own
                votes.append(opened(index).vote(near[others], cosines[others]))
            yield pd.DataFrame({"vote": votes, "toxic": batch["toxic"]})

    curve = None
    if fitted.vectors:
        some = examples.orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(MAX_CALIBRATION).repartition(8)
        votes = some.mapInPandas(left_out, "vote double, toxic int").toPandas()
        curve = fit_calibration(votes["vote"].to_numpy(), votes["toxic"].to_numpy())

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(opened(index).nearest(batch["text"].tolist()))
            votes = np.array([opened(index).vote(*near) for near in found], float)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": calibrate(votes, curve) if curve else votes,
                                "nearest": [opened(index).ids[near].tolist() for near, _ in found]})

    return rows.mapInPandas(score, "doc_id long, score double, nearest array<long>")
