"""Clinical notes: merging, de-duplication, cleaning, tokens and keyword contexts."""

from __future__ import annotations

from itertools import accumulate, repeat

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from wardflow.functions import text as tx
from wardflow.operators.cohort import DISCHARGE

# Documents whose tokens a task holds at once.
DOCUMENTS_AT_ONCE = 100


def discharge_notes(notes: DataFrame) -> DataFrame:
    """Discharge summaries not flagged as errors and tied to an admission."""
    return notes.filter((F.col("category") == DISCHARGE) & F.col("iserror").isNull() & F.col("hadm_id").isNotNull())


def merge_notes(notes: DataFrame, sep: str = "\n\n") -> DataFrame:
    """One text per admission: notes ordered by length descending, then row_id, joined by `sep`.

    One ordered aggregate per admission instead of pairwise merging.
    """
    d = discharge_notes(notes).select("hadm_id", "subject_id", "row_id", "text")
    g = d.groupBy("hadm_id").agg(
        F.min("subject_id").alias("subject_id"), F.count(F.lit(1)).alias("n_notes"),
        F.array_sort(F.collect_list(F.struct((-F.length("text")).alias("k"), F.col("row_id").alias("r"),
                                             F.col("text").alias("t")))).alias("_notes"))
    return g.select("hadm_id", "subject_id", "n_notes",
                    F.array_join(F.transform("_notes", lambda s: s["t"]), sep).alias("text"))


def keep_longest_note(notes: DataFrame) -> DataFrame:
    """The longest discharge note per admission, ties by smallest row_id (max_by aggregate)."""
    d = discharge_notes(notes).select("hadm_id", "row_id", "text")
    g = d.groupBy("hadm_id").agg(F.min_by(F.struct("row_id", "text"),
                                          F.struct((-F.length("text")).alias("k"), F.col("row_id"))).alias("b"))
    return g.select("hadm_id", "b.row_id", "b.text")


def dedup_exact_text(notes: DataFrame) -> DataFrame:
    """One note per distinct text, the one with the largest row_id, with the number of copies.

    Grouped on the SHA-256 digest and length of the text, so only fixed-size
    keys are shuffled, never the texts themselves.
    """
    d = notes.filter(F.col("text").isNotNull()).select(
        "row_id", "subject_id", "hadm_id", F.sha2("text", 256).alias("_h"), F.length("text").alias("_n"))
    g = d.groupBy("_h", "_n").agg(
        F.max_by(F.struct("row_id", "subject_id", "hadm_id"), "row_id").alias("k"),
        F.count(F.lit(1)).alias("copies"))
    return g.select("k.row_id", "k.subject_id", "k.hadm_id", "copies")


def kwic(docs: DataFrame, keyword: str, window: int = 35, id_col: str = "hadm_id", text_col: str = "text") -> DataFrame:
    """Every whole-word, case-insensitive match of `keyword` with `window` characters each side.

    Match offsets come from the lengths of the pieces between matches, summed
    in one array aggregate per document.
    """
    L = len(keyword)
    pat = r"(?iU)\b\Q" + keyword + r"\E\b"
    pieces = F.split(F.col(text_col), pat, -1)
    offs = F.aggregate(
        F.slice(pieces, 1, F.size(pieces) - 1),
        F.struct(F.array().cast("array<int>").alias("a"), F.lit(0).alias("o")),
        lambda acc, p: F.struct(F.concat(acc["a"], F.array(acc["o"] + F.length(p))).alias("a"),
                                (acc["o"] + F.length(p) + L).alias("o")))
    d = docs.select(id_col, text_col, F.when(F.size(pieces) > 1, offs["a"]).alias("_pos"))
    e = d.select(id_col, text_col, F.explode("_pos").alias("position"))
    lo = F.greatest(F.col("position") - window, F.lit(0))
    return e.select(id_col, F.col("position").cast("int"),
                    F.substring(F.col(text_col), lo + 1, F.col("position") - lo).alias("pre"),
                    F.substring(F.col(text_col), F.col("position") + 1, F.lit(L)).alias("kw"),
                    F.substring(F.col(text_col), F.col("position") + L + 1, F.lit(window)).alias("post"))


def _clean_words(c):
    return F.filter(F.split(F.trim(F.regexp_replace(F.lower(c), r"(?U)[^\w\s]", "")), r"(?U)\s+"),
                    lambda t: t != "")


def top_per_group(df: DataFrame, group: str, count_col: str, key: str, k: int) -> DataFrame:
    """Top k rows per group by count descending, ties by key ascending, with their rank."""
    w = Window.partitionBy(group).orderBy(F.col(count_col).desc(), F.col(key).asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def context_counts(hits: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent words right before and right after the keyword."""
    left = F.element_at(_clean_words(F.col("pre")), -1)
    right = F.element_at(_clean_words(F.col("post")), 1)
    words = hits.select(F.explode(F.array(
        F.struct(F.lit("left").alias("side"), F.when(F.size(_clean_words(F.col("pre"))) > 0, left).alias("context")),
        F.struct(F.lit("right").alias("side"), F.when(F.size(_clean_words(F.col("post"))) > 0, right).alias("context")),
    )).alias("s")).select("s.side", "s.context").filter(F.col("context").isNotNull())
    counts = words.groupBy("side", "context").agg(F.count(F.lit(1)).alias("n"))
    return top_per_group(counts, "side", "n", "context", k).select("side", "rank", "context", "n")


def context_ngrams(hits: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent unigrams and bigrams within each side's context window."""
    def toks(c):
        return F.filter(F.split(F.lower(c), r"[^\p{L}]+"), lambda t: t != "")
    t = hits.select(F.explode(F.array(
        F.struct(F.lit("pre").alias("side"), toks(F.col("pre")).alias("toks")),
        F.struct(F.lit("post").alias("side"), toks(F.col("post")).alias("toks")))).alias("s"))
    t = t.select("s.side", "s.toks")
    e = t.select("side", F.explode(tx.with_bigrams(F.col("toks"))).alias("term"))
    counts = e.groupBy("side", "term").agg(F.count(F.lit(1)).alias("n"))
    return top_per_group(counts, "side", "n", "term", k).select("side", "rank", "term", "n")


def index_tokens(docs: DataFrame, id_col: str = "hadm_id", text_col: str = "text") -> DataFrame:
    """Word tokens with position, character offset and type id (order of first occurrence).

    Each document is read once from start to end, so the time grows with its length only.
    """
    toks = F.regexp_extract_all(F.col(text_col), F.lit(r"(?U)\w+"), F.lit(0))
    seps = F.split(F.col(text_col), r"(?U)\w+", -1)
    found = docs.select(id_col, toks.alias("_t"), seps.alias("_s")).where(F.size("_t") > 0)

    def place(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(at, DOCUMENTS_AT_ONCE)
                rows, positions, starts, types = [], [], [], []
                for row, (words, gaps) in enumerate(zip(part.column(1).to_pylist(), part.column(2).to_pylist())):
                    ends = accumulate(len(gap) + len(word) for gap, word in zip(gaps, words))
                    first = {}
                    rows.extend(repeat(row, len(words)))
                    positions.extend(range(len(words)))
                    starts.extend(end - len(word) for end, word in zip(ends, words))
                    types.extend(first.setdefault(word, len(first)) for word in words)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(positions, pa.int32()), part.column(1).flatten(),
                     pa.array(starts, pa.int32()), pa.array(types, pa.int32())],
                    [id_col, "position", "token", "start", "type_id"])

    kind = docs.schema[id_col].dataType.simpleString()
    return found.mapInArrow(place, f"{id_col} {kind}, position int, token string, start int, type_id int")


def chunk_tokens(docs: DataFrame, max_tokens: int = 510, size: int = 128, id_col: str = "hadm_id",
                 tokens_col: str = "tokens") -> DataFrame:
    """The first `max_tokens` tokens of each document in chunks of `size`."""
    t = F.slice(F.col(tokens_col), 1, max_tokens)
    d = docs.select(id_col, t.alias("_t")).filter(F.size("_t") > 0)
    n_chunks = F.expr(f"CAST(ceil(size(_t) / {size}) AS INT)")
    e = d.select(id_col, "_t", F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("chunk"))
    return e.select(id_col, F.col("chunk").cast("int"),
                    F.expr(f"slice(_t, chunk * {size} + 1, {size})").alias("tokens"))
