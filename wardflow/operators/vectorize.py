"""Document-term features: vocabulary, counts, TF-IDF, latent semantic features and topics.

Terms are lowercase runs of two or more word characters and their adjacent
pairs. Everything stays in long form (id, term, value) until a model needs
vectors; the vocabulary is capped (10,000 terms by default), which bounds
what is broadcast and what a fitted model holds.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from itertools import chain, repeat

import pyarrow as pa

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window, functions as F

from wardflow.functions import text as tx

# Documents whose words a task holds at once.
DOCUMENTS_AT_ONCE = 100
# Documents whose counts one task multiplies in each pass of a decomposition.
DOCUMENTS_PER_PASS_TASK = 4000


def doc_terms(docs: DataFrame, id_col: str = "hadm_id", text_col: str = "text", ngrams: int = 2) -> DataFrame:
    """(id, terms array): unigrams, plus adjacent pairs when `ngrams` is 2."""
    toks = docs.select(id_col, tx.word_tokens(text_col).alias("_toks"))
    terms = tx.with_bigrams(F.col("_toks")) if ngrams == 2 else F.col("_toks")
    return toks.select(id_col, terms.alias("terms"))


def _by_document(docs: DataFrame, id_col: str, text_col: str, value: str,
                 measure: Callable[[Counter], dict]) -> DataFrame:
    """(id, term, value): what `measure` makes of the term counts of each document.

    `value` names and types the last column. The texts of one id are one
    document. Each document is counted where it lies, so that only texts are
    shuffled, never single terms, and a task holds few documents' terms.
    """
    texts = docs.groupBy(id_col).agg(F.collect_list(text_col).alias("_texts"))
    toks = texts.select(id_col, F.transform("_texts", tx.word_tokens).alias("_toks"))

    def count(batches):
        kind = pa.int64() if value.endswith("long") else pa.float64()
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(at, DOCUMENTS_AT_ONCE)
                ids, terms, values = [], [], []
                for key, texts in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    found = measure(Counter(chain.from_iterable(
                        chain(words, map(" ".join, zip(words, words[1:]))) for words in texts)))
                    ids.extend(repeat(key, len(found)))
                    terms.extend(found)
                    values.extend(found.values())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, part.schema.field(0).type), pa.array(terms, pa.string()), pa.array(values, kind)],
                    [id_col, "term", value.split()[0]])

    return toks.mapInArrow(count, f"{id_col} {docs.schema[id_col].dataType.simpleString()}, term string, {value}")


def term_counts(docs: DataFrame, id_col: str = "hadm_id", text_col: str = "text") -> DataFrame:
    """(id, term, count) for every term of every document."""
    return _by_document(docs, id_col, text_col, "count long", lambda counts: counts)


def build_vocabulary(train_docs: DataFrame, id_col: str = "hadm_id", text_col: str = "text",
                     min_df: int = 5, max_df: float = 0.8, size: int = 10000) -> DataFrame:
    """Terms within the document-frequency bounds (inclusive), the `size` most frequent by total count.

    Returns (term, doc_freq, total_count, index, n_docs); `index` orders terms
    alphabetically, as feature columns are laid out.
    """
    counts = term_counts(train_docs, id_col, text_col)
    n_docs = train_docs.select(id_col).distinct().agg(F.count(F.lit(1)).alias("n_docs"))
    per_term = counts.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("count").alias("total_count"))
    kept = (per_term.crossJoin(F.broadcast(n_docs))
            .filter((F.col("doc_freq") >= min_df) & (F.col("doc_freq") <= F.col("n_docs") * max_df))
            .orderBy(F.col("total_count").desc(), F.col("term").asc()).limit(size))
    w = Window.orderBy("term")
    return kept.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def bag_of_words(docs: DataFrame, vocab: DataFrame, id_col: str = "hadm_id", text_col: str = "text",
                 binary: bool = False) -> DataFrame:
    """(id, term, count) over the vocabulary; presence (1) with `binary`."""
    known = frozenset(vocabulary_list(vocab))
    return _by_document(docs, id_col, text_col, "count long", lambda counts: {
        term: 1 if binary else n for term, n in counts.items() if term in known})


def idf_column(vocab: DataFrame) -> DataFrame:
    """Smoothed idf per vocabulary term: ln((1 + N) / (1 + df)) + 1."""
    return vocab.select("term", "index", (F.log((1 + F.col("n_docs")) / (1 + F.col("doc_freq"))) + 1).alias("idf"))


def tfidf(docs: DataFrame, vocab: DataFrame, id_col: str = "hadm_id", text_col: str = "text") -> DataFrame:
    """(id, term, weight): count × idf, each document scaled to unit L2 length."""
    idf = {r.term: r.idf for r in idf_column(vocab).collect()}

    def weigh(counts: Counter) -> dict:
        found = {term: n * idf[term] for term, n in counts.items() if term in idf}
        norm = math.sqrt(math.fsum(w * w for w in found.values()))
        return {term: w / norm for term, w in found.items()}

    return _by_document(docs, id_col, text_col, "weight double", weigh)


def vocabulary_list(vocab: DataFrame) -> list[str]:
    """The capped vocabulary in index order (a model parameter, bounded by the size cap)."""
    return [r.term for r in vocab.orderBy("index").select("term").collect()]


def count_vectorizer(vocab: DataFrame, input_col: str = "terms", output_col: str = "tf",
                     binary: bool = False) -> CountVectorizerModel:
    return CountVectorizerModel.from_vocabulary(vocabulary_list(vocab), inputCol=input_col,
                                                outputCol=output_col, binary=binary)


def tfidf_stages(vocab: DataFrame, input_col: str = "terms", output_col: str = "features"):
    """MLlib stages turning a terms array into unit-length smoothed TF-IDF vectors."""
    rows = idf_column(vocab).orderBy("index").collect()
    idf = Vectors.dense([r.idf for r in rows])
    return [count_vectorizer(vocab, input_col, "_tf"),
            ElementwiseProduct(scalingVec=idf, inputCol="_tf", outputCol="_tfidf"),
            Normalizer(p=2.0, inputCol="_tfidf", outputCol=output_col)]


def lsa(docs: DataFrame, vocab: DataFrame, k: int = 300, id_col: str = "hadm_id", text_col: str = "text",
        rcond: float = 1e-7):
    """Truncated SVD of the uncentred document × term count matrix: features = U·Σ.

    `IndexedRowMatrix.computeSVD` keeps the document id as the row index. It
    multiplies vectors by the distributed matrix, so the Spark driver holds a few
    hundred vectors as long as the vocabulary, never terms × terms. The
    rank is min(k, vocabulary size); singular values below `rcond` times the
    largest are numerically zero and their features are zero.
    """
    from pyspark.mllib.linalg import DenseMatrix
    from pyspark.mllib.linalg.distributed import IndexedRowMatrix
    from pyspark.mllib.util import MLUtils

    cv = count_vectorizer(vocab, "terms", "tf")
    n_terms = len(cv.vocabulary)
    k = max(1, min(k, n_terms))
    counts = cv.transform(doc_terms(docs, id_col, text_col)).select(
        F.col(id_col).cast("long").alias("index"), F.col("tf").alias("vector"))
    # Converted and persisted on the JVM side: every pass rereads the rows.
    rows = MLUtils.convertVectorColumnsFromML(counts, "vector").persist()
    # Thousands of short passes follow, so small inputs get few tasks.
    parts = max(1, -(-rows.count() // DOCUMENTS_PER_PASS_TASK))
    if parts < rows.rdd.getNumPartitions():
        rows = rows.coalesce(parts).persist()
    mat = IndexedRowMatrix(rows, numCols=n_terms)
    svd = mat.computeSVD(k, computeU=False, rCond=rcond)
    sing = svd.s.toArray()
    v = svd.V.toArray()
    s = sing.tolist()
    # A·V = U·Σ, computed row by row with V shipped to the tasks.
    proj = mat.multiply(DenseMatrix(v.shape[0], v.shape[1], v.flatten(order="F").tolist()))
    pad = [0.0] * (k - len(s))
    out = docs.sparkSession.createDataFrame(proj.rows.map(lambda r: (int(r.index), r.vector.toArray().tolist() + pad)),
                                            f"{id_col} long, features array<double>")
    return out, s


def lda_topics(docs: DataFrame, vocab: DataFrame, k: int = 300, max_iter: int = 20, seed: int = 7,
               id_col: str = "hadm_id", text_col: str = "text"):
    """Topic mixture per document from MLlib's online LDA on term counts."""
    from pyspark.ml.clustering import LDA
    from pyspark.ml.functions import vector_to_array

    cv = count_vectorizer(vocab, "terms", "tf")
    # Persisted: every optimizer iteration rereads the counts.
    data = cv.transform(doc_terms(docs, id_col, text_col)).select(id_col, "tf").persist()
    model = LDA(k=k, maxIter=max_iter, seed=seed, featuresCol="tf", optimizer="online",
                subsamplingRate=1.0).fit(data)
    out = model.transform(data).select(id_col, vector_to_array("topicDistribution").alias("topics"))
    return out, model, cv.vocabulary


def idf_value(n_docs: int, doc_freq: int) -> float:
    """Scalar form of the smoothed idf, for checks."""
    return math.log((1 + n_docs) / (1 + doc_freq)) + 1
