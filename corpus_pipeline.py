"""From raw documents to packed training windows, in stages.

Each stage takes the documents that the one before kept and returns documents
again; the last returns the windows. `run` writes every stage below the shared
checkpoint folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wardflow.llm import line_dedup, mixing, packing, quality, simhash
from wardflow.session import work_dir


def _rows_of(docs: DataFrame, chosen: DataFrame, same: Column) -> DataFrame:
    """The documents that match a row of `chosen`."""
    return docs.alias("own").join(chosen.alias("chosen"), same, "left_semi")


def _same_document() -> Column:
    return (F.col("own.doc_id").eqNullSafe(F.col("chosen.doc_id"))
            & (F.xxhash64("own.text") == F.col("chosen.text_hash")))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike those labelled good; empty texts go too."""
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    return _rows_of(docs, quality.score_quality(docs, trusted).where("kept"), _same_document())


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that earlier documents hold; the character counts follow."""
    found = line_dedup.drop_repeated_lines(docs, removed_col="lines_taken_out")
    if "n_chars" in docs.columns:
        count = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        found = found.withColumn("n_chars", F.when(F.col("lines_taken_out").isNull(), F.col("n_chars")).otherwise(count))
    return found.select(*(f"`{column}`" for column in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, repeated rows once."""
    groups = simhash.near_duplicates(docs).select(F.col("component_id").alias("doc_id")).distinct()
    kept = _rows_of(docs, groups, F.col("own.doc_id").eqNullSafe(F.col("chosen.doc_id")))
    return kept.dropDuplicates(["doc_id", "text"])


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics are levelled."""
    return _rows_of(docs, mixing.sample_to_targets(docs).where("sampled"), _same_document())


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents as token ids, each with its training window and place."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", cut_repeated_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("mixing sources to target weights", draw_mix),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` and return the packed windows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
