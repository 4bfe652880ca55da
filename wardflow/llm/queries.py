"""Jobs that apply the operators to whole tables: `job(spark, tables_dir)`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wardflow.llm import (fingerprints, line_dedup, mixing, packing, pages, phrases, prefix_tree, private_data, quality,
                          sharding, simhash, toxicity, vector_dedup)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training windows, with a checksum of its ids.

    The vocabulary's folder comes from the environment variable TOKENIZER_DIR.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(_table(spark, tables_dir, "documents"), ranks).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's perplexity under a model of the documents labelled good, and whether it is kept."""
    trusted = _table(spark, tables_dir, "labels").where("quality = 1")
    return quality.score_quality(_table(spark, tables_dir, "documents"), trusted)


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return pages.extract_text(_table(spark, tables_dir, "pages"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity; a fifth of the ids is held out of the labelled examples."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    labels = _table(spark, tables_dir, "labels").where(~held_out)
    scores = toxicity.score_toxicity(_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "nearest")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without lines that repeat earlier ones, and the positions taken out."""
    found = line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "text", "removed")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint against those of an edited form and of the next document."""
    return fingerprints.compare_with_edited(_table(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's number of near-duplicates with its label, and their group."""
    return vector_dedup.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of each document to be drawn for the levelled mix, and whether it is."""
    return mixing.sample_to_targets(_table(spark, tables_dir, "documents")).drop("text_hash")


def private_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many checked spans of personal data each document holds, their digest, and all spans."""
    found = private_data.find_private_data(_table(spark, tables_dir, "documents"))

    def listed(spans: str) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, private_data.KINDS), F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def collocated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's phrases whose words keep company more than chance explains."""
    return phrases.mine_phrases(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard and place in it; shards have equal row counts and equal mixtures."""
    found = sharding.shard_by_mixture(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def conversation_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree of shared openings, after conversations are branched off one another.

    Every hundredth conversation lends its first turns, none to five by a hash
    of the id, to those that follow it; they replace as many of their own.
    """
    own = prefix_tree.mark_turns(_table(spark, tables_dir, "conversations"))
    trunk = own.where("pmod(conv_id, 100) = 0").select(F.col("conv_id").alias("trunk"), F.slice("turns", 1, 5).alias("opening"))
    lent = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 6
    rest = F.slice("turns", (lent + 1).cast("int"), F.greatest(F.size("turns") - lent, F.lit(0)).cast("int"))
    opening = F.coalesce(F.slice("opening", F.lit(1), lent.cast("int")), F.slice("turns", 1, 0))
    branched = own.join(trunk, F.expr("conv_id - pmod(conv_id, 100)") == F.col("trunk"), "left")
    return prefix_tree.prefix_tree(branched.select("conv_id", F.concat(opening, rest).alias("turns")))
