"""Discharge-note jobs: merging, cleaning, tokens and keyword contexts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wardflow.functions import text as tx
from wardflow.operators import notes
from wardflow.session import work_dir
from wardflow.sources import sinks
from wardflow.sources.tables import Tables

# Stop words removed in the stop-word job; normalised like the text.
STOP_WORDS = ["the", "and", "patient", "daily", "mg"]
KEYWORD = "sepsis"


def merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notes.merge_notes(Tables(spark, tables_dir).noteevents)


def merge_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merged(spark, tables_dir)


_DISCHARGE_SQL = ("SELECT * FROM noteevents WHERE category = 'Discharge summary' AND iserror IS NULL "
                  "AND hadm_id IS NOT NULL")

MERGE_NOTES_SQL = f"""
SELECT hadm_id, min(subject_id) AS subject_id, count(*) AS n_notes,
  string_agg(text, chr(10) || chr(10) ORDER BY length(text) DESC, row_id) AS text
FROM ({_DISCHARGE_SQL}) GROUP BY hadm_id
"""


def keep_longest_note(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notes.keep_longest_note(Tables(spark, tables_dir).noteevents)


KEEP_LONGEST_NOTE_SQL = f"""
SELECT hadm_id, row_id, text FROM (
  SELECT hadm_id, row_id, text, row_number() OVER (PARTITION BY hadm_id ORDER BY length(text) DESC, row_id) AS rn
  FROM ({_DISCHARGE_SQL})) WHERE rn = 1
"""


def dedup_exact_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notes.dedup_exact_text(Tables(spark, tables_dir).noteevents)


DEDUP_EXACT_TEXT_SQL = """
SELECT max(row_id) AS row_id, arg_max(subject_id, row_id) AS subject_id, arg_max(hadm_id, row_id) AS hadm_id,
  count(*) AS copies
FROM noteevents WHERE text IS NOT NULL GROUP BY text
"""


def scrub_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merged(spark, tables_dir).select("hadm_id", tx.scrub("text").alias("clean"))


def strip_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merged(spark, tables_dir).select("hadm_id", tx.strip_headers("text").alias("text"))


STRIP_HEADERS_SQL = f"""
SELECT hadm_id, regexp_replace(regexp_replace(text, '\\[\\*\\*(.+?)\\*\\*\\]', '', 'g'),
  '(Admission\\sDate:|Discharge\\sDate:|Date\\sof\\sBirth:|Service:|Attending:)', '', 'gi') AS text
FROM ({MERGE_NOTES_SQL})
"""


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merged(spark, tables_dir).select("hadm_id", tx.normalize_text("text").alias("norm"))


def remove_stopwords(spark: SparkSession, tables_dir: str, stop_words: list[str] | None = None) -> DataFrame:
    """Normalised tokens without the stop words; the list is normalised like the text."""
    words = stop_words or STOP_WORDS
    stops = spark.createDataFrame([(w,) for w in words], "w string").select(tx.normalize_text("w").alias("w"))
    stop_list = F.array(*[F.lit(w) for w in sorted({r.w for r in stops.collect() if r.w})])
    d = merged(spark, tables_dir).select("hadm_id", tx.tokens(tx.normalize_text("text")).alias("t"))
    return d.select("hadm_id", F.filter("t", lambda x: ~F.array_contains(stop_list, x)).alias("tokens"))


def chunk_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = merged(spark, tables_dir).select("hadm_id", tx.tokens(tx.normalize_text("text")).alias("tokens"))
    return notes.chunk_tokens(d)


def extract_header_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = merged(spark, tables_dir).select(
        "hadm_id", tx.header_date("text", "Admission Date:").alias("admission_date"),
        tx.header_date("text", "Discharge Date:").alias("discharge_date"))
    return d.filter(F.col("admission_date").isNotNull() & F.col("discharge_date").isNotNull())


EXTRACT_HEADER_DATES_SQL = f"""
SELECT * FROM (SELECT hadm_id,
  nullif(trim(regexp_extract(text, '(?is)Admission\\sDate:.*?\\[\\*\\*(.+?)\\*\\*\\]', 1)), '') AS admission_date,
  nullif(trim(regexp_extract(text, '(?is)Discharge\\sDate:.*?\\[\\*\\*(.+?)\\*\\*\\]', 1)), '') AS discharge_date
FROM ({MERGE_NOTES_SQL})) WHERE admission_date IS NOT NULL AND discharge_date IS NOT NULL
"""


def kwic(spark: SparkSession, tables_dir: str, keyword: str = KEYWORD) -> DataFrame:
    return notes.kwic(merged(spark, tables_dir), keyword)


def context_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notes.context_counts(kwic(spark, tables_dir))


def context_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notes.context_ngrams(kwic(spark, tables_dir))


def index_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notes.index_tokens(merged(spark, tables_dir))


def stage_intermediate(spark: SparkSession, tables_dir: str, options: dict | None = None,
                       root: str | None = None) -> DataFrame:
    """The merged discharge text per admission, reused from storage when built before from the same tables and options."""
    options = options or {"table": "merged_notes", "separator": "\\n\\n", "category": "Discharge summary"}
    options = {**options, "tables": tables_dir}
    root = root or work_dir(spark, "staged", fresh=False)
    table, _ = sinks.stage(spark, root, "merged_notes", options,
                           lambda: merged(spark, tables_dir).select("hadm_id", "text"))
    return table


REFERENCE_SQL = {
    "merge_notes": MERGE_NOTES_SQL,
    "keep_longest_note": KEEP_LONGEST_NOTE_SQL,
    "dedup_exact_text": DEDUP_EXACT_TEXT_SQL,
    "strip_headers": STRIP_HEADERS_SQL,
    "extract_header_dates": EXTRACT_HEADER_DATES_SQL,
    "stage_intermediate": f"SELECT hadm_id, text FROM ({MERGE_NOTES_SQL})",
}
