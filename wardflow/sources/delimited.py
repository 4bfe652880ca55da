"""Delimited study tables whose column types are worked out from all their values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Types tried in this order; a column that fits none is text.
TYPES = ("bigint", "double", "timestamp_ntz")


def _kept(column: str, kind: str) -> Column:
    """Whether a value of this type would be written back as it stands; a time may hold a T for its space."""
    text = F.col(column)
    if kind == "timestamp_ntz":
        text = F.regexp_replace(text, r"^(\d{4}-\d\d-\d\d)T", "$1 ")
    return F.coalesce(F.col(column).try_cast(kind).cast("string") == text, F.lit(False))


def read_study_table(spark: SparkSession, path: str, sep: str = ",", numbered: bool = False) -> DataFrame:
    """Read delimited text with a header so that no value changes.

    Fields may be quoted and then hold separators, doubled quotes and line breaks.
    Empty fields are null. `numbered` tables start with a running row number, which
    is left out. A row with too many or too few fields fails the job. Types are
    found in one pass over all rows: codes such as 0410 stay text, and so does a
    column without any value.
    """
    rows = spark.read.csv(path, sep=sep, header=True, quote='"', escape='"', multiLine=True, lineSep="\n", mode="FAILFAST",
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxCharsPerColumn=-1)
    names = rows.columns[1:] if numbered else rows.columns
    # Places instead of names: a header may hold dots or the same name twice.
    rows = rows.toDF(*(f"c{i}" for i in range(len(rows.columns))))
    places = rows.columns[1:] if numbered else rows.columns
    rows = rows.select(*(F.nullif(place, F.lit("")).alias(place) for place in places))
    fits = rows.agg(*(F.min(F.when(F.col(place).isNotNull(), _kept(place, kind))).alias(f"{place}_{kind}")
                      for place in places for kind in TYPES)).first()
    types = [next((kind for kind in TYPES if fits[f"{place}_{kind}"]), "string") for place in places]
    return rows.select(*(F.col(place).cast(kind).alias(name) for place, kind, name in zip(places, types, names)))
