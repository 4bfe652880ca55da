"""Admission sequences and outcome labels: readmission and prolonged stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from wardflow.functions.time import days_between, hours_between
from wardflow.operators.quantiles import quantiles


def sequence_admissions(admissions: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Number each patient's admissions by (admittime, hadm_id), 0-based.

    Adds the hours since the previous discharge and to the next admission
    (2 decimals, null at the ends; zero and negative gaps are kept), the next
    admission's id, and optionally the next admission's `carry` columns as
    `next_<col>`.
    """
    w = Window.partitionBy("subject_id").orderBy("admittime", "hadm_id")
    carry = carry or []
    out = admissions.select(
        "subject_id", "hadm_id", "admittime", "dischtime", *carry,
        (F.row_number().over(w) - 1).cast("int").alias("seq"),
        F.lag("dischtime").over(w).alias("_prev_disch"),
        F.lead("admittime").over(w).alias("_next_admit"),
        F.lead("hadm_id").over(w).alias("next_hadm_id"),
        *[F.lead(c).over(w).alias(f"next_{c}") for c in carry],
    )
    return (out
            .withColumn("hours_since_prev", F.round(hours_between("_prev_disch", "admittime"), 2))
            .withColumn("hours_to_next", F.round(hours_between("dischtime", "_next_admit"), 2))
            .drop("_prev_disch", "_next_admit"))


def readmission_flag(gap_hours, days: int = 30, count_zero: bool = False):
    """1 when the gap to the next stay is known, non-zero and within `days`."""
    gap = F.col(gap_hours) if isinstance(gap_hours, str) else gap_hours
    ok = gap.isNotNull() & (gap <= days * 24)
    if not count_zero:
        ok = ok & (gap != 0)
    return F.when(ok, 1).otherwise(0).cast("int")


def readmission_label(admissions: DataFrame, days: int = 30, count_zero: bool = False) -> DataFrame:
    """Label each admission 1 when the next stay starts within `days` of discharge.

    A zero gap is not a readmission unless `count_zero`; a negative gap
    (overlapping stays) is one; the last stay is 0.
    """
    seq = sequence_admissions(admissions)
    return seq.select("hadm_id", "subject_id", "hours_to_next",
                      readmission_flag("hours_to_next", days, count_zero).alias("label"))


def planned_readmission(admissions: DataFrame, flags: DataFrame) -> DataFrame:
    """Whether each admission's next admission is planned.

    `flags` has hadm_id and step1..step4 booleans (see `flag_membership`), null
    where the stay has no codes of that kind. The next stay is planned when step1
    or step2 is true, or step3 is true and step4 false; a missing flag is neither.
    """
    seq = sequence_admissions(admissions).select("hadm_id", "next_hadm_id")
    f = flags.select(F.col("hadm_id").alias("next_hadm_id"), *[F.col(f"step{i}").alias(f"s{i}") for i in range(1, 5)])
    planned = F.col("s1") | F.col("s2") | (F.col("s3") & ~F.col("s4"))
    return (seq.join(f, "next_hadm_id", "left")
            .select("hadm_id", "next_hadm_id",
                    F.when(F.col("next_hadm_id").isNull(), F.lit(None).cast("boolean"))
                    .otherwise(F.coalesce(planned, F.lit(False))).alias("next_planned")))


def unplanned_readmission_label(admissions: DataFrame, flags: DataFrame, days: int = 30) -> DataFrame:
    """First admissions labelled for unplanned readmission within `days`.

    Rows readmitted (label 1) whose next stay is planned are removed.
    """
    seq = sequence_admissions(admissions).filter(F.col("seq") == 0)
    labelled = seq.select("hadm_id", "subject_id", readmission_flag("hours_to_next", days).alias("label"))
    planned = planned_readmission(admissions, flags).select("hadm_id", "next_planned")
    return (labelled.join(planned, "hadm_id", "left")
            .filter(~((F.col("label") == 1) & F.coalesce(F.col("next_planned"), F.lit(False))))
            .select("hadm_id", "subject_id", "label"))


def with_los_days(admissions: DataFrame, out: str = "los_days") -> DataFrame:
    return admissions.withColumn(out, days_between("admittime", "dischtime"))


def tukey_fences(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Q1, Q3, IQR and fences of `col`, from linearly interpolated quartiles."""
    return (quantiles(df, col, (0.25, 0.75))
            .select(F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("q3"))
            .withColumn("iqr", F.col("q3") - F.col("q1"))
            .withColumn("lower_fence", F.col("q1") - k * F.col("iqr"))
            .withColumn("upper_fence", F.col("q3") + k * F.col("iqr")))


def prolonged_stay_label(df: DataFrame, col: str = "los_days", id_col: str = "hadm_id", k: float = 1.5) -> DataFrame:
    """1 when `col` lies strictly above the upper Tukey fence of the same rows."""
    fences = tukey_fences(df, col, k).select("upper_fence")
    return (df.crossJoin(F.broadcast(fences))
            .select(id_col, col, F.when(F.col(col) > F.col("upper_fence"), 1).otherwise(0)
                    .cast("int").alias("prolonged")))
