"""Coded facts: code titles, CCS crosswalk and rule-list membership."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from wardflow.functions.codes import clean_code
from wardflow.operators.broadcast import bounded_broadcast


def first_crosswalk_rows(ccs_map: DataFrame) -> DataFrame:
    """One crosswalk row per (code_kind, cleaned code): the smallest line_no.

    Uses `min_by`, an aggregate with partial (map-side) merging.
    """
    cleaned = ccs_map.withColumn("code", clean_code("icd9_code"))
    return (cleaned.groupBy("code_kind", "code")
            .agg(F.min_by(F.struct("line_no", "ccs_category", "code_title"), "line_no").alias("r"))
            .select("code_kind", "code", "r.line_no", "r.ccs_category", "r.code_title"))


def describe_codes(codes: DataFrame, ccs_map: DataFrame, kind: str = "DX") -> DataFrame:
    """Add `code_title` to each code row; unknown and null codes keep a null title."""
    titles = (first_crosswalk_rows(ccs_map).filter(F.col("code_kind") == kind)
              .select(F.col("code").alias("icd9_code"), "code_title"))
    return codes.join(bounded_broadcast(titles), "icd9_code", "left").select(
        *codes.columns, "code_title")


def crosswalk_ccs(diagnoses: DataFrame, procedures: DataFrame, ccs_map: DataFrame) -> DataFrame:
    """CCS category of every diagnosis and procedure row (null when unmapped)."""
    first = bounded_broadcast(first_crosswalk_rows(ccs_map).select(
        "code_kind", F.col("code").alias("icd9_code"), "ccs_category"))
    rows = (diagnoses.select(F.lit("diagnosis").alias("source"), F.lit("DX").alias("code_kind"),
                             "row_id", "hadm_id", "seq_num", "icd9_code")
            .unionByName(procedures.select(F.lit("procedure").alias("source"), F.lit("PR").alias("code_kind"),
                                           "row_id", "hadm_id", "seq_num", "icd9_code")))
    return (rows.join(first, ["code_kind", "icd9_code"], "left")
            .select("source", "row_id", "hadm_id", "seq_num", "icd9_code", "ccs_category"))


# Steps 1 and 3 list procedures; steps 2 and 4 list diagnoses.
STEP_KIND = {1: "PR", 2: "DX", 3: "PR", 4: "DX"}


def flag_membership(diagnoses: DataFrame, procedures: DataFrame, ccs_map: DataFrame,
                    rules: DataFrame, primary_only_steps: tuple[int, ...] = (2,)) -> DataFrame:
    """Per admission, whether any of its codes is on each planned-stay rule list.

    A rule with codification 'CCS' matches the code's CCS category as text; one
    with 'ICD9' matches the ICD-9 code. Steps in `primary_only_steps` look only
    at seq_num = 1. One row per admission present in either code table.
    """
    coded = crosswalk_ccs(diagnoses, procedures, ccs_map).withColumn(
        "code_kind", F.when(F.col("source") == "diagnosis", "DX").otherwise("PR"))
    keys = coded.select(
        "hadm_id", "code_kind", "seq_num",
        F.explode(F.array(F.concat(F.lit("CCS:"), F.col("ccs_category").cast("string")),
                          F.concat(F.lit("ICD9:"), F.col("icd9_code")))).alias("match_key"))
    kind = F.create_map(*[x for s, k in STEP_KIND.items() for x in (F.lit(s), F.lit(k))])
    rule_keys = (rules.select("step", F.concat(F.col("codification"), F.lit(":"), F.col("code")).alias("match_key"))
                 .distinct()
                 .withColumn("code_kind", kind[F.col("step")]))
    hits = keys.join(bounded_broadcast(rule_keys), ["code_kind", "match_key"], "left")
    primary = F.col("step").isin(list(primary_only_steps))
    valid = F.col("step").isNotNull() & (~primary | (F.col("seq_num") == 1))
    return hits.groupBy("hadm_id").agg(*[
        F.coalesce(F.bool_or(valid & (F.col("step") == s)), F.lit(False)).alias(f"step{s}")
        for s in (1, 2, 3, 4)])
