"""Declared schemas of the hospital source tables and typed readers.

Every source is read with its declared schema instead of an inferred one, so a
file whose values do not fit the declared types fails the read rather than
silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared column types per source table, in file column order.
SCHEMAS: dict[str, str] = {
    "patients": "row_id bigint, subject_id bigint, gender string, dob timestamp_ntz, "
                "dod timestamp_ntz, dod_hosp timestamp_ntz, dod_ssn timestamp_ntz, expire_flag int",
    "admissions": "row_id bigint, subject_id bigint, hadm_id bigint, admittime timestamp_ntz, "
                  "dischtime timestamp_ntz, deathtime timestamp_ntz, admission_type string, "
                  "admission_location string, discharge_location string, insurance string, "
                  "language string, religion string, marital_status string, ethnicity string, "
                  "edregtime timestamp_ntz, edouttime timestamp_ntz, diagnosis string, "
                  "hospital_expire_flag smallint, has_chartevents_data smallint",
    "icustays": "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, "
                "dbsource string, first_careunit string, last_careunit string, "
                "first_wardid smallint, last_wardid smallint, intime timestamp_ntz, "
                "outtime timestamp_ntz, los double",
    "services": "row_id bigint, subject_id bigint, hadm_id bigint, transfertime timestamp_ntz, "
                "prev_service string, curr_service string",
    "diagnoses_icd": "row_id bigint, subject_id bigint, hadm_id bigint, seq_num int, icd9_code string",
    "procedures_icd": "row_id bigint, subject_id bigint, hadm_id bigint, seq_num int, icd9_code string",
    "chartevents": "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, itemid int, "
                   "charttime timestamp_ntz, storetime timestamp_ntz, cgid int, value string, "
                   "valuenum double, valueuom string, warning int, error int, "
                   "resultstatus string, stopped string",
    "labevents": "row_id bigint, subject_id bigint, hadm_id bigint, itemid int, "
                 "charttime timestamp_ntz, value string, valuenum double, valueuom string, flag string",
    "outputevents": "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, "
                    "charttime timestamp_ntz, itemid int, value double, valueuom string, "
                    "storetime timestamp_ntz, cgid int, stopped string, newbottle string, iserror int",
    "noteevents": "row_id bigint, subject_id bigint, hadm_id bigint, chartdate timestamp_ntz, "
                  "charttime timestamp_ntz, storetime timestamp_ntz, category string, "
                  "description string, cgid int, iserror string, text string",
    "ccs_map": "line_no int, icd9_code string, code_kind string, ccs_category int, "
               "code_title string, ccs_title string",
    "planned_rules": "step int, code string, codification string",
}

SOURCE_TABLES = tuple(SCHEMAS)

# Tables made for the studies, which the load report doesn't count.
SCHEMAS |= {
    "derived_events": "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, kind string, "
                      "charttime timestamp_ntz, starttime timestamp_ntz, endtime timestamp_ntz, value double",
    "word_lists": "line_no int, list_name string, word string, root string",
}


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    suffix = {"parquet": ".parquet", "csv": ".csv"}.get(fmt, "")
    return f"{tables_dir.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source table with its declared schema.

    Parquet is the normal format. CSV follows the database export convention:
    a header line, double-quoted fields that may hold commas, doubled quotes and
    line breaks, and an empty field read as null. A malformed CSV row fails the
    read instead of being dropped.
    """
    schema = SCHEMAS.get(name)
    path = table_path(tables_dir, name, fmt)
    if fmt == "parquet":
        reader = spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(path)
    if fmt == "csv":
        return (spark.read.schema(schema)
                .option("header", True).option("multiLine", True)
                .option("quote", '"').option("escape", '"')
                .option("mode", "FAILFAST").option("enforceSchema", False)
                .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
                .csv(path))
    raise ValueError(f"unknown format {fmt!r}")


class Tables:
    """Lazy access to the source tables of one folder, each read once."""

    def __init__(self, spark: SparkSession, tables_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.dir = tables_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.dir, name, self.fmt)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
