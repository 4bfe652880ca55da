"""Every hospital job with a reference SQL text returns the same rows as DuckDB."""

import pytest

from conftest import assert_same
from wardflow.plans import hospital, outcomes


@pytest.mark.parametrize("name", sorted(hospital.REFERENCE_SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(hospital, name)(spark, sf001), hospital.REFERENCE_SQL[name], sf001)


@pytest.mark.parametrize("name", ["first_day_table", "lab_summary", "vital_summary", "flag_duplicates", "crosstab", "missing_profile",
                                  "flag_membership", "check_keys", "check_foreign_keys"])
def test_odd_tables(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same(getattr(hospital, name)(spark, odd), hospital.REFERENCE_SQL[name], odd)
