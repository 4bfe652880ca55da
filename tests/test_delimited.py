"""Delimited study tables come back with every value as it was."""

from __future__ import annotations

import pytest

from wardflow.sources.delimited import read_study_table

# Made-up rows with the values that careless readers change.
TEXT = '''"",id,code,dose,seen,note
1,7,0410,1.5,2101-02-03 04:05:06,"two
lines; ""quoted"", "
2,-8,12,0.25,2101-02-03 04:05:06.5,
3,,V45,,,  spaced
'''


@pytest.mark.parametrize("sep", [",", ";"])
def test_values_and_types(spark, tmp_path, sep):
    text = TEXT if sep == "," else TEXT.replace('""quoted"", "', '""quoted""| "').replace(",", ";").replace("|", ",")
    (tmp_path / "table.csv").write_text(text)
    found = read_study_table(spark, str(tmp_path), sep, numbered=True)
    assert dict(found.dtypes) == {"id": "bigint", "code": "string", "dose": "double", "seen": "timestamp_ntz", "note": "string"}
    rows = sorted(found.collect(), key=lambda row: row.code)
    assert [row.code for row in rows] == ["0410", "12", "V45"]
    assert [row.id for row in rows] == [7, -8, None]
    assert [row.note for row in rows] == ['two\nlines; "quoted", ', None, "  spaced"]
    assert rows[1].seen.microsecond == 500_000


@pytest.mark.parametrize("row", ["1,2", "1,2,3,4"])
def test_malformed_rows_fail(spark, tmp_path, row):
    (tmp_path / "table.csv").write_text(f"a,b,c\n1,2,3\n{row}\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_study_table(spark, str(tmp_path)).select("a").collect()
