import os
import tempfile
from wardflow.sources.tables import read_table


def test_csv_keeps_quoted_text(spark):
    # A made-up note row with a comma, a doubled quote and a line break inside quotes.
    folder = tempfile.mkdtemp(prefix="wardflow-csv-")
    with open(os.path.join(folder, "noteevents.csv"), "w") as fh:
        fh.write("ROW_ID,SUBJECT_ID,HADM_ID,CHARTDATE,CHARTTIME,STORETIME,CATEGORY,DESCRIPTION,CGID,ISERROR,TEXT\n")
        fh.write('1,2,3,2100-01-01 00:00:00,,,Discharge summary,Report,,,"a, b ""c""\nd"\n')
    df = read_table(spark, folder, "noteevents", "csv")
    rows = df.collect()
    assert len(rows) == 1 and rows[0].text == 'a, b "c"\nd' and rows[0].charttime is None
