"""Jobs over a folder of hospital tables: each takes (spark, tables_dir).

A job reads the source tables it needs, runs the operators and returns a
DataFrame. Some jobs carry a reference SQL text beside them: the same result
written for a SQL engine over the same tables, which the tests run in DuckDB.
"""
