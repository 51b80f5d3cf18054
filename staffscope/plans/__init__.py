"""Runnable jobs: each ``run_*`` function takes (spark, data_dir) and returns
a DataFrame; the report builders beside them take DataFrames.

Where a report's result can be stated in plain SQL, the module also holds it
as a ``*_SQL`` constant over views named after the tables; the tests run it
in DuckDB and compare.
"""
