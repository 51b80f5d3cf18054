"""staffscope: workforce analytics on Apache Spark.

Four HR tables (employees, attrition_log, engagement, performance) go in;
aggregate tables about headcount, tenure, attrition, engagement, performance
and pay come out, for the whole firm or any selection of departments.

Layout:

* ``sources``   - typed readers for the Parquet tables and for raw CSV drops,
                  plus table writers.
* ``functions`` - Column expressions (status tests, rates, labels, formats).
* ``operators`` - DataFrame-in, DataFrame-out building blocks.
* ``plans``     - runnable jobs of ``(spark, data_dir)``, one per report.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
