"""Ready-made jobs over the shop's event tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and composes operators.  Where a job's
result can be stated in plain SQL, the module also holds that SQL as a
constant named after what it computes; the tests run it on DuckDB over the
same Parquet files and compare.
"""
