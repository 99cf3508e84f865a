"""Entry points for all jobs and reports: ``query(spark, data_dir)`` returns a DataFrame.

``data_dir`` holds the input tables as ``NAME.parquet`` and is never written to. Queries that
write data use a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide
equivalent DuckDB SQL queries, and the tests compare the results of the two.
"""
