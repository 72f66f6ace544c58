"""End-to-end jobs: each reads the input tables from a folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the Parquet
tables, plus keyword parameters with the defaults of the pipeline. Jobs that
store tables write under the session's shared storage root
(``spark.checkpoint.dir``).

Beside several jobs sits a DuckDB query (``*_SQL``) stating the same result
in plain SQL over the input tables; the test suite compares the two.
"""
