"""Named queries over a directory of Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that run a full job create a new output
directory for it in shared storage. The `*_sql` modules define equivalent DuckDB queries, which the tests use as
reference implementations.
"""
