"""Example jobs that apply the library to a transit network's vehicle monitoring tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet dataset per table name,
and returns a DataFrame. Jobs that write data use an isolated workspace and return the output read
back from it, so the input tables are never modified. Where a result can be specified exactly, a
``*_SQL`` constant next to the function gives the equivalent DuckDB query.
"""
