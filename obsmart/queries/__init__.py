"""Predefined jobs and reports over a directory of exported tables.

Each query is a function of `(spark, data_dir)` that returns a DataFrame. Queries that write data use
a new warehouse or directory in the shared scratch space and read their result back from it; the
export is never modified.

Most functions have a matching `..._SQL` constant with the equivalent DuckDB query, over views named
after the tables. The tests compare each function's output with this reference SQL.
"""

from datetime import datetime

# Default publish run timestamp for the queries.
AS_OF = datetime(2026, 3, 29, 22, 15)
