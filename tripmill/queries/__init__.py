"""Built-in queries: functions that take a SparkSession and a directory of Parquet tables.

Each runs the library's jobs on the tables described in `inputs` and returns a DataFrame. Queries
that write data use a new scratch directory. A constant ending in `_SQL` holds the DuckDB
equivalent of the adjacent query with its default arguments; the tests compare the two results.
"""
