"""Named queries. Each takes a SparkSession and a dataset directory and returns a DataFrame.

Queries only wire tables to operators and jobs. If a query can be expressed in plain SQL, its DuckDB reference SQL is
defined next to it as `<NAME>_SQL`, and the tests compare the two results.
"""
