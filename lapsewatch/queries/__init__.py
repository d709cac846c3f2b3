"""Predefined queries over a programme's data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

Each `*_sql` module contains DuckDB SQL reference implementations of the queries in the corresponding module. The SQL
is written for clarity rather than speed, and the tests validate the query results against it.
"""
