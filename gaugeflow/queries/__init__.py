"""Predefined queries over a folder of landed feeds. Each takes `(spark, folder)`.

A query that wraps a job runs it against a scratch lakehouse and returns the stored output.
The `.sql` files alongside the queries define the same results in plain DuckDB SQL.
"""
