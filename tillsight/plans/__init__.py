"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the shop's Parquet tables. Amounts are returned as doubles. Queries that also
publish files or maintain a store accept the target directory as a third argument, defaulting to a
new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with reference queries in DuckDB SQL, written
independently of the Spark code. The tests compare their results.
"""
