"""Predefined queries over a directory of input tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame and does not modify ``data_dir``.
Queries that write tables use a new directory under ``spark.checkpoint.dir``. Each module has a companion ``*_sql``
module with equivalent DuckDB SQL where the query can be expressed in SQL; the tests compare the two.
"""
