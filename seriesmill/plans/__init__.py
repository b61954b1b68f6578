"""End-to-end jobs composed from sources, operators and models.

Functions that take ``(spark, tables)`` run a job on the directory of Parquet tables described in ``sources.tables``.
Jobs that write files also take ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each ``*_sql`` module holds DuckDB reference queries for the matching job module, and the tests compare their results.
"""
