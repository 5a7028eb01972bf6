"""Operators that prepare text, web pages and vectors for training language models.

Each module holds one operator on DataFrames and, at its end, a job of
``(spark, tables_dir)`` that applies it to a corpus stored as Parquet tables.
"""
