"""Operators on text corpora for language-model training data.

Each module holds one operator on DataFrames and a ``*_job(spark, root)`` function
that runs it on the tables below ``root``.
"""
