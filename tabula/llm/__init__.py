"""Operators for preparing text to train language models on.

Each module holds one operator and the job that applies it to a folder of
Parquet tables.  Nothing else in the library imports this package.
"""
