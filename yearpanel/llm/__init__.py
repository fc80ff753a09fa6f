"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them with production
parameters to a folder of Parquet tables.
"""
