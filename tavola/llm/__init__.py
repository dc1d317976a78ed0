"""Operators that prepare text and embeddings for training language models.

Each module holds one operator on Spark DataFrames. ``jobs`` applies them to
the tables of a folder and returns their results as flat tables.
"""
