"""Operators that prepare text corpora and vectors for training language models.

Each module holds one operator with its own interface. ``jobs`` applies them
to the tables of a data folder and returns compact digests of their results.
"""
