"""Operators that prepare text and vectors for training language models.

Each module holds one operator with its general interface and, at its end, the
query that applies it to a whole table of a data folder.
"""
