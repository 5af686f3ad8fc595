"""Operators that prepare text corpora for training language models.

Every module holds one operator with a general interface on DataFrames; ``jobs`` applies them to
the tables of a folder. Nothing else in the library imports this subpackage.
"""
