"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames, and the query that
applies it to a stored table.  Operators read only the columns named to them and return the
identifying column with their own results, so extra columns of any name do no harm.
"""
