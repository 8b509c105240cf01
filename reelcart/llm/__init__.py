"""Prepare text corpora for language model training.

Each operator takes DataFrames and returns a DataFrame. Unless documented otherwise, it preserves
all input rows and columns and adds its own columns, overwriting any with the same names. ``jobs``
applies the operators to the tables in a data directory. The rest of the library does not depend on
this package.
"""
