"""Operators that prepare text corpora for training language models.

Each module holds one operator, which takes and returns DataFrames. ``queries`` applies them to the
standard tables. The rest of the library does not depend on this package.
"""
