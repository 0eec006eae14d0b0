"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with ``doc_id`` (integer) and ``text`` columns. An operator that adds a column overwrites
any input column of the same name and passes all others through. ``queries`` applies the operators to stored tables.
Nothing else in finsheet depends on this package.
"""
