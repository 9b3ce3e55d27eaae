"""Operators that prepare text corpora for training language models.

Each module holds one operator over a ``documents``-like table; ``queries``
applies them to the tables of a folder.  Nothing outside this package uses it.
"""
