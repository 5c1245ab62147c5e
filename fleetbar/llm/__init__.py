"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a ``documents``-like table; ``queries``
applies them to the standard tables.  The rest of the library does not import
this package.
"""
