"""Operators for preparing text corpora as language-model training data.

Each module holds one operator with its own interface; :mod:`jobs` applies
them to the tables of a corpus folder.
"""
