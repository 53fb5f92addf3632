"""Preparation of text corpora for language model training.

Each module holds one operator on DataFrames of documents, pages or labels; ``queries`` runs
them over stored tables.  Nothing else in the library imports this package.
"""
