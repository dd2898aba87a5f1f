"""Preparing text corpora for training language models.

Each module is one operator over a table of documents; ``queries`` applies
them to the landed tables.  Nothing outside this package imports it.
"""
