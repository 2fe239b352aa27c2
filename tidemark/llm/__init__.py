"""Preparation of text corpora for training language models.

Each module holds one operator and the query that applies it to the corpus
tables; ``text`` and ``graph`` hold what several of them share. Nothing outside
this package imports it.
"""
