"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents, vectors, pages or
conversations, and beside it the job that applies the operator to a whole
table and returns its digest columns.
"""
