"""Preparation of text corpora for language-model training: filtering, deduplication, scans, tokens.

Each module holds one operation on a table of documents and the functions that run it on a
folder of tables. The operations share no state; a pipeline may apply any of them.
"""
