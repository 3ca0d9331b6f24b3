"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``, ``source``, …) or
web pages, and one job that applies it to a whole table. Nothing outside this subpackage imports it.
"""
