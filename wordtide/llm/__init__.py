"""Operators that prepare a text corpus for training language models.

Input documents must have ``doc_id`` and ``text`` columns. Nothing else in wordtide depends on this package.
"""
