"""Operators that prepare text corpora for training language models.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Each operator documents how it
handles nulls, duplicate rows and empty input. Nothing else in the library depends on this package.
"""
