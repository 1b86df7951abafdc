"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. Unless documented otherwise, each operator
reads the ``doc_id`` and ``text`` columns, treats null text as empty, processes texts of any length
without truncation, treats duplicate rows as separate documents and returns no rows for empty input.
"""
