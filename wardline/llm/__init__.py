"""Operators that prepare a text corpus for training language models.

All operators follow the same conventions. Null text is treated as empty. A word is a sequence of
characters other than ASCII whitespace. Operators that add columns preserve all input columns,
except those replaced by a new column of the same name. Duplicate rows count as separate documents.
"""
