"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a string ``text``. Throughout this package, null
text is treated as an empty string, invalid UTF-8 is replaced with U+FFFD, and texts are processed
in full. Each operator's docstring describes how it handles duplicate rows and extra columns.
"""
