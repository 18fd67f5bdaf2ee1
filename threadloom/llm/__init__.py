"""Operators that turn raw documents into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns, plus ``source`` for dataset mixing. All operators treat null
text as empty, read text without truncation, and return an empty result for empty input. Other columns are ignored or
passed through, regardless of name. Each operator documents how it handles duplicate and null ids.
"""
