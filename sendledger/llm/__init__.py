"""Prepare a text corpus for language-model training: extract, filter, deduplicate, mix, tokenize.

Operators take a DataFrame of documents with ``doc_id`` (long) and ``text`` columns. Null text is
treated as empty, and a *word* is a sequence of characters other than ASCII whitespace. Each
operator selects only the columns it needs, so extra input columns can't collide with its own.
"""
