"""Operators that prepare a text corpus for language-model training.

They take a DataFrame of documents with `doc_id` (bigint) and `text` columns. Nothing else in the
library depends on this package.
"""
