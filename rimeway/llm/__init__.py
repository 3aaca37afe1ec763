"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Documents are rows with a bigint `doc_id` and a
string `text`. Words are delimited by ASCII whitespace: the space and U+0009 to U+000D.
"""
