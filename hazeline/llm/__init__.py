"""Operators that prepare text for training language models.

Documents are rows with an integer `doc_id` and a `text` column. Columns added by an operator
overwrite input columns of the same name. Nothing else in the library depends on this package.
"""
