"""Operators that turn crawled documents into training data for language models.

Unless documented otherwise, each takes a DataFrame with ``doc_id`` and ``text`` and returns all
input rows, in no particular order, with its documented output columns. These overwrite input columns
of the same name; all others pass through. The rest of the library does not depend on this package.
"""
