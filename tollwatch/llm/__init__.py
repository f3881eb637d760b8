"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Both
columns may contain nulls and duplicates; each operator's docstring describes how it handles them.
An operator depends only on the columns it documents. If it returns the input columns, an output
column overwrites any input column of the same name.

Nothing else in the library imports this package.
"""
