"""Prepare a text corpus for language-model training: extract, filter, deduplicate, mix, encode.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they preserve all input rows and columns and add their output columns,
overwriting any input column with the same name. Empty input produces empty output.

Nothing else in the library imports this package.
"""
