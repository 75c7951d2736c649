"""Text corpus preprocessing for language-model training. Nothing else in the library depends on it.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators select only the columns
they need, so other columns may have any name. Null text is treated as an empty string.
"""
