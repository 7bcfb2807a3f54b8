"""Operators that turn a large text corpus into training data for language models.

Nothing else in tillroll imports this package. A *document* is a row with an integer `doc_id` and a `text` column.
Operators read only the columns they require, so extra columns have no effect, regardless of their names.
"""
