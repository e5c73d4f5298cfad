"""Operators that turn a corpus of documents into training data for language models.

Each takes a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Rows with a null ``doc_id`` cannot be referenced, so they are excluded from processing and output.
- Other columns are never read, regardless of their names and values.
- Empty input produces an empty result with the usual output schema.
"""
