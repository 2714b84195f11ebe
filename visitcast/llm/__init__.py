"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions, which their own docstrings do not repeat:

- Null text is treated as an empty string, and input text is never truncated.
- An empty input table produces an empty result with the usual schema.
- Operators read only the columns they specify. Other columns may have any name and pass through filters unchanged.
- In id comparisons, null ids are equal to each other and sort after all non-null ids.

Nothing else in ``visitcast`` imports this package.
"""
