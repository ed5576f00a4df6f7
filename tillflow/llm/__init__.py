"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its operators share these conventions:

- Null text is treated as an empty string, and empty input produces an empty result.
- An operator reads only the columns listed in its docstring. Other columns never affect it,
  regardless of their names. Operators that return documents preserve all input columns.
- Text is never truncated. A task holds a bounded batch of documents or one oversized document.
"""
