"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a `text`. All operators follow the same contract:

- Rows with a null id are dropped. Duplicate ids are resolved by keeping the smallest row.
- Null text is treated as empty. Text is never truncated, regardless of length.
- Columns that an operator does not use are ignored, regardless of their names. Functions that
  return documents pass them through unchanged, but update `n_chars` when the text is rewritten.
- Empty input produces empty output.

The rest of the library does not depend on this package.
"""
