"""Row-level helpers for random sampling, arithmetic, text and vectors."""
