"""Query-passage relevance datasets, TF-IDF classifiers and their reports on Spark."""

__version__ = "0.1.0"
