"""Readers and writers for raw input files, pair datasets, feature sets, models and reports."""
