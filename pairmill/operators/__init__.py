"""Reusable DataFrame operators for building jobs, streams and queries."""
