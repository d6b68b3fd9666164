"""Test tables and plain Python reference implementations for verifying results."""
