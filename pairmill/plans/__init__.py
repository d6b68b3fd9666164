"""Batch jobs. Each reads from and writes to directories and can be rerun after an interruption."""
