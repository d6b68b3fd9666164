"""Incremental versions of the batch jobs for continuously arriving files.

Each job maintains an output table whose final contents do not depend on input order or batching,
and resumes from its checkpoint without losing or duplicating rows. Each micro-batch commits
atomically and writes roughly as much data as it received.
"""
