"""Incremental forms of the batch jobs over arriving event files."""
