"""Readers and writers for hospital tables and derived results."""
