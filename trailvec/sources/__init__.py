"""Readers and writers for input tables, releases, text formats and scratch space."""
