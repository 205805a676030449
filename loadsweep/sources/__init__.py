"""Readers and writers for tables, folders of files, and incrementally updated tables."""
