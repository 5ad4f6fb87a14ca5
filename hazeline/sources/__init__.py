"""Readers and writers for input tables, text and JSON files, work folders and stored tables."""
