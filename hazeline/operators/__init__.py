"""Reusable DataFrame transformations, parameterized by column name to work on any (entity, time, value) table."""
