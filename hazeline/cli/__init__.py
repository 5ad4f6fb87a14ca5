"""Command-line interface. Each command is a thin wrapper around a library call."""
