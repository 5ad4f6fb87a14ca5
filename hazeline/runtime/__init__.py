"""Spark session utilities: file system access, configuration and the shared checkpoint folder."""
