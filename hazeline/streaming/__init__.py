"""Structured Streaming jobs that incrementally update stored tables.

The jobs never drop late data, so they use no watermarks, and their final results are
independent of arrival order and micro-batch boundaries.
"""
