"""Tests for the training-data operators. All texts, pages and chat turns are synthetic."""
