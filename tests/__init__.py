"""Tests of the library. They need TEST_DATA_DIR, the folder that holds the sample tables at each scale."""
