"""Models fitted to the readings. All passes over the data are Spark jobs; only parameters are collected."""
