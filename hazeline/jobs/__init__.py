"""Batch jobs that write versioned output.

Each job takes one output folder and writes named results, such as `report`, `readings` and
`quarantine`, to a new version of it. They atomically replace the previous results, and only if the job
succeeds; see `hazeline.sources.versions`.
"""
