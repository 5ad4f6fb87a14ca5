"""Named queries over a directory of input tables.

Each query is a function of (spark, tables) that runs an analysis, job or stream on the tables with
its standard parameters. Any output is written to a new work directory. Queries that can be expressed
in SQL have a SQL file of the same name in their package; see `hazeline.plans.catalog`.
"""
