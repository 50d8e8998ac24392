"""Jobs: each reads the input tables from a folder and returns the report DataFrame.

Every job takes ``(spark, folder)`` plus keyword parameters with defaults, builds
one lazy plan from the operators, and, where the job's purpose is to produce a
table or files, writes them under the session's shared work folder first and
returns what was written.  Jobs that have an exact SQL statement carry it as a
module constant (DuckDB dialect, over views named like the input tables) so the
result can be checked independently.
"""
