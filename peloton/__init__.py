"""Stage-race standings on Spark.

Turns the raw inputs of multi-stage bicycle races (roster registrations,
timing-system result deliveries, prize schedules, officials' prize forms and
spreadsheet workbooks) into individual, points and team standings, for any
number of races at once. Every operator is a function from DataFrames to
DataFrames, so Catalyst plans each classification as one job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
