"""Scalar SQL expression helpers composed of Spark built-in functions.

Each function takes SQL expression strings (a column name is the simplest case) and returns a SQL
expression string, so the same definition works with `selectExpr`, `where`, `expr` and `spark.sql`.
None of them fails on invalid input, regardless of the session's ANSI mode or time zone.
"""
