"""Spark SQL expression builders.

Each function takes SQL expression strings, usually column names, and returns a SQL expression string.
The results can be nested, used in SQL lambdas, and passed anywhere Spark accepts an expression:
`selectExpr`, `where` or `pyspark.sql.functions.expr`. All expressions run in the JVM and return
null for malformed input instead of raising an error.
"""
