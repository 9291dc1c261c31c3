"""Spark SQL expression builders.

They take column names or SQL strings and return SQL strings for `selectExpr`, `where`, `aliased_columns` or
`column_mapping`. Only built-in functions are used, so rows stay in the JVM and each expression is sent in a single call.
"""
