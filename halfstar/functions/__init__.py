"""Column expressions built as Spark SQL strings.

SQL strings compose with f-strings, are accepted by ``where``, ``selectExpr`` and ``expr``, and
reach the JVM in a single call regardless of the size of the expression.
"""
