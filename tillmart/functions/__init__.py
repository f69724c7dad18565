"""Column-level expression builders.

These functions take and return Spark SQL strings for use in ``selectExpr``, ``where`` and ``expr``.
Each expression reaches the JVM in one call instead of one call per operator. On wide tables, the
time saved can exceed the runtime of a small job. All of them compile to built-in expressions.
"""
