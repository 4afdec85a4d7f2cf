"""Row-level logic as Spark SQL expressions.

Each function takes and returns SQL expression strings, so ``parse_number("weight_oz")`` can be passed directly to
``selectExpr`` or ``F.expr``. Tables here have up to a few hundred derived columns. SQL strings reach the JVM in a
single Py4J call, whereas the equivalent ``Column`` objects would take thousands.
"""
