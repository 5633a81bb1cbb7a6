"""Spark SQL expression builders.

They take and return SQL strings, for use in ``selectExpr``, ``where`` and ``exprs``. The feeds have fifty
columns, and a SQL string reaches the JVM in one Py4J call where the equivalent Column tree would need thousands.
"""
