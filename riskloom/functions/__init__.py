"""Spark SQL expression builders.

These take and return SQL strings for use with ``selectExpr`` or ``functions.expr``. Feature tables
have hundreds of columns, and strings reach the JVM in one call, whereas ``Column`` objects need
thousands of Py4J calls. All expressions compile to built-in Spark functions.
"""
