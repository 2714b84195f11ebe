"""Row-level expression builders that use only Spark's built-in functions.

Each function takes and returns Spark SQL expression strings, for use in ``selectExpr``, ``where``, ``expr``
or ``spark.sql``. A string reaches the JVM in one Py4J call, whereas a tree ensemble built from ``Column``
objects would take many thousands.
"""
