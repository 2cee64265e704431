"""Row-level expressions.

Each function takes and returns Spark SQL expression strings, for use in ``selectExpr``, ``where``
and ``expr``. All expressions use only Spark built-in functions, run in the JVM and are independent
of the session time zone.
"""
