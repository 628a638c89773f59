"""Column-level business rules.

Each function takes and returns Spark SQL expression strings, so the same definition works with `selectExpr`,
`functions.expr` and `spark.sql`, and always runs in the JVM.
"""
