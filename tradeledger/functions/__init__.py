"""Scalar functions. Each builds a Spark SQL expression, so they compose and run inside the JVM."""
