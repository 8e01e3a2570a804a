"""Column expressions that run in the JVM and return null for invalid values instead of raising.

They take column names and are built as SQL strings, because the JVM calls needed to build a wide
projection from ``Column`` methods can take longer than running a small job.
"""
