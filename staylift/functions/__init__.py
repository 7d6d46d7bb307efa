"""Spark SQL expression builders. A SQL string needs only one JVM call, regardless of length."""
