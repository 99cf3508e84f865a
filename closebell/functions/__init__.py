"""Scalar helper functions, written as Spark SQL expressions."""
