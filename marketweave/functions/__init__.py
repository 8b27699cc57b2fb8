"""Expressions and helpers based on Spark's built-in functions."""
