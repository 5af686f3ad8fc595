"""Reusable relational operators built from Spark's DataFrame API."""
