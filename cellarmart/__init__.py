"""Spark jobs that turn a wine catalogue and its ratings into a star-schema mart and query it."""

__version__ = "0.1.0"
