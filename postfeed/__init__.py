"""Batch and streaming analytics for feeds of forum posts, on Apache Spark."""

__version__ = "0.1.0"
