"""Batch and streaming payment analytics and fraud scoring on Apache Spark."""

__version__ = "0.1.0"
