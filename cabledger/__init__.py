"""Batch and streaming analytics over monthly taxi trip feeds, built on PySpark."""

__version__ = "0.1.0"
