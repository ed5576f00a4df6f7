"""Batch and streaming invoice analytics for online retail, built on PySpark."""

__version__ = "0.2.0"
