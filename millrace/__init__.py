"""Millrace: streaming and batch ingestion jobs for PySpark."""

__version__ = "0.1.0"
