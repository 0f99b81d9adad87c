"""Streaming query monitoring: progress, metrics and supervision of concurrent queries."""
