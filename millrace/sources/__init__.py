"""Data sources: topics, file streams, counters and recorded tables."""
