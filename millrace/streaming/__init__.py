"""Structured Streaming utilities: settings, sinks, supervision, progress metrics and replay."""
