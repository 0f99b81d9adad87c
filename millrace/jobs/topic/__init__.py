"""Topic-level jobs: offset-based reads, consumer group management and health checks."""
