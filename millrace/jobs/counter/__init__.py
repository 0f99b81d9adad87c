"""Counter job: a minimal smoke test that a cluster can run streaming queries."""
