"""Structured Streaming jobs: incremental loading and running delay aggregates."""
