"""Structured Streaming versions of the jobs, with checkpointing and exactly-once semantics."""
