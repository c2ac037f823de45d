"""Incremental ingestion with Structured Streaming: file sources, checkpoints
and idempotent micro-batch sinks that keep tables equal to their batch loads."""
