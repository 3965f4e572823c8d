"""Streaming: incremental ingest of landing files with checkpointed, replay-safe micro-batches."""
