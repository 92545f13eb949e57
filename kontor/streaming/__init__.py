"""Structured Streaming jobs over the write-request log, restartable from
a checkpoint and writing through an idempotent changelog sink."""
