"""Structured Streaming jobs with checkpoints, idempotent micro-batch outputs and compaction."""
