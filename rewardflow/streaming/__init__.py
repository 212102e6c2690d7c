"""Structured Streaming jobs: the incremental twins of the batch jobs, restartable from checkpoints."""
