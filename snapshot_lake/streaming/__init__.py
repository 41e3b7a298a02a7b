"""Incremental jobs built on Structured Streaming.

No job sets a watermark: a file for an old date is as valid as today's, so late data is never dropped. Each job
checkpoints its progress and writes idempotently, so replaying a batch does not change the output.
"""
