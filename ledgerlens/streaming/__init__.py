"""Structured Streaming jobs (``streams``) and their exactly-once batch-id sinks (``sinks``)."""
