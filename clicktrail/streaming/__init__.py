"""Structured Streaming: file sources, running aggregates, exactly-once publishing, conversion."""
