"""Structured Streaming: play-file ingest and running aggregates."""
