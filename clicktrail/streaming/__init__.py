"""Structured Streaming jobs: ingest, counters, recent lists, statistics."""
