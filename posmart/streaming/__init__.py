"""Structured Streaming jobs: ingest, windowed and running aggregates, stateful
operators, and the sinks that make their output exactly-once."""
