"""Structured Streaming sources, windowed counts and idempotent sinks."""
