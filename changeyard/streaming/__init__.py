"""Structured Streaming jobs: continuous landing, raw loading and live aggregates."""
