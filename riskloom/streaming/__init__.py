"""Structured Streaming jobs: scoring, live panels and stateful message processing."""
