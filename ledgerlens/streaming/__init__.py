"""Structured Streaming and incremental forms of the reconciliation."""
