"""Structured Streaming versions of ingest, deduplication, spikes and sessions."""
