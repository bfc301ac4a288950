"""Scans of the fleet tables and the persisted history, alert and outbox tables."""
