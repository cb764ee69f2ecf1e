"""Ingestion of events, resources and users: validation, quarantine and last-write-wins merges."""
