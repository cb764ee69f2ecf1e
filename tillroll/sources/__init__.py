"""Readers for the tables, request bodies, the event bucket, envelopes and JSON lines."""
