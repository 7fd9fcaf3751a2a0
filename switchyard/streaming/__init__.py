"""Structured Streaming forms: the ingest pipeline, change capture, and state-store
operators for live scores, ledgers and event sequences."""
