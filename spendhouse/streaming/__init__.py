"""Incremental loading of payment records with Structured Streaming."""
